"""Salting for skewed joins on text rows, where one hot key or duplicated row can make up much of the corpus."""

from pyspark.sql import DataFrame

from tickloom.llm.expressions import document_key
from tickloom.operators.lanes import SaltPlan, plan_salts

# About 100 MB of typical documents.
ROWS_PER_SALT = 20_000


def plan_text_salts(df: DataFrame, *keys: str) -> SaltPlan:
    """Build a salt plan for ``keys``, sized for rows that contain full document text."""
    return plan_salts(df.select(*keys), keys, lane_rows=ROWS_PER_SALT)


def plan_document_salts(documents: DataFrame) -> SaltPlan:
    """Build a salt plan for the ``document`` key. Duplicates share an id, so text is read only if ids are skewed."""
    if plan_text_salts(documents, "doc_id").crowded is None:
        return SaltPlan(["document"])
    return plan_text_salts(
        documents.select(document_key().alias("document")), "document"
    )
