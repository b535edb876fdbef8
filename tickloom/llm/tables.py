"""Table definitions and schemas for the text datasets in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tickloom import files
from tickloom.session import core_count
from tickloom.sources.tables import Table

# Spark's minimum input split size. A table with less data than this per core would leave cores idle.
_MIN_SPLIT_BYTES = 4 * 2**20

DOCUMENTS = Table(
    "documents",
    {
        "doc_id": "bigint",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "bigint",
    },
)
PAGES = Table("pages", {"page_id": "bigint", "url": "string", "html": "string"})
BENCHMARK = Table("benchmark", {"item_id": "bigint", "text": "string"})
CONVERSATIONS = Table(
    "conversations",
    {"conv_id": "bigint", "turn": "bigint", "role": "string", "text": "string"},
)


def read_with_full_parallelism(
    table: Table, spark: SparkSession, data_dir: str
) -> DataFrame:
    """Read a table for expensive per-row processing, repartitioning it if it is too small to split across all cores."""
    df = table.read(spark, data_dir)
    n_cores = core_count(spark)
    is_small = (
        files.get_size_bytes(spark, table.path(data_dir)) < n_cores * _MIN_SPLIT_BYTES
    )
    return df.repartition(n_cores) if is_small else df
