"""Detect PII by bootstrapping: learn patterns from seed values, then use confident patterns to find more identifiers.

Seeds are the matches of the rules in :mod:`tickloom.llm.pii_rules`, plus any values supplied by the caller. Each
candidate identifier is linked to its patterns (its context words and its shape) in a bipartite graph. Spark repeats
two steps on this graph until no new values are found:

- Compute each pattern's confidence as ``sum(trust) / (n_values + 1)`` over its distinct values.
- Mark each unknown value that has a confident pattern as known, using that confidence as its trust score.

Values are deduplicated, so a heavily duplicated document cannot inflate a pattern's confidence.
"""

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.llm import pii_rules
from tickloom.llm.expressions import document_key, with_text
from tickloom.llm.phrase_counts import count_phrases
from tickloom.llm.skew import plan_document_salts
from tickloom.operators.lanes import plan_salts
from tickloom.workspace import materialize

_MENTIONS_SCHEMA = (
    "array<struct<start:long,end:long,kind:string,value:string,patterns:array<string>>>"
)
_MENTIONS_ARROW_TYPE = pa.list_(
    pa.struct(
        {
            "start": pa.int64(),
            "end": pa.int64(),
            "kind": pa.string(),
            "value": pa.string(),
            "patterns": pa.list_(pa.string()),
        }
    )
)
# Use a decimal so that summation order cannot affect whether a pattern meets the confidence threshold.
_TRUST_TYPE = "decimal(7,6)"


@dataclass(frozen=True)
class BootstrapConfig:
    """PII bootstrapping settings.

    A pattern needs at least ``min_values`` distinct values and a confidence of at least ``min_confidence``. Its context
    words must also be adjacent to a candidate identifier in at least ``min_selectivity`` of their occurrences in the
    corpus, which excludes stop words such as "the".

    A candidate identifier contains a digit or an ``@``. If ``names`` is set, runs of two or three capitalized words are
    candidates too, so that person names in the seeds can be used to discover others.
    """

    min_values: int = 3
    min_confidence: float = 0.7
    min_selectivity: float = 0.2
    names: bool = False


def find_personal_data(
    documents: DataFrame,
    seeds: DataFrame | None = None,
    bootstrap: BootstrapConfig = BootstrapConfig(),
) -> DataFrame:
    """Return each document's ``doc_id`` and PII ``spans``. ``seeds`` may supply known ``value`` and ``kind`` pairs.

    A span has ``start`` and ``end`` (exclusive) in code points, ``kind``, ``confidence`` and ``found_by``, which is
    ``rule``, ``seed`` or the pattern that discovered its value. Spans are sorted by start, then by kind in
    ``RULE_KINDS`` order. Rule matches are always kept. Ties between kinds or patterns go to the last alphabetically.

    Returns one row per input row, including null ids and duplicates, and texts are not truncated. Null and empty texts
    have no spans. Seeds containing a null are ignored, as are other columns. Empty input returns no rows.
    """
    keys = documents.select(document_key().alias("document"))
    return _with_spans(keys, documents, seeds, bootstrap).select(
        "document.doc_id", "spans"
    )


def redact_personal_data(
    documents: DataFrame,
    seeds: DataFrame | None = None,
    bootstrap: BootstrapConfig = BootstrapConfig(),
) -> DataFrame:
    """Replace each span from :func:`find_personal_data` with a placeholder such as ``[EMAIL]``.

    All rows and columns are preserved. Overlapping spans share one placeholder. Null texts and texts without spans are
    unchanged.
    """
    keyed = documents.select(
        document_key().alias("document"), F.struct("*").alias("row")
    )
    text_to_redact = F.when(F.size("spans") > 0, F.col("row.text"))
    text = F.coalesce(
        F.arrow_udf(_redact, "string")(text_to_redact, "spans"), "row.text"
    )
    redacted = _with_spans(keyed, documents, seeds, bootstrap).select(
        F.col("row").withField("text", text).alias("row")
    )
    return with_text(redacted.select("row.*"), F.col("text"))


def propagate_trust(
    edges: DataFrame, known: DataFrame, min_confidence: float
) -> DataFrame:
    """Expand ``known`` (``value``, ``kind``, ``trust``, ``found_by``) along ``edges`` until convergence.

    ``edges`` has one row per distinct co-occurring ``pattern`` and ``value``, with the pattern's ``n_values``.
    """
    value_salts = plan_salts(edges, ["value"])
    pattern_salts = plan_salts(edges, ["pattern"])
    while True:
        trusted_edges = value_salts.join(edges, known, "pattern")
        trust_by_kind = trusted_edges.groupBy("pattern", "n_values", "kind").agg(
            F.sum("trust").alias("trust")
        )
        confidence = (F.sum("trust") / (F.col("n_values") + 1)).cast(_TRUST_TYPE)
        confident_patterns = (
            trust_by_kind.groupBy("pattern", "n_values")
            .agg(
                confidence.alias("trust"),
                F.max(F.struct("trust", "kind")).kind.alias("kind"),
            )
            .filter(F.col("trust") >= min_confidence)
        )
        best = F.max(F.struct("trust", "kind", F.col("pattern").alias("found_by")))
        candidates = (
            pattern_salts.join(edges, confident_patterns, "value")
            .groupBy("value")
            .agg(best.alias("best"))
        )
        new_values = materialize(
            candidates.join(known, "value", "left_anti").select("value", "best.*")
        )
        if new_values.isEmpty():
            return known
        known = materialize(known.unionByName(new_values))


def _with_spans(
    df: DataFrame,
    documents: DataFrame,
    seeds: DataFrame | None,
    bootstrap: BootstrapConfig,
) -> DataFrame:
    mention_fields = F.inline(_extract_mentions(F.col("text"), bootstrap.names))
    mentions = materialize(
        documents.select(document_key().alias("document"), mention_fields)
    )
    edges = materialize(_build_pattern_value_edges(mentions, documents, bootstrap))
    known = propagate_trust(
        edges, materialize(_build_seeds(mentions, seeds)), bootstrap.min_confidence
    )

    rule_matches = _with_full_trust(mentions.filter("kind IS NOT NULL"), "rule")
    candidates = mentions.filter("kind IS NULL").drop("kind")
    value_matches = plan_salts(candidates, ["value"]).join(candidates, known)
    spans = (
        rule_matches.unionByName(value_matches)
        .groupBy("document")
        .agg(_ordered_spans().alias("spans"))
    )
    return (
        plan_document_salts(documents)
        .join(df, spans, how="left")
        .withColumn("spans", F.coalesce("spans", F.array()))
    )


def _ordered_spans() -> Column:
    rank = F.array_position(
        F.array(*map(F.lit, pii_rules.RULE_KINDS), "kind"), F.col("kind")
    )
    confidence = F.col("trust").cast("double").alias("confidence")
    ranked = F.sort_array(
        F.collect_set(
            F.struct("start", rank.alias("rank"), "end", "kind", confidence, "found_by")
        )
    )
    return F.transform(ranked, lambda span: span.dropFields("rank"))


def _build_seeds(mentions: DataFrame, user_seeds: DataFrame | None) -> DataFrame:
    seeds = mentions.select("value", "kind")
    seeds = (
        seeds
        if user_seeds is None
        else seeds.unionByName(user_seeds.select("value", "kind"))
    )
    return _with_full_trust(
        seeds.dropna().groupBy("value").agg(F.max("kind").alias("kind")), "seed"
    )


def _with_full_trust(df: DataFrame, found_by: str) -> DataFrame:
    return df.withColumns(
        {"trust": F.lit(1).cast(_TRUST_TYPE), "found_by": F.lit(found_by)}
    )


def _build_pattern_value_edges(
    mentions: DataFrame, documents: DataFrame, bootstrap: BootstrapConfig
) -> DataFrame:
    """Build the pattern-value edges, excluding patterns that are too rare or not selective enough."""
    edges = mentions.select(F.explode("patterns").alias("pattern"), "value")
    edges = materialize(edges.groupBy("pattern", "value").count())
    patterns = edges.groupBy("pattern").agg(
        F.count("*").alias("n_values"), F.sum("count").alias("n_mentions")
    )
    patterns = materialize(patterns.filter(F.col("n_values") >= bootstrap.min_values))
    is_shape = F.col("pattern").startswith(pii_rules.SHAPE_PREFIX)
    contexts = patterns.filter(~is_shape).withColumn("phrase", F.col("pattern"))
    selective_contexts = count_phrases(
        contexts, documents, pii_rules.CONTEXT_WORDS
    ).filter(F.col("n_mentions") >= bootstrap.min_selectivity * F.col("occurrences"))
    valid_patterns = patterns.filter(is_shape).unionByName(
        selective_contexts.select(*patterns.columns)
    )
    return (
        plan_salts(edges, ["pattern"])
        .join(edges, valid_patterns, "value")
        .select("pattern", "value", "n_values")
    )


def _extract_mentions(text: Column, include_names: bool) -> Column:
    def extract_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [pii_rules.find_mentions(doc.as_py(), include_names) for doc in texts],
            _MENTIONS_ARROW_TYPE,
        )

    return F.arrow_udf(extract_batch, _MENTIONS_SCHEMA)(text)


def _redact(texts: pa.Array, spans: pa.Array) -> pa.Array:
    def redact_text(text: str | None, text_spans: list[dict]) -> str | None:
        span_tuples = [
            (span["start"], span["end"], span["kind"]) for span in text_spans
        ]
        return text and pii_rules.replace_spans(
            text, span_tuples, lambda start, end, kind: f"[{kind.upper()}]"
        )

    return pa.array(map(redact_text, texts.to_pylist(), spans.to_pylist()), pa.string())
