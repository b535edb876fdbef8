"""Column expressions and DataFrame transformations shared by the text operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.session import shuffle_partitions

# Word delimiters, for use inside a regex character class.
WHITESPACE_CHARS = r"\x20\x09-\x0D"

_COPIES_PER_CHUNK = 256


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` references it for every array element."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def indices(count: Column) -> Column:
    """Return an array of the integers from 0 (inclusive) to ``count`` (exclusive)."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(
        F.array().cast("array<int>")
    )


def extract_words(text: Column, pattern: str = f"[^{WHITESPACE_CHARS}]+") -> Column:
    """Return all matches of ``pattern`` in ``text``, or an empty array if ``text`` is null."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(pattern), 0)


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of a struct as top-level columns, replacing existing columns with the same names.

    The struct is evaluated once per row: using a generator stops the optimizer from inlining it into each reference.
    """
    fields = F.inline(F.array(struct_col))
    return df.drop(*df.select(fields).columns).select("*", fields)


def with_text(documents: DataFrame, text: Column) -> DataFrame:
    """Replace the ``text`` column and recompute ``n_chars`` if that column exists."""
    df = documents.withColumn("text", text)
    return (
        df.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in df.columns
        else df
    )


def document_key() -> Column:
    """Return a join key that distinguishes documents even with null or reused IDs. Duplicate rows share a key."""
    return F.struct(F.col("doc_id"), F.xxhash64("text").alias("text_hash"))


def collapse_duplicates(df: DataFrame) -> DataFrame:
    """Deduplicate rows, recording each row's occurrence count in ``copies``."""
    return df.groupBy(*df.columns).agg(F.count("*").alias("copies"))


def expand_duplicates(collapsed_df: DataFrame) -> DataFrame:
    """Repeat each row ``copies`` times, indexed by ``copy``. Copies are chunked across partitions to avoid skew."""
    chunk_start = F.col("copy")
    copies = F.col("copies")
    chunks_df = collapsed_df.withColumn(
        "copy", F.explode(F.sequence(F.lit(0), copies - 1, F.lit(_COPIES_PER_CHUNK)))
    )
    copy_indices = F.sequence(
        chunk_start, F.least(chunk_start + _COPIES_PER_CHUNK, copies) - 1
    )
    num_partitions = shuffle_partitions(collapsed_df.sparkSession)
    return (
        chunks_df.repartition(num_partitions)
        .withColumn("copy", F.explode(copy_indices))
        .drop("copies")
    )
