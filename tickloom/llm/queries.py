"""Predefined text jobs over a data directory. Each takes ``(spark, data_dir)`` and reports on a whole table.

Where an operator returns full texts or token ids, the report contains their digest so that runs can be compared.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.llm.decontamination import find_contamination
from tickloom.llm.expressions import extract_words
from tickloom.llm.extraction import extract_main_text
from tickloom.llm.license_templates import load_common_templates
from tickloom.llm.licenses import scan_licenses
from tickloom.llm.packing import pack_pieces
from tickloom.llm.pii import find_personal_data
from tickloom.llm.quality import assess_quality
from tickloom.llm.sharding import write_shards
from tickloom.llm.simhash import near_duplicate_groups
from tickloom.llm.substrings import remove_repeated_passages
from tickloom.llm.tables import BENCHMARK, DOCUMENTS, PAGES, read_with_full_parallelism
from tickloom.llm.tokens import tokenize_into_pieces
from tickloom.workspace import new_temp_path

SEQUENCE_TOKENS = 2048
TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 0
NUM_SHARDS = 8
COUNTED_PII_TYPES = ("email", "ip", "card", "phone")


def license_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the license texts found in each document, to determine its permitted uses."""
    return scan_licenses(
        read_with_full_parallelism(DOCUMENTS, spark, data_dir),
        load_common_templates(spark),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's quality metrics, its failing lines and whether it passes the quality filter."""
    documents = read_with_full_parallelism(DOCUMENTS, spark, data_dir)
    return assess_quality(documents.select("doc_id", "text")).drop("text", "clean_text")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each web page as plain text."""
    return extract_main_text(PAGES.read(spark, data_dir)).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in passages of 50+ words duplicated from earlier documents, and hash the rest."""
    remaining_text_hash = F.sha2(F.concat_ws(" ", extract_words(F.col("text"))), 256)
    deduplicated = remove_repeated_passages(DOCUMENTS.read(spark, data_dir))
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", remaining_text_hash.alias("kept_sha256")
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report benchmark contamination per document, including the number of matched words and benchmark items."""
    contamination = find_contamination(
        read_with_full_parallelism(DOCUMENTS, spark, data_dir),
        BENCHMARK.read(spark, data_dir),
    )
    item_ids = F.sort_array(
        F.array_distinct(F.array_compact("matches.item_id")).cast("array<string>")
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size(item_ids).cast("long").alias("n_items"),
        F.sha2(F.array_join(item_ids, ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        F.coalesce(F.array_max("matches.length"), F.lit(0)).alias("longest_match"),
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Assign each document piece to a training sequence and an offset within it."""
    pieces = sequence_pieces(
        read_with_full_parallelism(DOCUMENTS, spark, data_dir), tokenizer_dir
    )
    return pack_pieces(pieces.drop("ids"), SEQUENCE_TOKENS)


def sequence_pieces(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize documents into pieces with ``ids`` and ``ids_crc32``. The directory defaults to ``$TOKENIZER_DIR``."""
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    pieces = tokenize_into_pieces(
        documents, tokenizer_path, SEQUENCE_TOKENS, END_OF_DOCUMENT_ID, by_word=True
    )
    return pieces.select(
        "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "ids"
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and hash each document's rule-based email, IP, card and phone matches, and list all its PII spans."""

    def serialize_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter(rule_spans, lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    rule_spans = F.filter(
        "spans",
        lambda span: (span.found_by == "rule") & span.kind.isin(*COUNTED_PII_TYPES),
    )
    return find_personal_data(
        read_with_full_parallelism(DOCUMENTS, spark, data_dir)
    ).select(
        "doc_id",
        *map(count_spans, COUNTED_PII_TYPES),
        F.sha2(serialize_spans(rule_spans), 256).alias("base_sha256"),
        serialize_spans(F.col("spans")).alias("spans"),
        F.size(F.filter("spans", lambda span: span.found_by != "rule"))
        .cast("long")
        .alias("n_discovered"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the first document in its near-duplicate group."""
    groups = near_duplicate_groups(
        read_with_full_parallelism(DOCUMENTS, spark, data_dir)
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents in random order into eight shards of equal row counts, and report the written records."""
    written = write_shards(
        DOCUMENTS.read(spark, data_dir), new_temp_path(spark, "shards"), NUM_SHARDS
    )
    content = F.coalesce("text", F.lit("")).cast("binary")
    return written.select(
        "doc_id",
        (F.length(content).cast("long") + 1).alias("size"),
        F.crc32(content).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
