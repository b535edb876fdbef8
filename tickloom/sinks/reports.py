"""Text reports: one folder per window, ``window_end_ms=<epoch milliseconds>``, holding one file."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom import files
from tickloom.functions.text import format_pair_line
from tickloom.session import core_count
from tickloom.sinks.partitions import (
    limit_listing_parallelism,
    dynamic_overwrite_writer,
    archive_entries,
)

# Stop Hadoop from writing a checksum file for every report on local disk. Other file systems ignore these options.
_NO_CHECKSUM_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}


def write_window_pairs(results_df: DataFrame, folder: str, value_col: str) -> None:
    """Write each window's ``(SYMBOL,VALUE)`` lines, using the values in ``value_col``."""
    write_reports(
        results_df.withColumn(
            "line", format_pair_line(F.col("symbol"), F.col(value_col))
        ),
        folder,
    )


def write_window_report(results_df: DataFrame, folder: str) -> None:
    """Write each window's one-line ``message``."""
    write_reports(results_df.withColumn("line", F.col("message")), folder)


def write_reports(
    lines_df: DataFrame, folder: str, named_by: str = "window_end_ms"
) -> None:
    """Write the sorted ``line`` column to one file per ``named_by`` partition, overwriting earlier versions."""
    # Escape line breaks so that a symbol containing one cannot inject an extra report line.
    escaped_line = F.replace(
        F.replace(F.col("line"), F.lit("\n"), F.lit(r"\n")), F.lit("\r"), F.lit(r"\r")
    )
    # Creating many small files dominates the cost, so spread them across all cores regardless of data size.
    # Repartition by the key's hash: the key itself could match an earlier shuffle, which Spark would reuse and coalesce.
    reports_df = (
        lines_df.select(named_by, escaped_line.alias("line"))
        .repartition(core_count(lines_df.sparkSession), F.xxhash64(named_by))
        .sortWithinPartitions(named_by, "line")
    )
    dynamic_overwrite_writer(reports_df, named_by).options(**_NO_CHECKSUM_OPTIONS).text(
        folder
    )


def archive_stale_reports(
    results_df: DataFrame, folder: str, named_by: str = "window_end_ms"
) -> None:
    """Archive the reports in ``folder`` that have no matching row in ``results_df``."""
    spark = results_df.sparkSession
    prefix = f"{named_by}="
    current = {
        f"{prefix}{value}"
        for value in results_df.agg(F.collect_set(named_by)).first()[0]
    }
    archive_entries(
        spark,
        folder,
        {name for name in files.list_folder(spark, folder) if name.startswith(prefix)}
        - current,
    )


def read_reports(
    spark: SparkSession, folder: str, named_by: str = "window_end_ms"
) -> DataFrame:
    """Read all reports in ``folder`` into ``named_by`` and ``line`` columns. The folder may be empty."""
    with limit_listing_parallelism(spark):
        lines_df = spark.read.text(folder)
    partition_col = F.col(named_by) if named_by in lines_df.columns else F.lit(None)
    return lines_df.select(
        partition_col.cast("long").alias(named_by), F.col("value").alias("line")
    )
