"""The long-term archive of raw ticks."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.clock import utc_date
from tickloom.operators.ticks import deduplicate_ticks
from tickloom.sinks.partitions import write_by_date


def compact_tick_archive(ticks: DataFrame, folder: str) -> DataFrame:
    """Archive deduplicated ticks with their values unchanged, and return a per-date summary of rows read and stored.

    ``dated`` is partitioned by the date of ``ts`` and sorted by symbol and time within each file to enable data
    skipping. Ticks with a null ``ts`` are written to ``undated``, partitioned by the date of ``received_at``.
    """
    dated_df = ticks.filter(F.col("ts").isNotNull()).withColumn(
        "trade_date", utc_date("ts")
    )
    undated_df = ticks.filter(F.col("ts").isNull()).withColumn(
        "load_date", utc_date("received_at")
    )
    write_by_date(deduplicate_ticks(undated_df), f"{folder}/undated", "load_date")
    archive_df = write_by_date(
        deduplicate_ticks(dated_df), f"{folder}/dated", sort_by=["symbol", "ts"]
    )
    archive_stats = archive_df.groupBy("trade_date").agg(
        F.count("*").alias("rows_stored"),
        F.count_distinct("symbol").alias("symbol_count"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )
    return (
        dated_df.groupBy("trade_date")
        .agg(F.count("*").alias("rows_read"))
        .join(archive_stats, "trade_date", "left")
    )
