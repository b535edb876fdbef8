"""Quote ingestion and table maintenance jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.batch import archive, closing, reports
from tickloom.batch.merges import (
    PriceTotals,
    PublishedAverages,
    TickHistory,
    TickVersions,
)
from tickloom.operators.quotes import DROP
from tickloom.sources.tables import (
    FEED_LINES,
    LISTINGS,
    TICK_REVISIONS,
    TICKS,
    TOPIC_MESSAGES,
)
from tickloom.streaming import boards, ingest
from tickloom.streaming.replay import arrival_boundaries_us, replay
from tickloom.workspace import new_temp_path


def ingest_feed_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest feed quotes into a typed table so downstream jobs do not need to parse JSON.

    Each row records its source file, line and position for lineage.
    """
    return replay(spark, FEED_LINES, data_dir, ingest.ingest_feed_ticks, on_error=DROP)


def ingest_topic_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest topic quotes into a typed table, processing each message exactly once.

    The broker may redeliver a message at any time. Invalid messages are quarantined with their raw bytes.
    """
    return replay(
        spark, TOPIC_MESSAGES, data_dir, ingest.ingest_topic_ticks, increments=2
    )


def quarantine_bad_input(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the feed input that ingestion skips and return its validation errors.

    The raw text is retained so lines can be reprocessed after the collector is fixed.
    """
    quarantine = reports.quarantine_bad_input(
        FEED_LINES.read(spark, data_dir), new_temp_path(spark, "quarantine")
    )
    return quarantine.select("file_name", "line_no", F.inline("faults"))


def upsert_latest_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally upsert the latest bar for each symbol and minute from the feed.

    Collectors resend bars, sometimes with updated values. The latest version by arrival time is kept.
    """
    return replay(
        spark, FEED_LINES, data_dir, boards.latest_bars, increments=3, on_error=DROP
    )


def merge_tick_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge revisions into the tick history, applying corrections and deleting cancelled ticks.

    The merge is idempotent, so the job is safe to rerun.
    """
    history = TickHistory(spark, new_temp_path(spark, "tick_history"))
    history.add(TICKS.read(spark, data_dir))
    history.revise(TICK_REVISIONS.read(spark, data_dir))
    return history.table.read()


def tick_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 history with every version of each tick and its validity interval.

    Supports point-in-time audits of past reports. Ticks and revisions are each loaded in two batches.
    """
    history = TickVersions(spark, new_temp_path(spark, "tick_versions"))
    ticks = TICKS.read(spark, data_dir)
    revisions = TICK_REVISIONS.read(spark, data_dir)
    cutoff_ts = F.timestamp_micros(
        F.lit(min(arrival_boundaries_us(spark, TICKS, data_dir, parts=2), default=0))
    )
    for is_first_batch in (True, False):
        history.add(ticks.filter((F.col("received_at") <= cutoff_ts) == is_first_batch))
        history.revise(
            revisions.filter((F.col("revised_at") <= cutoff_ts) == is_first_batch)
        )
    return history.table.read()


def end_of_day_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish official daily OHLCV for each listed symbol, using only ticks that are valid after revisions.

    Every tick is counted as accepted, rejected or cancelled. Rejected ticks are stored with a rejection reason.
    """
    input_dfs = (
        table.read(spark, data_dir) for table in (TICKS, TICK_REVISIONS, LISTINGS)
    )
    return closing.publish_daily_prices(*input_dfs, new_temp_path(spark, "end_of_day"))


def restate_revised_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restate the published average closes affected by revisions and return their old and new values.

    Only affected rows of the published table change. The result tells downstream consumers what to update.
    """
    ticks = TICKS.read(spark, data_dir)
    averages = PublishedAverages(spark, new_temp_path(spark, "published_averages"))
    averages.publish(ticks)
    return averages.restate(ticks, TICK_REVISIONS.read(spark, data_dir))


def merge_price_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accumulate per-window sums and counts over three incremental loads.

    Unlike averages, sums are additive, so a late tick needs only a small merge rather than a backfill.
    """
    totals = PriceTotals(spark, new_temp_path(spark, "price_totals"))
    for received_until_us in arrival_boundaries_us(spark, TICKS, data_dir, parts=3) or [
        0
    ]:
        totals.load(TICKS.read(spark, data_dir), received_until_us)
    return totals.table.read()


def compact_tick_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact raw ticks into a long-term archive and return input and output row counts per date.

    Only redelivered duplicates are dropped. Ticks with a null timestamp are stored separately.
    """
    return archive.compact_tick_archive(
        TICKS.read(spark, data_dir), new_temp_path(spark, "tick_archive")
    )
