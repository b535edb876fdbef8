"""Streaming alerts. Each is appended exactly once, even when a micro-batch is retried after a failure."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.clock import TEN_MINUTE_WINDOWS, Windows
from tickloom.functions.indicators import NEUTRAL, rsi_zone
from tickloom.functions.wire import QuoteRule
from tickloom.operators.analyses import rsi
from tickloom.operators.quotes import FAIL, parse_ticks
from tickloom.operators.watchlists import target_hits
from tickloom.sinks.increment_log import IncrementLog
from tickloom.sinks.merge_table import RETAINED_VERSIONS, MergeTable
from tickloom.streaming.run import (
    LIVE,
    Clock,
    Run,
    StreamJob,
    job_metadata_folder,
    run_stream,
    run_windowed_stream,
)
from tickloom.workspace import cached

POLLS_PER_COMPACTION = 10


def rsi_alerts(
    lines: DataFrame,
    output: str,
    run: Run = LIVE,
    windows: Windows = TEN_MINUTE_WINDOWS,
    on_error: str = FAIL,
) -> StreamJob:
    """Alert whenever a symbol's RSI becomes overbought, becomes oversold or returns to neutral."""
    alert_log = IncrementLog(lines.sparkSession, output)
    readings_log = IncrementLog(
        lines.sparkSession, job_metadata_folder(output, "readings")
    )
    latest_table = MergeTable(
        lines.sparkSession,
        job_metadata_folder(output, "last_readings"),
        versions_kept=RETAINED_VERSIONS,
    )

    def write_alerts(closed_windows_df: DataFrame, batch_id: int) -> None:
        if (new_df := readings_log.append(batch_id, closed_windows_df)) is None:
            return
        previous_id = latest_table.last_increment(before=batch_id)
        alert_log.append(
            batch_id,
            detect_zone_changes(
                new_df,
                (
                    new_df.limit(0)
                    if previous_id is None
                    else latest_table.read(previous_id)
                ),
            ),
        )
        latest_table.accumulate(batch_id, new_df, _get_latest_readings)

    clock = Clock.of_windows(run, lines, "arrived_at", windows)
    ticks_df = parse_ticks(clock.timed(), QuoteRule(needs=("open", "close")), on_error)
    rsi_df = rsi(ticks_df, windows).drop("loss_count")
    alert_log.declare(detect_zone_changes(rsi_df, rsi_df).schema)
    return StreamJob(
        run_windowed_stream(rsi_df, clock, output, write_alerts), alert_log.read
    )


def detect_zone_changes(readings: DataFrame, last_readings: DataFrame) -> DataFrame:
    """Return the ``readings`` whose RSI zone changed since the previous reading, which may be in ``last_readings``."""
    symbol_window = Window.partitionBy("symbol").orderBy("window_end_ms")
    return (
        readings.withColumn("is_new", F.lit(True))
        .unionByName(last_readings, allowMissingColumns=True)
        .withColumn("rsi_zone", rsi_zone(F.col("rsi")))
        .withColumn(
            "previous_zone", F.lag("rsi_zone", default=NEUTRAL).over(symbol_window)
        )
        .filter(F.col("is_new") & (F.col("rsi_zone") != F.col("previous_zone")))
        .drop("is_new")
    )


def target_alerts(
    ticks: DataFrame, output: str, run: Run = LIVE, *, entries: DataFrame
) -> StreamJob:
    """Alert once for each watchlist entry, at the first tick that reaches its target price.

    Alerted entry IDs are periodically compacted into one table, so each micro-batch reads only that table and the
    alerts written since.
    """
    alert_log = IncrementLog(ticks.sparkSession, output)
    compacted_table = MergeTable(
        ticks.sparkSession, job_metadata_folder(output, "fired"), versions_kept=2
    )

    def get_alerted_ids(batch_id: int) -> DataFrame:
        if (
            batch_id - (start_id := compacted_table.next_increment())
            >= POLLS_PER_COMPACTION
        ):
            compacted_table.merge(
                batch_id - 1,
                alert_log.of(range(start_id, batch_id)).select("entry_id"),
                DataFrame.union,
            )
            start_id = batch_id
        recent_df = alert_log.of(range(start_id, batch_id)).select("entry_id")
        return compacted_table.read().union(recent_df) if start_id else recent_df

    def write_alerts(batch_df: DataFrame, batch_id: int) -> None:
        pending_df = (
            entries.join(get_alerted_ids(batch_id), "entry_id", "left_anti")
            if batch_id
            else entries
        )
        with cached(pending_df.filter(F.col("target_price").isNotNull())) as targets_df:
            alert_log.append(batch_id, target_hits(batch_df, targets_df))

    closes_df = ticks.select("tick_id", "symbol", "close", "received_at")
    return StreamJob(run_stream(closes_df, output, run, write_alerts), alert_log.read)


def _get_latest_readings(readings: DataFrame) -> DataFrame:
    return readings.groupBy("symbol").agg(
        F.max("window_end_ms").alias("window_end_ms"),
        F.max_by("rsi", "window_end_ms").alias("rsi"),
    )
