"""Streaming jobs that accept arbitrarily late data by upserting into a table.

Each micro-batch is reduced to one row per key and then merged with the stored rows using the same reduction. Exact
results are therefore independent of arrival order and batch boundaries. Tables that grow over time are partitioned
into 15-minute buckets, so a micro-batch rewrites only recent partitions, however long the job has run.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.clock import (
    MINUTE_MS,
    SECOND_MS,
    TEN_MINUTE_WINDOWS,
    Windows,
    period_start_ms,
    seconds_between,
    utc_date,
)
from tickloom.functions.wire import BAR_FIELDS, QuoteRule
from tickloom.operators import sketches
from tickloom.operators.quotes import FAIL, parse_ticks, parse_volumes
from tickloom.operators.ticks import TICK_ORDER, usable
from tickloom.operators.totals import with_window_end, aggregate_per_window
from tickloom.sinks.merge_table import RETAINED_VERSIONS, MergeTable
from tickloom.streaming.ledger import DeduplicationLedger
from tickloom.streaming.run import LIVE, Run, StreamJob, job_metadata_folder, run_stream

BUCKET_MS = 15 * MINUTE_MS

_QUOTE_ORDER = ("arrived_at", "file_name", "line_no", "quote_no")


def latest_bars(
    lines: DataFrame, output: str, run: Run = LIVE, on_error: str = FAIL
) -> StreamJob:
    """Maintain the latest version and the quote count of every one-minute bar in the feed."""

    def get_latest_per_bar(df: DataFrame) -> DataFrame:
        bars_df = df.groupBy("symbol", "bar_time").agg(
            F.max(F.struct(*_QUOTE_ORDER, *BAR_FIELDS)).alias("newest"),
            F.sum("quote_count").alias("quote_count"),
        )
        return bars_df.select("symbol", "bar_time", "newest.*", "quote_count")

    def select_output_columns(bars_df: DataFrame) -> DataFrame:
        return bars_df.select(
            "symbol", "bar_time", *BAR_FIELDS, "arrived_at", "quote_count"
        )

    complete_bars_df = parse_ticks(
        lines, QuoteRule(needs=BAR_FIELDS), on_error
    ).withColumnRenamed("ts", "arrived_at")
    quotes_df = _select_timestamped_quotes(complete_bars_df)
    return _merge_stream_into_table(
        quotes_df,
        output,
        run,
        period_start_ms("bar_time", BUCKET_MS),
        get_latest_per_bar,
        select_output_columns,
    )


def distinct_bar_volume(
    lines: DataFrame,
    output: str,
    run: Run = LIVE,
    windows: Windows = TEN_MINUTE_WINDOWS,
    on_error: str = FAIL,
) -> StreamJob:
    """Sum volume per bar-time window, both over distinct bars (each at its maximum volume) and over all quotes."""

    def aggregate_by_bar(df: DataFrame) -> DataFrame:
        return df.groupBy("symbol", "bar_time").agg(
            F.max("volume").alias("volume"), *quote_aggs
        )

    def compute_window_totals(bars_df: DataFrame) -> DataFrame:
        bar_aggs = [
            F.count("*").alias("bar_count"),
            F.sum("volume").alias("bar_volume"),
        ]
        return with_window_end(
            aggregate_per_window(
                bars_df.withColumnRenamed("bar_time", "ts"),
                windows,
                *bar_aggs,
                *quote_aggs
            )
        )

    quote_aggs = [F.sum(name).alias(name) for name in ("quote_count", "quoted_volume")]
    quotes_df = _select_timestamped_quotes(parse_volumes(lines, on_error)).withColumn(
        "quoted_volume", F.col("volume")
    )
    return _merge_stream_into_table(
        quotes_df,
        output,
        run,
        period_start_ms("bar_time", BUCKET_MS),
        aggregate_by_bar,
        compute_window_totals,
    )


def latest_quotes(ticks: DataFrame, output: str, run: Run = LIVE) -> StreamJob:
    """Maintain each symbol's latest close, along with its highest and lowest close on that tick's day."""

    def get_latest_per_symbol(df: DataFrame) -> DataFrame:
        # Structs compare by their first field, so leading with the date selects the latest day's high and low.
        day = F.unix_date(utc_date("ts"))
        latest_df = df.groupBy("symbol").agg(
            F.max(F.struct(*TICK_ORDER, "close")).alias("newest"),
            F.max(F.struct(day, "day_high"))["day_high"].alias("day_high"),
            F.min(F.struct(-day, "day_low"))["day_low"].alias("day_low"),
        )
        return latest_df.select(
            "symbol",
            "newest.tick_id",
            "newest.ts",
            "newest.close",
            "day_high",
            "day_low",
        )

    quotes_df = usable(ticks, finite=["close"]).withColumns(
        {"day_high": F.col("close"), "day_low": F.col("close")}
    )
    return _merge_stream_into_table(
        quotes_df, output, run, None, get_latest_per_symbol, lambda df: df
    )


def quote_sessions(
    ticks: DataFrame, output: str, run: Run = LIVE, gap_seconds: int = 900
) -> StreamJob:
    """Sessionize each symbol's ticks by arrival time, including sessions that are still open.

    A session ends when no tick arrives for more than ``gap_seconds``. Such a gap cannot occur within an interval of
    that length, so the table stores only each interval's first arrival, last arrival and tick count.
    """
    bucket = period_start_ms("first_at", BUCKET_MS)
    interval_table = MergeTable(ticks.sparkSession, output, bucket, RETAINED_VERSIONS)
    ledger = DeduplicationLedger(
        ticks.sparkSession,
        job_metadata_folder(output, "delivered"),
        "tick_id",
        "received_at",
    )
    interval_aggs = [
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
        F.sum("tick_count").alias("tick_count"),
    ]

    def aggregate_by_interval(df: DataFrame) -> DataFrame:
        interval_keys = [bucket, period_start_ms("first_at", gap_seconds * SECOND_MS)]
        return (
            df.groupBy("symbol", *interval_keys).agg(*interval_aggs).select(*df.columns)
        )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with ledger.first_deliveries(batch_id, batch_df) as new_df:
            intervals_df = new_df.selectExpr(
                "symbol",
                "received_at AS first_at",
                "received_at AS last_at",
                "1 AS tick_count",
            )
            interval_table.accumulate(batch_id, intervals_df, aggregate_by_interval)

    def read_sessions() -> DataFrame:
        gap_duration = F.make_interval(
            secs=seconds_between("first_at", "last_at") + gap_seconds
        )
        sessions_df = (
            interval_table.read()
            .groupBy("symbol", F.session_window("first_at", gap_duration))
            .agg(*interval_aggs)
        )
        return sessions_df.drop("session_window")

    arrivals_df = usable(ticks, present=["symbol"]).select(
        "tick_id", "symbol", "received_at"
    )
    return StreamJob(run_stream(arrivals_df, output, run, write_batch), read_sessions)


def volume_leaders(ticks: DataFrame, output: str, run: Run = LIVE) -> StreamJob:
    """Track each day's heavy-hitter symbols by volume, using a fixed number of counters per day."""
    volumes_df = sketches.symbol_and_total_volumes(ticks)
    day = F.col("load_date")
    return _merge_stream_into_table(
        volumes_df,
        output,
        run,
        day,
        sketches.shrink_volume_counters,
        sketches.volume_leaders,
    )


def _select_timestamped_quotes(ticks: DataFrame) -> DataFrame:
    return ticks.filter(F.col("bar_time").isNotNull()).withColumn(
        "quote_count", F.lit(1)
    )


def _merge_stream_into_table(
    rows: DataFrame,
    output: str,
    run: Run,
    partition_col: Column | None,
    reduce_func: Callable[[DataFrame], DataFrame],
    view_func: Callable[[DataFrame], DataFrame],
) -> StreamJob:
    """Merge a stream into a table using ``reduce_func``. The job's ``read()`` applies ``view_func`` to that table."""
    table = MergeTable(rows.sparkSession, output, partition_col, RETAINED_VERSIONS)
    query = run_stream(
        rows,
        output,
        run,
        lambda batch_df, batch_id: table.accumulate(batch_id, batch_df, reduce_func),
    )
    return StreamJob(query, lambda: view_func(table.read()))
