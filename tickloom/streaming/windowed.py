"""Windowed streaming jobs that append final results to a table once the watermark passes the end of each window.

Open windows are held in Spark's state store, so they survive a restart.
"""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.clock import (
    SECOND_MS,
    TEN_MINUTE_WINDOWS,
    Windows,
    first_window_end_ms,
    last_window_end_ms,
    output_id,
    sliding_window,
)
from tickloom.operators import market, ranking, sketches, totals
from tickloom.operators.quotes import DROP, FAIL, parse_volumes
from tickloom.operators.ticks import usable
from tickloom.operators.totals import with_window_end
from tickloom.sinks.increment_log import IncrementLog
from tickloom.sources.topic import decode_topic_messages
from tickloom.streaming.run import (
    LIVE,
    Clock,
    Run,
    StreamJob,
    append_windows,
    run_windowed_stream,
)

_HOURLY_WINDOWS = Windows(length_seconds=3600, slide_seconds=3600)


def feed_volumes(
    lines: DataFrame,
    output: str,
    run: Run = LIVE,
    windows: Windows = TEN_MINUTE_WINDOWS,
    on_error: str = FAIL,
) -> StreamJob:
    """Compute the feed's quote count and total volume per symbol and window."""
    clock = Clock.of_windows(run, lines, "arrived_at", windows)
    volumes_df = totals.total_volume(
        parse_volumes(clock.timed(), on_error), windows
    ).select(
        F.unix_millis("window.start").alias("window_start_ms"),
        output_id(),
        "symbol",
        F.col("tick_count").alias("quote_count"),
        "total_volume",
    )
    return append_windows(volumes_df, clock, output)


def volume_ranking(
    lines: DataFrame,
    output: str,
    run: Run = LIVE,
    windows: Windows = TEN_MINUTE_WINDOWS,
    on_error: str = FAIL,
) -> StreamJob:
    """Rank the feed's symbols by volume and write the full ranking for each window."""
    clock = Clock.of_windows(run, lines, "arrived_at", windows)
    volumes_df = totals.total_volume(
        parse_volumes(clock.timed(), on_error), windows
    ).drop("tick_count")
    return append_windows(
        volumes_df,
        clock,
        output,
        lambda df: with_window_end(ranking.rank_by_volume(df)),
    )


def close_open_profits(
    ticks: DataFrame,
    output: str,
    run: Run = LIVE,
    windows: Windows = TEN_MINUTE_WINDOWS,
) -> StreamJob:
    """Compute net profits with a stream-stream join of average close and open prices, windowed by arrival time."""
    prices_df = ticks.select("tick_id", "symbol", "open", "close", "received_at")
    clock = Clock.of_windows(run, prices_df, "received_at", windows)
    watermarked_df = clock.timed().withColumnRenamed("received_at", "ts")
    close_df, open_df = (
        totals.average_price(watermarked_df, price_col, windows)
        for price_col in ("close", "open")
    )
    return append_windows(
        with_window_end(totals.join_close_open(close_df, open_df)), clock, output
    )


def event_time_average(
    ticks: DataFrame,
    output: str,
    run: Run = LIVE,
    windows: Windows = TEN_MINUTE_WINDOWS,
) -> StreamJob:
    """Compute the event-time moving average. A window accepts ticks until ``run.wait_seconds`` after its end.

    Lateness is determined by each tick's ``received_at``, so the result does not depend on micro-batch
    boundaries. Ticks that are late for all their windows are written to :func:`late_ticks`.
    """
    spark = ticks.sparkSession
    allowed_lateness_ms = run.wait_seconds * SECOND_MS
    logs = {
        "average": IncrementLog(spark, f"{output}/averages"),
        "late": late_ticks(spark, output),
    }

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        for struct_col, log in logs.items():
            log.append(
                batch_id,
                batch_df.filter(F.col(struct_col).isNotNull()).select(
                    f"{struct_col}.*"
                ),
            )

    # Each window's closing time already includes the allowed lateness, so the watermark must not add it again.
    clock = Clock(
        replace(run, wait_seconds=0),
        ticks,
        "received_at",
        _next_window_close_ms(windows, allowed_lateness_ms),
    )
    valid_df = usable(clock.timed(), finite=["close"])
    averages_df = _average_on_time_ticks(valid_df, windows, allowed_lateness_ms).select(
        F.struct("*").alias("average")
    )
    late_df = valid_df.filter(
        F.unix_millis("received_at")
        >= last_window_end_ms("ts", windows) + allowed_lateness_ms
    )
    combined_df = averages_df.unionByName(
        late_df.select(F.struct("*").alias("late")), allowMissingColumns=True
    )
    return StreamJob(
        run_windowed_stream(combined_df, clock, output, write_batch),
        logs["average"].read,
    )


def late_ticks(spark: SparkSession, output: str) -> IncrementLog:
    """Return the log of late ticks for the :func:`event_time_average` job that writes to ``output``."""
    return IncrementLog(spark, f"{output}/late_ticks")


def sector_leaders(
    messages: DataFrame,
    output: str,
    run: Run = LIVE,
    *,
    listings: DataFrame,
    windows: Windows = TEN_MINUTE_WINDOWS,
) -> StreamJob:
    """Find the highest-volume symbol per sector and window from topic messages."""
    # Deduplication state expires when the watermark passes a message's timestamp, so that is when it becomes late.
    clock = Clock(
        run, messages, "published_at", F.ceil(F.unix_micros("published_at") / 1000)
    )
    quotes_df = parse_volumes(decode_topic_messages(clock.timed()), DROP)
    volumes_df = totals.total_volume(
        _deduplicate_stream(
            quotes_df.select("ts", "message_id", "quote_no", "symbol", "volume")
        ),
        windows,
    )
    return append_windows(
        volumes_df, clock, output, lambda df: market.sector_leaders(df, listings)
    )


def delay_quantiles(ticks: DataFrame, output: str, run: Run = LIVE) -> StreamJob:
    """Compute approximate hourly quantiles of delivery delay."""
    clock = Clock.of_windows(
        run, ticks.select("ts", "received_at"), "received_at", _HOURLY_WINDOWS
    )
    return append_windows(sketches.delay_quantiles(clock.timed()), clock, output)


def _next_window_close_ms(windows: Windows, allowed_lateness_ms: int) -> Column:
    """Return the closing time of a tick's earliest window still open on arrival, or null if all had closed."""
    lateness_cutoff = F.timestamp_millis(
        F.unix_millis("received_at") - allowed_lateness_ms
    )
    end_ms = first_window_end_ms(F.greatest("ts", lateness_cutoff), windows)
    return F.when(
        end_ms <= last_window_end_ms("ts", windows), end_ms + allowed_lateness_ms
    )


def _average_on_time_ticks(
    ticks: DataFrame, windows: Windows, allowed_lateness_ms: int
) -> DataFrame:
    """Average the close price per symbol and window over ticks received before the window's closing time.

    The closing time inherits the watermark of ``received_at``, so windows close by arrival time and future-dated
    event times cannot close them early.
    """
    closes_at = F.timestamp_millis(F.col("window_end_ms") + allowed_lateness_ms)
    watermarked_closes_at = closes_at.alias(
        "closes_at", metadata=ticks.schema["received_at"].metadata
    )
    return (
        with_window_end(
            ticks.select(
                "symbol", "close", "received_at", sliding_window("ts", windows)
            )
        )
        .filter(F.col("received_at") < closes_at)
        .select(watermarked_closes_at, "window_end_ms", "symbol", "close")
        .groupBy("closes_at", "window_end_ms", "symbol")
        .agg(totals.tick_count(), F.avg("close").alias("avg_close"))
        .drop("closes_at")
    )


def _deduplicate_stream(df: DataFrame) -> DataFrame:
    """Deduplicate a watermarked stream. Unlike ``dropDuplicates``, this partially aggregates before the shuffle."""
    return df.groupBy(*df.columns).count().drop("count")
