"""Streaming dashboards, alerts and aggregates, each run by replaying its full recorded input.

Jobs that manage their own state tables receive their input in two increments, with a restart in between.
"""

from pyspark.sql import DataFrame, SparkSession

from tickloom.operators.quotes import DROP
from tickloom.sources.tables import (
    FEED_LINES,
    LISTINGS,
    TICKS,
    TOPIC_MESSAGES,
    WATCHLIST_ENTRIES,
)
from tickloom.streaming import alerts, boards, windowed
from tickloom.streaming.replay import replay


def join_close_open(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute profit per symbol by joining independent streams of average close and open prices.

    A tick missing one price still contributes to the average of the other.
    """
    return replay(spark, TICKS, data_dir, windowed.close_open_profits)


def stream_event_time_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average close prices by event time, so delivery delays do not affect window assignment.

    Each window allows one minute of lateness. Ticks too late for all their windows are stored separately.
    """
    return replay(spark, TICKS, data_dir, windowed.event_time_average, increments=2)


def stream_quote_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each symbol's ticks, starting a new session after a gap of more than 15 minutes.

    Gaps between sessions indicate trading halts or source outages.
    """
    return replay(
        spark,
        TICKS.only("tick_id", "symbol"),
        data_dir,
        boards.quote_sessions,
        increments=2,
    )


def stream_sector_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the highest-volume symbol per sector and window from the topic stream.

    The market-wide report is dominated by a few high-volume symbols, which hides smaller sectors.
    """
    return replay(
        spark,
        TOPIC_MESSAGES,
        data_dir,
        windowed.sector_leaders,
        listings=LISTINGS.read(spark, data_dir),
    )


def stream_distinct_bar_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute deduplicated bar volume and raw quoted volume for each window of the feed.

    Collectors poll the same bar repeatedly, so summing all quotes overstates traded volume.
    """
    return replay(
        spark,
        FEED_LINES,
        data_dir,
        boards.distinct_bar_volume,
        increments=2,
        on_error=DROP,
    )


def stream_latest_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each symbol's latest close and its price range for that day.

    Out-of-order ticks never overwrite a newer price.
    """
    return replay(
        spark,
        TICKS.only("tick_id", "symbol", "ts", "close"),
        data_dir,
        boards.latest_quotes,
        increments=2,
    )


def stream_rsi_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert when a symbol's RSI crosses 70 or 30 in either direction.

    Only zone transitions are logged, so a symbol that stays overbought raises one alert.
    """
    return replay(
        spark, FEED_LINES, data_dir, alerts.rsi_alerts, increments=2, on_error=DROP
    )


def stream_target_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert with the triggering tick when a watchlist entry reaches its target price.

    Each entry triggers at most once, and only while it is active.
    """
    tick_source = TICKS.only("tick_id", "symbol", "close")
    entries = WATCHLIST_ENTRIES.read(spark, data_dir)
    return replay(
        spark,
        tick_source,
        data_dir,
        alerts.target_alerts,
        increments=2,
        entries=entries,
    )
