"""Individual stages of the four analyses, for tracing a reported value back to its input."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions import clock, indicators, text
from tickloom.operators import analyses, quotes, ranking, ticks, totals
from tickloom.operators.quotes import DROP
from tickloom.operators.totals import with_window_end
from tickloom.sinks import reports
from tickloom.sources.tables import FEED_LINES, TICKS
from tickloom.workspace import new_temp_path


def explode_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode parseable feed lines into one row per quote, with the raw symbol and timestamp."""
    quotes_df = quotes.explode_quotes(FEED_LINES.read(spark, data_dir)).filter(
        F.col("quote_no") > 0
    )
    sent_time = F.col("quote.timestamp").alias("sent_time")
    return quotes_df.select(
        "file_name", "line_no", "quote_no", "quote.symbol", sent_time
    )


def parse_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse feed quotes into typed ticks, dropping invalid quotes."""
    return quotes.parse_ticks(FEED_LINES.read(spark, data_dir), on_error=DROP)


def parse_volumes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the volume of every feed quote that has one, regardless of its prices."""
    return quotes.parse_volumes(FEED_LINES.read(spark, data_dir), DROP)


def select_measure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the close prices used in the moving average."""
    return ticks.select_measure(TICKS.read(spark, data_dir), "close")


def gain_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bars that closed above their open."""
    return ticks.gain_bars(TICKS.read(spark, data_dir)).select(
        "tick_id", "symbol", "ts", "price_change"
    )


def loss_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bars that closed below their open."""
    return ticks.loss_bars(TICKS.read(spark, data_dir)).select(
        "tick_id", "symbol", "ts", "price_change"
    )


def sliding_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each tick to its sliding windows."""
    windowed_df = TICKS.read(spark, data_dir).select(
        "tick_id", "ts", clock.sliding_window("ts")
    )
    return windowed_df.selectExpr(
        "tick_id", "ts", "window.start AS window_start", "window.end AS window_end"
    )


def output_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the output ID and line count of each feed window."""
    counts_df = (
        FEED_LINES.read(spark, data_dir)
        .groupBy(clock.sliding_window("arrived_at"))
        .count()
    )
    return counts_df.select(clock.output_id(), F.col("count").alias("line_count"))


def price_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum and count open prices, close prices and volumes per symbol and window."""
    return with_window_end(totals.price_totals(TICKS.read(spark, data_dir)))


def average_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average open price per symbol and window."""
    return with_window_end(totals.average_price(TICKS.read(spark, data_dir), "open"))


def total_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum volume per symbol and window."""
    return with_window_end(totals.total_volume(TICKS.read(spark, data_dir)))


def total_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the price changes of rising bars per symbol and window."""
    return with_window_end(totals.total_gains(TICKS.read(spark, data_dir)))


def total_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the absolute price changes of falling bars per symbol and window."""
    return with_window_end(totals.total_losses(TICKS.read(spark, data_dir)))


def net_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute net profit per symbol and window, used to select the most profitable symbol."""
    return with_window_end(totals.window_profits(TICKS.read(spark, data_dir)))


def relative_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ratio of gains to losses for each symbol and window that has both."""
    measures_df = with_window_end(
        totals.window_measures(TICKS.read(spark, data_dir), ["open", "close"])
    )
    strength = indicators.relative_strength(F.col("total_gain"), F.col("total_loss"))
    return measures_df.select(
        "window_end_ms", "symbol", strength.alias("relative_strength")
    ).dropna()


def rsi_from_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each relative strength value with its relative strength index (RSI)."""
    strength_df = relative_strength(spark, data_dir)
    return strength_df.withColumn(
        "rsi", indicators.rsi_from_strength(F.col("relative_strength"))
    )


def top_per_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the highest-volume symbol per window, with its total volume and tick count."""
    volumes_df = totals.total_volume(TICKS.read(spark, data_dir))
    return with_window_end(
        ranking.top_per_window(
            volumes_df, F.col("total_volume"), ["total_volume", "tick_count"]
        )
    )


def profit_message(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the profit message for each window of the tick history."""
    return analyses.max_profit(TICKS.read(spark, data_dir)).select(
        "window_end_ms", "message"
    )


def volume_message(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the volume message for each window of the tick history."""
    return analyses.highest_volume(TICKS.read(spark, data_dir)).select(
        "window_end_ms", "message"
    )


def pair_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the total volume per symbol and window as a ``(SYMBOL,VALUE)`` report line."""
    line = text.format_pair_line(F.col("symbol"), F.col("total_volume"))
    return total_volume(spark, data_dir).select("window_end_ms", line.alias("line"))


def write_window_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a per-symbol volume report for each feed window and read the lines back."""
    output_dir = new_temp_path(spark, "volume_pairs")
    volumes_df = with_window_end(totals.total_volume(parse_volumes(spark, data_dir)))
    reports.write_window_pairs(volumes_df, output_dir, "total_volume")
    return reports.read_reports(spark, output_dir)


def write_window_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the one-line volume report for each feed window and read the lines back."""
    output_dir = new_temp_path(spark, "volume_reports")
    reports.write_window_report(
        analyses.highest_volume(parse_volumes(spark, data_dir)), output_dir
    )
    return reports.read_reports(spark, output_dir)
