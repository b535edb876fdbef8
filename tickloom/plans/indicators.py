"""Resampled prices, technical indicators and trade statistics over each symbol's history."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.operators import indicators, resampling, trades
from tickloom.sources.tables import SHARE_SPLITS, TICKS


def candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chart bars at three zoom levels: five minutes, one hour and one day.

    All levels are made from the same ticks, so they agree with each other.
    """
    return resampling.candles(TICKS.read(spark, data_dir))


def filled_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill closes at five-minute intervals per symbol and day.

    Charts and comparisons need a price in every interval. A counter tracks how stale each filled price is.
    """
    return resampling.filled_closes(TICKS.read(spark, data_dir))


def split_adjusted_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute split-adjusted daily closes and volumes.

    Without the adjustment, a two-for-one split looks like a 50% price drop.
    """
    return resampling.split_adjusted_daily(
        TICKS.read(spark, data_dir), SHARE_SPLITS.read(spark, data_dir)
    )


def average_crossovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find where each symbol's ten-minute moving average crosses above or below its hourly one.

    Trend-following strategies use these crossovers as buy and sell signals.
    """
    return indicators.average_crossovers(TICKS.read(spark, data_dir))


def rolling_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Bollinger Bands: the 20-tick average close plus and minus two standard deviations.

    A close outside the bands is unusual relative to the symbol's recent prices.
    """
    return indicators.rolling_bands(TICKS.read(spark, data_dir))


def exponential_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exponential moving averages (EMAs) of the close with spans of 12 and 26 ticks.

    They react faster than a simple moving average, and their difference measures momentum.
    """
    return indicators.exponential_averages(TICKS.read(spark, data_dir))


def smoothed_rsi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Wilder's 14-period RSI at every tick.

    This is the RSI shown by charting tools. It uses close-to-close changes.
    """
    return indicators.smoothed_rsi(TICKS.read(spark, data_dir))


def session_vwap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the running intraday volume-weighted average price (VWAP) at every tick.

    Traders use it as a benchmark for their fills.
    """
    return indicators.session_vwap(TICKS.read(spark, data_dir))


def on_balance_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute on-balance volume (OBV): cumulative uptick volume minus downtick volume.

    It indicates whether buying or selling pressure dominates.
    """
    return indicators.on_balance_volume(TICKS.read(spark, data_dir))


def best_single_trade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the optimal buy and sell ticks per symbol and day, in hindsight.

    The profit is an upper bound for benchmarking single-trade strategies.
    """
    return trades.best_single_trade(TICKS.read(spark, data_dir))


def best_three_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's maximum profit per share from at most one, two or three trades, in hindsight.

    The differences between the three values show the marginal profit of each additional trade.
    """
    return trades.best_trades(TICKS.read(spark, data_dir), most=3)


def daily_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute realized volatility and maximum drawdown per symbol and day.

    Both are relative measures, so symbols at different price levels can be compared.
    """
    return trades.daily_risk(TICKS.read(spark, data_dir))
