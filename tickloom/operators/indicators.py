"""Standard technical indicators per symbol. There is no look-ahead: later ticks never change an earlier row."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.clock import MINUTE_MS, SLOT_MS, slot_end_ms, utc_date
from tickloom.functions.indicators import rsi_from_totals
from tickloom.functions.numbers import round_for_comparison
from tickloom.operators.series import segment_series, sum_of
from tickloom.operators.smoothing import ExponentialAverage, smooth
from tickloom.operators.ticks import usable

_TICK_KEY = ("tick_id", "symbol", "ts")


def rolling_bands(
    ticks: DataFrame, length: int = 20, deviations: float = 2.0
) -> DataFrame:
    """Compute Bollinger Bands over ``length`` closes: the mean +/- ``deviations`` population standard deviations."""
    series = segment_series(
        usable(ticks, finite=["close"]), ["symbol"], ["close"], min_rows=length - 1
    )
    rolling_window = series.within_segment.rowsBetween(1 - length, Window.currentRow)
    rolling_stats = series.with_lead_in(length - 1).withColumns(
        {
            "seen": F.row_number().over(series.within_segment),
            "avg_close": F.avg("close").over(rolling_window),
            "width": deviations * F.stddev_pop("close").over(rolling_window),
        }
    )
    return rolling_stats.filter((F.col("seen") >= length) & ~F.col("lead_in")).select(
        *_TICK_KEY,
        "avg_close",
        (F.col("avg_close") - F.col("width")).alias("lower_band"),
        (F.col("avg_close") + F.col("width")).alias("upper_band"),
    )


def exponential_averages(
    ticks: DataFrame, spans: Sequence[int] = (12, 26)
) -> DataFrame:
    """Compute ``ema_<span>`` of the close for each span, seeded with the symbol's first close and never reset."""
    series = segment_series(usable(ticks, finite=["close"]), ["symbol"], ["close"])
    averages = {
        f"ema_{span}": ExponentialAverage("close", 2 / (span + 1)) for span in spans
    }
    return smooth(series, averages).select(*_TICK_KEY, *averages)


def smoothed_rsi(ticks: DataFrame, period: int = 14) -> DataFrame:
    """Compute Wilder's RSI after a warm-up of ``period`` close-to-close changes. It is 50 if the price never moved."""
    closes = usable(ticks, finite=["close"])
    series = segment_series(
        closes, ["symbol"], ["close"], previous=["close"], min_rows=period + 1
    )
    change = F.col("close") - F.col("previous_close")
    changes = series.rows.filter(change.isNotNull()).withColumns(
        {
            "gain": F.greatest(change, F.lit(0.0)),
            "loss": F.greatest(-change, F.lit(0.0)),
        }
    )
    averages = {
        "avg_gain": ExponentialAverage("gain", 1 / period),
        "avg_loss": ExponentialAverage("loss", 1 / period),
    }
    smoothed = smooth(
        series.with_rows(changes.drop("close", "previous_close")),
        averages,
        warm_up=period,
    )
    rsi = F.least(
        F.coalesce(rsi_from_totals(F.col("avg_gain"), F.col("avg_loss")), F.lit(50.0)),
        F.lit(100.0),
    )
    return smoothed.select(*_TICK_KEY, rsi.alias("rsi"))


def session_vwap(ticks: DataFrame) -> DataFrame:
    """Compute the cumulative volume and volume-weighted average close (VWAP) within each day."""
    trades = usable(ticks, positive=["close", "volume"]).withColumn(
        "trade_date", utc_date("ts")
    )
    running_totals = segment_series(
        trades, ["symbol", "trade_date"], ["close", "volume"]
    ).running(
        day_volume=sum_of(F.col("volume")),
        turnover=sum_of(F.col("close") * F.col("volume")),
    )
    return running_totals.select(
        *_TICK_KEY,
        "day_volume",
        (F.col("turnover") / F.col("day_volume")).alias("vwap"),
    )


def on_balance_volume(ticks: DataFrame) -> DataFrame:
    """Compute the running sum of volume, added when the close rises and subtracted when it falls."""
    series = segment_series(
        usable(ticks, finite=["close", "volume"]),
        ["symbol"],
        ["close", "volume"],
        previous=["close"],
    )
    close = F.col("close")
    previous_close = F.col("previous_close")
    volume = F.col("volume")
    signed_volume = (
        F.when(close > previous_close, volume)
        .when(close < previous_close, -volume)
        .otherwise(0.0)
    )
    return series.running(balance_volume=sum_of(signed_volume)).select(
        *_TICK_KEY, "balance_volume"
    )


def average_crossovers(
    ticks: DataFrame, fast_minutes: int = 10, slow_minutes: int = 60
) -> DataFrame:
    """Find the five-minute slots in which a symbol's fast moving average close crosses above or below the slow one."""
    if any(
        minutes <= 0 or minutes * MINUTE_MS % SLOT_MS
        for minutes in (fast_minutes, slow_minutes)
    ):
        raise ValueError("both averages must span a whole number of five-minute slots")
    slot_totals = (
        usable(ticks, finite=["close"])
        .groupBy("symbol", slot_end_ms())
        .agg(F.sum("close").alias("sum_close"), F.count("*").alias("tick_count"))
    )
    # After aggregation, a symbol has at most one row per slot regardless of its tick count.
    symbol_window = Window.partitionBy("symbol").orderBy("slot_end_ms")

    def trailing_average(minutes: int) -> Column:
        trailing_window = symbol_window.rangeBetween(
            SLOT_MS - minutes * MINUTE_MS, Window.currentRow
        )
        return F.sum("sum_close").over(trailing_window) / F.sum("tick_count").over(
            trailing_window
        )

    side = F.col("side")
    return (
        slot_totals.withColumns(
            {
                "fast_avg": trailing_average(fast_minutes),
                "slow_avg": trailing_average(slow_minutes),
            }
        )
        .withColumn(
            "side",
            F.signum(round_for_comparison(F.col("fast_avg") - F.col("slow_avg"))),
        )
        .filter(side != 0)
        .withColumn("previous_side", F.lag(side).over(symbol_window))
        .filter(side != F.col("previous_side"))
        .withColumn("direction", F.when(side > 0, "up").otherwise("down"))
        .select("symbol", "slot_end_ms", "fast_avg", "slow_avg", "direction")
    )
