"""Column expressions for profit and relative strength index (RSI) indicators."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickloom.functions.numbers import round_for_comparison

RSI_PERIOD = 10
RSI_DECIMALS = 6
OVERBOUGHT_THRESHOLD = 70
OVERSOLD_THRESHOLD = 30
NEUTRAL = "neutral"


def price_change() -> Column:
    """Return a bar's price change from ``open`` to ``close``."""
    return F.col("close") - F.col("open")


def bar_return() -> Column:
    """Return a bar's open-to-close price change as a fraction of ``open``."""
    return F.try_divide("close", "open") - 1


def net_profit(avg_close: Column, avg_open: Column) -> Column:
    """Return ``avg_close - avg_open`` if it is positive beyond floating-point error, otherwise 0.0."""
    profit = avg_close - avg_open
    return F.when(round_for_comparison(profit) > 0, profit).otherwise(0.0)


def relative_strength(
    total_gain: Column, total_loss: Column, period: int = RSI_PERIOD
) -> Column:
    """Return average gain divided by average loss over ``period``, or 0.0 if the average loss is zero."""
    avg_loss = total_loss / period
    return F.when(avg_loss == 0, 0.0).otherwise(
        F.try_divide(total_gain / period, avg_loss)
    )


def rsi_from_strength(strength: Column) -> Column:
    """Compute RSI from relative strength. A strength of -1, only possible with a signed loss, returns ``-inf``."""
    return F.when(strength == -1, -math.inf).otherwise(
        100 - F.try_divide(F.lit(100), 1 + strength)
    )


def rsi_from_totals(total_gain: Column, total_loss: Column) -> Column:
    """Return RSI as gain over gain plus loss, in percent, or null if either total is null or their sum is zero."""
    return F.try_divide(100 * total_gain, total_gain + total_loss)


def rsi_zone(rsi: Column) -> Column:
    rounded_rsi = round_for_comparison(rsi, RSI_DECIMALS)
    return (
        F.when(rounded_rsi > OVERBOUGHT_THRESHOLD, "overbought")
        .when(rounded_rsi < OVERSOLD_THRESHOLD, "oversold")
        .otherwise(NEUTRAL)
    )
