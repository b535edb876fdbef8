"""The four window analyses. Each takes batch or streaming ticks and returns rows keyed by ``window_end_ms``.

Each analysis is one aggregation, :func:`~tickloom.operators.totals.window_measures`, followed by a post-processing
step. These steps are separate ``conclude_*`` functions so that a job can persist the intermediate measures.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.clock import TEN_MINUTE_WINDOWS, Windows
from tickloom.functions.indicators import relative_strength, rsi_from_strength
from tickloom.functions.numbers import round_for_comparison
from tickloom.functions.text import format_profit_message, format_volume_message
from tickloom.operators.ranking import top_per_window
from tickloom.operators.totals import WINDOW_KEY, with_window_end, window_measures


def moving_average(
    ticks: DataFrame, windows: Windows = TEN_MINUTE_WINDOWS
) -> DataFrame:
    """Compute ``tick_count`` and ``avg_close`` (the unweighted mean close) per symbol and window."""
    return conclude_moving_average(window_measures(ticks, ["close"], windows))


def max_profit(ticks: DataFrame, windows: Windows = TEN_MINUTE_WINDOWS) -> DataFrame:
    """Return each window's top ``symbol`` by ``profit`` (mean close minus mean open), with a ``message``.

    In a window where no symbol gained, ``symbol`` is null and ``profit`` is 0.0.
    """
    return conclude_max_profit(window_measures(ticks, ["open", "close"], windows))


def rsi(
    ticks: DataFrame,
    windows: Windows = TEN_MINUTE_WINDOWS,
    signed_single_loss: bool = False,
) -> DataFrame:
    """Compute ``loss_count`` and unsmoothed ``rsi`` for each symbol and window with both a rising and a falling bar.

    With ``signed_single_loss``, a single falling bar counts as a negative loss, which puts the RSI outside [0, 100].
    This option exists only for compatibility with legacy reports.
    """
    return conclude_rsi(
        window_measures(ticks, ["open", "close"], windows), signed_single_loss
    )


def highest_volume(
    ticks: DataFrame, windows: Windows = TEN_MINUTE_WINDOWS
) -> DataFrame:
    """Return each window's top ``symbol`` by ``total_volume``, with a ``message``."""
    return conclude_highest_volume(window_measures(ticks, ["volume"], windows))


def conclude_moving_average(measures: DataFrame) -> DataFrame:
    return with_window_end(measures.select(*WINDOW_KEY, "tick_count", "avg_close"))


def conclude_max_profit(measures: DataFrame) -> DataFrame:
    symbol, profit = F.col("symbol"), F.col("profit")
    length_seconds = F.unix_seconds("window.end") - F.unix_seconds("window.start")
    output_cols = {
        "symbol": F.when(profit > 0, symbol),
        "message": format_profit_message(symbol, profit, length_seconds),
    }
    return with_window_end(
        top_per_window(measures, round_for_comparison(profit), ["profit"]).withColumns(
            output_cols
        )
    )


def conclude_rsi(measures: DataFrame, signed_single_loss: bool = False) -> DataFrame:
    gain = F.col("total_gain")
    loss = F.col("total_loss")
    rsi_col = rsi_from_strength(relative_strength(gain, loss))
    if signed_single_loss:
        signed_loss = F.when(F.col("loss_count") == 1, -loss).otherwise(loss)
        sums_to_zero = round_for_comparison(gain + signed_loss) == 0
        rsi_col = F.when(sums_to_zero, -math.inf).otherwise(
            rsi_from_strength(relative_strength(gain, signed_loss))
        )
    valid_measures = measures.filter(gain.isNotNull() & loss.isNotNull())
    return with_window_end(
        valid_measures.select(*WINDOW_KEY, "loss_count", rsi_col.alias("rsi"))
    )


def conclude_highest_volume(measures: DataFrame) -> DataFrame:
    volume = F.col("total_volume")
    top_symbols = with_window_end(top_per_window(measures, volume, ["total_volume"]))
    return top_symbols.withColumn(
        "message", format_volume_message(F.col("symbol"), volume)
    )
