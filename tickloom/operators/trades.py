"""Maximum achievable trading profit and risk metrics per symbol."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.clock import utc_date
from tickloom.functions.numbers import round_for_comparison
from tickloom.operators.series import Series, segment_series, max_of, min_of
from tickloom.operators.ticks import TICK_ORDER, usable

_SYMBOL_DAY_KEY = ["symbol", "trade_date"]
# Two amounts that differ by more than this cannot be equal when rounded to nine decimal places.
_TIE_TOLERANCE = 2e-9


def best_single_trade(ticks: DataFrame) -> DataFrame:
    """Find the most profitable buy and subsequent sell per symbol and day.

    Ties are broken by earliest sell, then earliest buy. If no trade is profitable, profit is 0.0 and the IDs are null.
    """
    series = segment_series(_daily_closes(ticks), _SYMBOL_DAY_KEY, ["close"]).stored()
    tick_key = F.struct(*TICK_ORDER)
    gain = F.col("close") - F.col("cheapest")
    best_sell = F.min(
        F.struct(
            (-round_for_comparison(gain)).alias("behind"),
            tick_key.alias("tick"),
            "close",
            gain.alias("gain"),
        )
    )
    daily_sells = series.per_series(
        series.running(cheapest=min_of(F.col("close"))), best_sell.alias("sale")
    )

    # An earlier close may tie with the minimum after rounding, so find the buy tick in a second pass.
    profit = F.col("sale.close") - F.col("close")
    is_profitable = F.col("sale.behind") < 0
    matches_best = F.when(
        profit >= F.col("sale.gain") - _TIE_TOLERANCE,
        round_for_comparison(profit) == -F.col("sale.behind"),
    )
    buy_candidate = F.when(
        is_profitable & (tick_key < F.col("sale.tick")) & matches_best, tick_key
    )
    return (
        series.attach(daily_sells)
        .filter(buy_candidate.isNotNull() | (tick_key == F.col("sale.tick")))
        .groupBy(*_SYMBOL_DAY_KEY)
        .agg(
            F.max(F.when(is_profitable, F.col("sale.gain")).otherwise(0.0)).alias(
                "profit"
            ),
            F.min(buy_candidate)["tick_id"].alias("buy_tick_id"),
            F.max(F.when(is_profitable, F.col("sale.tick.tick_id"))).alias(
                "sell_tick_id"
            ),
        )
    )


def best_trades(ticks: DataFrame, most: int = 3) -> DataFrame:
    """Compute ``profit_1`` to ``profit_<most>``, the maximum profit per share from up to that many sequential trades.

    Trades are modelled as alternating buy and sell actions. The maximum cash flow for each action sequence is
    computed per segment of the history, and these partial results are then merged in segment order.
    """
    series = segment_series(usable(ticks, positive=["close"]), ["symbol"], ["close"])
    max_actions = 2 * most
    summaries = _best_action_sequences(series, max_actions)
    sorted_summaries = F.sort_array(
        F.collect_list(F.struct("segment", "buy_first", "sell_first"))
    )

    def merge_segment(cash: Column, summary: Column) -> Column:
        return F.array(
            *(
                _max_cash_after(cash, summary, num_actions)
                for num_actions in range(max_actions + 1)
            )
        )

    initial_cash = F.lit([0.0] + [-math.inf] * max_actions)
    result = summaries.groupBy("symbol").agg(
        F.aggregate(sorted_summaries, initial_cash, merge_segment).alias("cash")
    )
    result = result.withColumn("profit_1", F.col("cash")[2])
    for num_trades in range(2, most + 1):
        # Clamp floating-point error: an extra trade cannot reduce profit or earn more than the best single trade.
        floored_profit = F.greatest(
            F.col("cash")[2 * num_trades], F.col(f"profit_{num_trades - 1}")
        )
        result = result.withColumn(
            f"profit_{num_trades}",
            F.least(floored_profit, num_trades * F.col("profit_1")),
        )
    return result.drop("cash")


def daily_risk(ticks: DataFrame) -> DataFrame:
    """Compute realized ``volatility`` and ``max_drawdown`` (largest peak-to-trough decline) per symbol and day."""
    series = segment_series(
        _daily_closes(ticks), _SYMBOL_DAY_KEY, ["close"], previous=["close"]
    )
    log_return = F.log(F.col("close") / F.col("previous_close"))
    return (
        series.running(peak=max_of(F.col("close")))
        .groupBy(*_SYMBOL_DAY_KEY)
        .agg(
            F.count("*").alias("tick_count"),
            F.sqrt(F.coalesce(F.sum(log_return * log_return), F.lit(0.0))).alias(
                "volatility"
            ),
            F.max(1 - F.col("close") / F.col("peak")).alias("max_drawdown"),
        )
    )


def _best_action_sequences(series: Series, max_actions: int) -> DataFrame:
    """Compute each segment's maximum cash flow for 0 to ``max_actions`` alternating buy and sell actions.

    The ``buy_first`` and ``sell_first`` arrays hold the results for each starting action. A buy and a sell on the
    same tick cancel out, so "exactly n actions" also covers "at most n".
    """
    initial_signs = {"buy_first": -1, "sell_first": 1}
    df = series.rows.withColumns(
        {f"{sequence}_0": F.lit(0.0) for sequence in initial_signs}
    )
    for step in range(max_actions):
        cash_flows = {
            f"{sequence}_{step + 1}": F.col(f"{sequence}_{step}")
            + sign * (-1) ** step * F.col("close")
            for sequence, sign in initial_signs.items()
        }
        df = df.withColumns(
            {
                name: F.max(flow).over(series.so_far_in_segment)
                for name, flow in cash_flows.items()
            }
        )
    return df.groupBy(*series.segment_key).agg(
        *(
            F.array(
                *(F.max(f"{sequence}_{step}") for step in range(max_actions + 1))
            ).alias(sequence)
            for sequence in initial_signs
        )
    )


def _max_cash_after(cash: Column, summary: Column, num_actions: int) -> Column:
    """Return the maximum cash at the end of a segment after ``num_actions`` actions in total.

    ``cash[i]`` is the maximum cash after ``i`` actions before the segment.
    """
    candidates = (
        cash[i] + summary["sell_first" if i % 2 else "buy_first"][num_actions - i]
        for i in range(num_actions + 1)
    )
    return F.array_max(F.array(*candidates))


def _daily_closes(ticks: DataFrame) -> DataFrame:
    return usable(ticks, positive=["close"]).withColumn("trade_date", utc_date("ts"))
