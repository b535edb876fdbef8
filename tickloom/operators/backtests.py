"""Backtest the predictive power of the window analyses. Transaction costs are ignored."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.clock import (
    MINUTE_MS,
    SLOT_MS,
    TEN_MINUTE_WINDOWS,
    Windows,
    slot_date,
    slot_end_ms,
    window_date,
)
from tickloom.functions.indicators import RSI_DECIMALS, bar_return, rsi_from_totals
from tickloom.functions.numbers import round_for_comparison
from tickloom.operators import totals
from tickloom.operators.analyses import max_profit
from tickloom.operators.ticks import deduplicate_ticks, earliest, latest, usable

# A momentum rule buys on high RSI and sells on low RSI. A reversal rule does the opposite.
RULE_STYLES = {"momentum": 1, "reversal": -1}


def follow_leader_backtest(ticks: DataFrame) -> DataFrame:
    """Buy each window's most profitable symbol at its first close of the next five minutes and sell at its last."""
    valid_ticks = usable(ticks, positive=["open", "close"])
    trade_prices = valid_ticks.groupBy(
        (slot_end_ms() - SLOT_MS).alias("window_end_ms"), "symbol"
    ).agg(earliest("close").alias("buy_price"), latest("close").alias("sell_price"))
    leaders = (
        max_profit(valid_ticks)
        .filter(F.col("profit") > 0)
        .select("window_end_ms", "symbol")
    )
    intraday_window = Window.partitionBy(window_date()).orderBy("window_end_ms")
    return (
        leaders.join(trade_prices, ["window_end_ms", "symbol"], "left")
        .withColumn(
            "trade_ratio",
            F.coalesce(F.col("sell_price") / F.col("buy_price"), F.lit(1.0)),
        )
        .withColumn("day_growth", F.product("trade_ratio").over(intraday_window))
    )


def rsi_outcome_study(
    ticks: DataFrame, windows: Windows = TEN_MINUTE_WINDOWS
) -> DataFrame:
    """Count how often the price rose or fell in the next non-overlapping window, per ten-point RSI band."""
    price_change = round_for_comparison(F.col("avg_close") - F.col("avg_open"))
    next_window = (
        Window.partitionBy("symbol")
        .orderBy("window_end_ms")
        .rangeBetween(windows.length_ms, windows.length_ms)
    )
    rsi_col = round_for_comparison(
        rsi_from_totals(F.col("total_gain"), F.col("total_loss")), RSI_DECIMALS
    )
    outcome = F.col("outcome")
    return (
        totals.with_window_end(
            totals.window_measures(ticks, ["open", "close"], windows)
        )
        .select(
            rsi_col.alias("rsi"), F.max(price_change).over(next_window).alias("outcome")
        )
        .dropna()
        .groupBy(
            F.least(F.floor(F.col("rsi") / 10) * 10, F.lit(90))
            .cast("int")
            .alias("rsi_band")
        )
        .agg(
            F.count("*").alias("case_count"),
            F.count_if(outcome > 0).alias("rose"),
            F.count_if(outcome < 0).alias("fell"),
        )
        .withColumn("rise_share", F.col("rose") / F.col("case_count"))
    )


def walk_forward_tuning(
    ticks: DataFrame,
    window_minutes: Sequence[int] = (10, 20, 30, 60),
    thresholds: Sequence[int] = (55, 60, 70, 80, 90),
    training_days: int = 5,
) -> DataFrame:
    """For each trading day, select the best rule over the prior ``training_days`` and return its out-of-sample result.

    Rules are ranked by total return divided by the square root of the trade count, so that a few lucky trades cannot
    dominate the ranking. See :func:`daily_rule_results` for the rules.
    """
    rule_keys = ["window_minutes", "threshold", "style"]
    training_window = (
        Window.partitionBy(*rule_keys)
        .orderBy("trade_date")
        .rowsBetween(-training_days, -1)
    )
    score = round_for_comparison(F.col("train_return") / F.sqrt("train_trades"), 12)
    return (
        daily_rule_results(ticks, window_minutes, thresholds)
        .select(
            "trade_date",
            *rule_keys,
            F.sum("trades").over(training_window).alias("train_trades"),
            F.sum("total_return").over(training_window).alias("train_return"),
            F.col("trades").alias("test_trades"),
            F.col("total_return").alias("test_return"),
        )
        .filter(F.col("train_trades") > 0)
        .withColumn(
            "place",
            F.row_number().over(
                Window.partitionBy("trade_date").orderBy(score.desc(), *rule_keys)
            ),
        )
        .filter(F.col("place") == 1)
        .drop("place")
    )


def daily_rule_results(
    ticks: DataFrame, window_minutes: Sequence[int], thresholds: Sequence[int]
) -> DataFrame:
    """Compute ``trades`` and ``total_return`` per rule and day in a single pass over the ticks.

    Every five minutes, a rule evaluates each symbol's RSI over the last ``window_minutes`` and trades if it is above
    ``threshold`` or below ``100 - threshold``. A trade earns the mean bar return of the next five minutes. Outliers
    are kept, because excluding crashes would introduce look-ahead bias.
    """
    slots = (
        deduplicate_ticks(usable(ticks, positive=["open", "close"]))
        .groupBy("symbol", slot_end_ms())
        .agg(F.avg(bar_return()).alias("slot_return"), *totals.gains_and_losses())
    )
    symbol_window = Window.partitionBy("symbol").orderBy("slot_end_ms")

    def compute_rsi(minutes: int) -> Column:
        lookback_window = symbol_window.rangeBetween(
            SLOT_MS - minutes * MINUTE_MS, Window.currentRow
        )
        rsi_col = rsi_from_totals(
            F.sum("total_gain").over(lookback_window),
            F.sum("total_loss").over(lookback_window),
        )
        return F.struct(
            F.lit(minutes).alias("window_minutes"),
            round_for_comparison(rsi_col, RSI_DECIMALS).alias("rsi"),
        )

    def evaluate_rule(threshold: int, style: str) -> Column:
        side = F.when(F.col("rsi") > threshold, 1).when(
            F.col("rsi") < 100 - threshold, -1
        )
        return F.struct(
            F.lit(threshold).alias("threshold"),
            F.lit(style).alias("style"),
            F.count(side).alias("trades"),
            F.zeroifnull(RULE_STYLES[style] * F.sum(side * F.col("next_return"))).alias(
                "total_return"
            ),
        )

    slot_rsi = slots.select(
        slot_date().alias("trade_date"),
        F.max("slot_return")
        .over(symbol_window.rangeBetween(SLOT_MS, SLOT_MS))
        .alias("next_return"),
        F.array(*map(compute_rsi, window_minutes)).alias("readings"),
    )
    return (
        slot_rsi.filter(F.col("next_return").isNotNull())
        .select("trade_date", "next_return", F.inline("readings"))
        .groupBy("trade_date", "window_minutes")
        .agg(
            F.array(
                *(
                    evaluate_rule(threshold, style)
                    for threshold in thresholds
                    for style in RULE_STYLES
                )
            ).alias("results")
        )
        .select("trade_date", "window_minutes", F.inline("results"))
    )
