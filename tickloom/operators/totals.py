"""Windowed aggregations per symbol, for batch DataFrames and watermarked streams.

Each is a single aggregation with a map-side partial aggregate, so a hot symbol shuffles one row per task and window.
Results keep Spark's ``window`` struct, which carries the watermark; :func:`with_window_end` flattens it for output.
"""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.clock import (
    TEN_MINUTE_WINDOWS,
    Windows,
    output_id,
    sliding_window,
)
from tickloom.functions.indicators import net_profit, price_change, relative_strength
from tickloom.functions.wire import PRICE_FIELDS
from tickloom.operators.ticks import gain_bars, loss_bars, select_measure, usable

WINDOW_KEY = ["window", "symbol"]


def aggregate_per_window(
    ticks: DataFrame, windows: Windows, *agg_exprs: Column
) -> DataFrame:
    """Group by sliding window over ``ts`` and by symbol, and apply ``agg_exprs``."""
    return ticks.groupBy(sliding_window("ts", windows), "symbol").agg(*agg_exprs)


def with_window_end(df: DataFrame) -> DataFrame:
    """Replace the ``window`` struct with a leading ``window_end_ms`` column."""
    return df.select(output_id(), *df.drop("window").columns)


def tick_count() -> Column:
    return F.count("*").alias("tick_count")


def gains_and_losses() -> list[Column]:
    """Return the ``total_gain`` and ``total_loss`` aggregates. Each is positive, or null if no bar qualifies."""
    change = price_change()
    return [
        F.sum(F.when(change > 0, change)).alias("total_gain"),
        F.sum(F.when(change < 0, -change)).alias("total_loss"),
    ]


def measures_for_fields(fields: Collection[str]) -> list[Column]:
    """Return every aggregate that can be computed from ``fields``. Spark prunes those unused downstream."""
    agg_exprs = [
        tick_count(),
        *(
            F.avg(price).alias(f"avg_{price}")
            for price in PRICE_FIELDS
            if price in fields
        ),
    ]
    if "open" in fields and "close" in fields:
        profit = net_profit(F.avg("close"), F.avg("open")).alias("profit")
        agg_exprs += [
            profit,
            *gains_and_losses(),
            F.count_if(price_change() < 0).alias("loss_count"),
        ]
    if "volume" in fields:
        agg_exprs.append(F.sum("volume").alias("total_volume"))
    return agg_exprs


def window_measures(
    ticks: DataFrame, fields: Collection[str], windows: Windows = TEN_MINUTE_WINDOWS
) -> DataFrame:
    """Compute the windowed aggregates for ``fields``, using only ticks where all of those fields are finite."""
    return aggregate_per_window(
        select_measure(ticks, *fields), windows, *measures_for_fields(fields)
    )


def price_totals(ticks: DataFrame, windows: Windows = TEN_MINUTE_WINDOWS) -> DataFrame:
    """Compute ``tick_count``, ``sum_open``, ``sum_close`` and ``total_volume``, which are additive across loads."""
    return aggregate_per_window(
        usable(ticks, finite=["open", "close", "volume"]),
        windows,
        tick_count(),
        F.sum("open").alias("sum_open"),
        F.sum("close").alias("sum_close"),
        F.sum("volume").alias("total_volume"),
    )


def average_price(
    ticks: DataFrame, price_col: str, windows: Windows = TEN_MINUTE_WINDOWS
) -> DataFrame:
    """Compute ``tick_count`` and the unweighted mean ``avg_<price_col>`` per window and symbol."""
    return window_measures(ticks, [price_col], windows)


def total_volume(ticks: DataFrame, windows: Windows = TEN_MINUTE_WINDOWS) -> DataFrame:
    """Compute ``tick_count`` and ``total_volume`` per window and symbol."""
    return window_measures(ticks, ["volume"], windows)


def window_profits(
    ticks: DataFrame, windows: Windows = TEN_MINUTE_WINDOWS
) -> DataFrame:
    """Compute ``profit`` as mean close minus mean open, floored at 0.0, over ticks that have both prices."""
    return window_measures(ticks, ["open", "close"], windows).select(
        *WINDOW_KEY, "profit"
    )


def total_gains(ticks: DataFrame, windows: Windows = TEN_MINUTE_WINDOWS) -> DataFrame:
    """Compute ``gain_count`` and ``total_gain`` for symbols with a rising bar in the window."""
    total = F.sum("price_change").alias("total_gain")
    return aggregate_per_window(
        gain_bars(usable(ticks)), windows, F.count("*").alias("gain_count"), total
    )


def total_losses(ticks: DataFrame, windows: Windows = TEN_MINUTE_WINDOWS) -> DataFrame:
    """Compute ``loss_count`` and ``total_loss`` (a positive amount) for symbols with a falling bar in the window."""
    total = F.sum(-F.col("price_change")).alias("total_loss")
    return aggregate_per_window(
        loss_bars(usable(ticks)), windows, F.count("*").alias("loss_count"), total
    )


def join_close_open(closes: DataFrame, opens: DataFrame) -> DataFrame:
    """Join separately computed average closes and opens on window and symbol, and add ``net_profit``."""
    joined = closes.select(*WINDOW_KEY, "avg_close").join(
        opens.select(*WINDOW_KEY, "avg_open"), WINDOW_KEY
    )
    return joined.withColumn(
        "net_profit", net_profit(F.col("avg_close"), F.col("avg_open"))
    )


def join_gains_losses(gains: DataFrame, losses: DataFrame) -> DataFrame:
    """Join gains and losses on window and symbol, and add ``relative_strength``. Unmatched rows are dropped."""
    strength = relative_strength(F.col("total_gain"), F.col("total_loss"))
    return gains.join(losses, WINDOW_KEY).withColumn("relative_strength", strength)
