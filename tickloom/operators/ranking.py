"""Rank symbols within each window by a metric in descending order, breaking ties by ascending symbol.

The input is already aggregated to one row per window and symbol, so window size is bounded by the number of symbols.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.numbers import round_for_comparison


def place(metric: Column) -> Column:
    """Return each symbol's unique, 1-based rank within its window."""
    return F.row_number().over(
        Window.partitionBy("window").orderBy(metric.desc(), "symbol")
    )


def top_ranked(metric: Column, *extra_cols: str) -> Column:
    """Aggregate a group into a struct with the ``symbol`` and ``extra_cols`` of its top-ranked row."""
    return F.min(F.struct((-metric).alias("behind"), "symbol", *extra_cols))


def rank_by_profit(profits: DataFrame) -> DataFrame:
    return profits.withColumn("profit_rank", place(round_for_comparison("profit")))


def rank_by_volume(volumes: DataFrame) -> DataFrame:
    return volumes.withColumn("volume_rank", place(F.col("total_volume")))


def top_per_window(
    df: DataFrame, metric: Column, extra_cols: Sequence[str]
) -> DataFrame:
    """Return the top-ranked row per window. Uses an aggregation instead of a sort, so it supports streaming."""
    top_rows = df.groupBy("window").agg(top_ranked(metric, *extra_cols).alias("top"))
    return top_rows.select(
        "window", *(f"top.{name}" for name in ("symbol", *extra_cols))
    )
