"""Resample ticks to regular intervals: candles, forward-filled closes and split-adjusted daily values."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.clock import (
    MINUTE_MS,
    SLOT_MS,
    period_start_ms,
    slot_date,
    slot_end_ms,
    utc_date,
)
from tickloom.functions.wire import BAR_FIELDS
from tickloom.operators.ticks import deduplicate_ticks, earliest, latest, usable


def candles(ticks: DataFrame, span_minutes: Sequence[int] = (5, 60, 1440)) -> DataFrame:
    """Compute OHLCV candles per symbol and period for each interval in ``span_minutes``.

    Ticks are scanned once into base candles at the intervals' greatest common divisor, which are then rolled up.
    """
    base_interval_ms = math.gcd(*span_minutes) * MINUTE_MS
    high_low_aggs = [F.max("high").alias("high"), F.min("low").alias("low")]
    base_candles = (
        deduplicate_ticks(usable(ticks, finite=BAR_FIELDS))
        .groupBy("symbol", period_start_ms("ts", base_interval_ms).alias("part_ms"))
        .agg(
            earliest("open").alias("open"),
            *high_low_aggs,
            latest("close").alias("close"),
            F.sum("volume").alias("volume"),
            F.count("*").alias("tick_count"),
        )
    )
    start_ms = F.col("part_ms") - F.pmod(
        "part_ms", F.col("span_minutes").cast("long") * MINUTE_MS
    )
    return (
        base_candles.withColumn("span_minutes", F.explode(F.lit(list(span_minutes))))
        .groupBy("span_minutes", "symbol", start_ms.alias("start_ms"))
        .agg(
            F.min_by("open", "part_ms").alias("open"),
            *high_low_aggs,
            F.max_by("close", "part_ms").alias("close"),
            F.sum("volume").alias("volume"),
            F.sum("tick_count").alias("tick_count"),
        )
    )


def filled_closes(ticks: DataFrame) -> DataFrame:
    """Return a close for every five-minute slot between a symbol's first and last tick of each day.

    Empty slots are forward-filled with the last close, and ``idle_slots`` is the age of that close in slots.
    """
    slot_closes = (
        usable(ticks, finite=["close"])
        .groupBy("symbol", slot_end_ms())
        .agg(latest("close").alias("close"))
    )
    next_slot_end_ms = F.lead("slot_end_ms").over(
        Window.partitionBy("symbol", slot_date()).orderBy("slot_end_ms")
    )
    gap_slots = F.coalesce(
        ((next_slot_end_ms - F.col("slot_end_ms")) / SLOT_MS).cast("int") - 1, F.lit(0)
    )
    return (
        slot_closes.withColumn("pause", gap_slots)
        .withColumn("idle_slots", F.explode(F.sequence(F.lit(0), "pause")))
        .withColumn("slot_end_ms", F.col("slot_end_ms") + F.col("idle_slots") * SLOT_MS)
        .select("symbol", "slot_end_ms", "close", "idle_slots")
    )


def split_adjusted_daily(ticks: DataFrame, share_splits: DataFrame) -> DataFrame:
    """Return daily closes and volumes, split-adjusted as of the last trade date.

    Splits with no valid ratio or with an ex-date after that date are ignored. Repeated announcements are deduplicated.
    """
    trades = usable(ticks, finite=["close", "volume"])
    last_date = trades.agg(utc_date(F.max("ts"))).scalar()
    splits = share_splits.distinct().filter(
        (F.col("new_shares") > 0)
        & (F.col("old_shares") > 0)
        & (F.col("ex_date") <= last_date)
    )
    daily_bars = (
        deduplicate_ticks(trades)
        .groupBy("symbol", utc_date("ts").alias("trade_date"))
        .agg(latest("close").alias("close"), F.sum("volume").alias("volume"))
    )
    later_split_ratio = F.when(
        F.col("ex_date") > F.col("trade_date"),
        F.col("old_shares") / F.col("new_shares"),
    )
    factor = F.coalesce(F.product(later_split_ratio), F.lit(1.0))
    return (
        daily_bars.join(splits, "symbol", "left")
        .groupBy("symbol", "trade_date")
        .agg(
            factor.alias("split_factor"),
            (F.first("close") * factor).alias("adjusted_close"),
            (F.first("volume") / factor).alias("adjusted_volume"),
        )
    )
