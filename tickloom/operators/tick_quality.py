"""Data quality checks on the tick history: invalid values, late arrivals, unlisted symbols and price outliers."""

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.clock import (
    SECOND_MS,
    TEN_MINUTE_WINDOWS,
    Windows,
    first_window_end_ms,
    last_window_end_ms,
    utc_date,
)
from tickloom.functions.numbers import round_for_comparison, is_finite
from tickloom.functions.wire import BAR_FIELDS, PRICE_FIELDS
from tickloom.operators.series import segment_series
from tickloom.operators.ticks import usable


def validity_violations() -> dict[str, Column]:
    """Return a violation predicate per validity rule. The last three apply only if all five bar fields are finite."""
    finite_checks = [is_finite(name) for name in BAR_FIELDS]
    missing_value = F.greatest(*(F.col(name).isNull() for name in BAR_FIELDS))
    non_finite = F.least(*finite_checks).eqNullSafe(False)
    all_finite = ~missing_value & ~non_finite
    out_of_range = (F.greatest("open", "close") > F.col("high")) | (
        F.least("open", "close") < F.col("low")
    )
    return {
        "missing_key": F.col("symbol").isNull() | F.col("ts").isNull(),
        "missing_value": missing_value,
        "non_finite": non_finite,
        "non_positive_price": all_finite & (F.least(*PRICE_FIELDS) <= 0),
        "negative_volume": all_finite & (F.col("volume") < 0),
        "out_of_range": all_finite & out_of_range,
    }


def tick_quality_report(ticks: DataFrame) -> DataFrame:
    """Count received rows, redelivered rows and violations of each rule per load date."""
    return ticks.groupBy(utc_date("received_at").alias("load_date")).agg(
        F.count("*").alias("row_count"),
        (F.count("*") - F.count_distinct("tick_id")).alias("redelivered"),
        *(
            F.count_if(is_violated).alias(rule)
            for rule, is_violated in validity_violations().items()
        ),
    )


def late_tick_impact(
    ticks: DataFrame,
    wait_seconds: Sequence[int] = (0, 60, 300, 900, 3600),
    windows: Windows = TEN_MINUTE_WINDOWS,
) -> DataFrame:
    """For each allowed lateness in ``wait_seconds``, count ticks that would miss none, some or all of their windows."""
    received_ms = F.unix_millis("received_at")
    delays = usable(ticks, present=["ts"]).select(
        (received_ms - first_window_end_ms("ts", windows)).alias("after_first_ms"),
        (received_ms - last_window_end_ms("ts", windows)).alias("after_last_ms"),
    )

    def compute_impact(allowed_lateness: int) -> Column:
        missed_first, missed_last = (
            F.col(name) >= allowed_lateness * SECOND_MS for name in delays.columns
        )
        return F.struct(
            F.lit(allowed_lateness).alias("wait_seconds"),
            F.count_if(~missed_first).alias("missed_none"),
            F.count_if(missed_first & ~missed_last).alias("missed_one"),
            F.count_if(missed_last).alias("missed_both"),
        )

    return delays.agg(
        F.array(*map(compute_impact, wait_seconds)).alias("impacts")
    ).select(F.inline("impacts"))


def unlisted_symbols(ticks: DataFrame, listings: DataFrame) -> DataFrame:
    """Return symbols missing from ``listings``, suggesting any listing that matches after trimming and uppercasing."""
    symbol_stats = (
        usable(ticks, present=["symbol"])
        .groupBy("symbol")
        .agg(
            F.count("*").alias("tick_count"),
            F.min("received_at").alias("first_seen"),
            F.max("received_at").alias("last_seen"),
        )
    )
    normalized = F.translate(
        F.trim("symbol"), string.ascii_lowercase, string.ascii_uppercase
    )
    suggestions = listings.select(F.col("symbol").alias("suggested_symbol"))
    return symbol_stats.join(listings, "symbol", "left_anti").join(
        suggestions, normalized == F.col("suggested_symbol"), "left"
    )


def price_outliers(
    ticks: DataFrame, min_ratio: float = 0.8, max_ratio: float = 1.2
) -> DataFrame:
    """Return ticks whose ratio of close to the symbol's exact daily median close is outside the given bounds.

    The median is selected by position from the day's sorted closes, so no single task has to hold all of them.
    """
    closes = usable(ticks, finite=["close"]).withColumn("trade_date", utc_date("ts"))
    series = segment_series(
        closes, ["symbol", "trade_date"], ["ts"], order=["close", "tick_id"]
    ).stored()
    middle_rows = series.numbered().filter(
        F.abs(2 * F.col("position") - F.col("length") - 1) <= 1
    )
    medians = series.per_series(
        middle_rows, F.avg("close").alias("median_close")
    ).filter(F.col("median_close") > 0)

    ratio = F.try_divide("close", "median_close")
    # Check the unrounded ratio first because it is far cheaper than rounding.
    is_outlier = ~ratio.between(min_ratio, max_ratio) & ~round_for_comparison(
        ratio
    ).between(min_ratio, max_ratio)
    return (
        series.attach(medians)
        .filter(is_outlier)
        .select("tick_id", "symbol", "ts", "close", "median_close")
    )
