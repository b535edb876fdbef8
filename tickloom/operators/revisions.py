"""Apply source revisions (cancellations and corrections) to ticks and to the averages derived from them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.clock import TEN_MINUTE_WINDOWS, Windows, sliding_window
from tickloom.functions.numbers import is_finite
from tickloom.functions.wire import BAR_FIELDS
from tickloom.operators.series import segment_series, max_of, sum_of
from tickloom.operators.ticks import usable
from tickloom.operators.totals import WINDOW_KEY, with_window_end
from tickloom.workspace import broadcast_if_small

CANCEL = "cancel"
CORRECT = "correct"
# Revised ticks and their affected windows are broadcast up to this row count and shuffled above it.
MAX_BROADCAST_ROWS = 1_000_000


def consolidate_revisions(revisions: DataFrame) -> DataFrame:
    """Merge each tick's revisions into one row with ``cancelled``, ``correction_count`` and ``new_<field>``.

    A cancellation is final. Each field takes its latest non-null correction, by ``revised_at`` then ``revision_id``.
    """
    is_correction = F.col("kind") == CORRECT

    def get_latest_correction(field: str) -> Column:
        return F.max(
            F.when(
                is_correction & F.col(field).isNotNull(),
                F.struct("revised_at", "revision_id", field),
            )
        )[field]

    return revisions.groupBy("tick_id").agg(
        F.bool_or(F.col("kind") == CANCEL).alias("cancelled"),
        F.count_if(is_correction).alias("correction_count"),
        *(get_latest_correction(field).alias(f"new_{field}") for field in BAR_FIELDS),
    )


def corrected_values(*extra_cols: str) -> dict[str, Column]:
    """Map each bar field and each of ``extra_cols`` to ``new_<name>``, falling back to the original value if null."""
    return {
        name: F.coalesce(f"new_{name}", name) for name in (*BAR_FIELDS, *extra_cols)
    }


def apply_revisions(ticks: DataFrame, net_revisions: DataFrame) -> DataFrame:
    """Apply consolidated revisions to ticks, which must have a ``correction_count`` column. This is idempotent."""
    changes = net_revisions.withColumnRenamed(
        "correction_count", "new_correction_count"
    )
    return (
        ticks.join(changes, "tick_id", "left")
        .filter(~F.col("cancelled").eqNullSafe(True))
        .withColumns(corrected_values("correction_count"))
        .select(*ticks.columns)
    )


def tick_versions(ticks: DataFrame, revisions: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of deduplicated ticks: 1-based versions, valid over ``[valid_from, valid_to)``.

    A revision takes effect when issued, but not before its tick was received. A cancellation ends the history.
    """
    is_cancellation = F.col("kind") == CANCEL
    order = ["revised_at", "revision_id"]
    latest_values = {
        f"new_{name}": max_of(F.when(F.col(name).isNotNull(), F.struct(*order, name)))
        for name in BAR_FIELDS
    }
    series = segment_series(
        revisions.filter(F.col("kind").isin(CANCEL, CORRECT)),
        ["tick_id"],
        ["kind", *BAR_FIELDS],
        order,
    )
    revision_history = series.running(
        number=sum_of(F.lit(1)),
        cancellations=sum_of(is_cancellation.cast("int")),
        **latest_values,
    )

    # The n-th revision ends version n and, if it is a correction, starts version n + 1.
    is_start = F.col("starts") == 1
    versions = (
        revision_history.filter(F.col("cancellations") == is_cancellation.cast("int"))
        .withColumn(
            "starts",
            F.explode(F.when(is_cancellation, F.lit([0])).otherwise(F.lit([0, 1]))),
        )
        .groupBy(
            "tick_id",
            (F.col("number") + F.col("starts")).cast("int").alias("version_no"),
        )
        .agg(
            F.max(F.when(is_start, F.col("revised_at"))).alias("starts_at"),
            F.max(F.when(~is_start, F.col("revised_at"))).alias("ends_at"),
            *(
                F.max(F.when(is_start, F.col(f"new_{name}")[name])).alias(f"new_{name}")
                for name in BAR_FIELDS
            ),
        )
    )
    return ticks.join(versions, "tick_id", "left").select(
        "tick_id",
        F.coalesce("version_no", F.lit(1)).alias("version_no"),
        "symbol",
        "ts",
        *(value.alias(name) for name, value in corrected_values().items()),
        F.greatest("received_at", "starts_at").alias("valid_from"),
        F.when(
            F.col("ends_at").isNotNull(), F.greatest("received_at", "ends_at")
        ).alias("valid_to"),
    )


def restated_averages(
    ticks: DataFrame, revisions: DataFrame, windows: Windows = TEN_MINUTE_WINDOWS
) -> DataFrame:
    """Compute the original and revised mean close for each window and symbol with a cancelled or corrected close.

    The first scan finds the affected windows and the second selects their ticks. Only those ticks are aggregated.
    """

    def average_finite(close: Column) -> Column:
        weight = F.when(is_finite(close), F.col("copies"))
        return F.sum(weight * close) / F.sum(weight)

    is_cancelled = F.col("cancelled").eqNullSafe(True)
    changes = consolidate_revisions(revisions).filter(
        is_cancelled | F.col("new_close").isNotNull()
    )
    changes = broadcast_if_small(
        changes.select("tick_id", "cancelled", "new_close"), MAX_BROADCAST_ROWS
    )
    revised_ticks = usable(ticks).join(changes, "tick_id", "left_semi")
    affected_windows = broadcast_if_small(
        revised_ticks.select(sliding_window("ts", windows), "symbol").distinct(),
        MAX_BROADCAST_ROWS,
    )

    # Duplicates count toward the averages, but are pre-aggregated to avoid skew in the join on tick_id.
    weighted_ticks = (
        usable(ticks)
        .select(sliding_window("ts", windows), "symbol", "tick_id", "close")
        .join(affected_windows, WINDOW_KEY, "left_semi")
        .groupBy(*WINDOW_KEY, "tick_id")
        .agg(F.first("close").alias("close"), F.count("*").alias("copies"))
    )
    averages = (
        weighted_ticks.join(changes, "tick_id", "left")
        .groupBy(*WINDOW_KEY)
        .agg(
            average_finite(F.col("close")).alias("old_avg_close"),
            average_finite(
                F.when(~is_cancelled, F.coalesce("new_close", "close"))
            ).alias("new_avg_close"),
        )
    )
    return with_window_end(averages)
