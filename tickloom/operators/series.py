"""Skew-resistant window operations over ordered series of any length, such as all ticks of a symbol.

A window partitioned by symbol would sort a hot symbol's entire history in one task. Instead, long series are split
into segments, and window functions run within each segment. State from preceding segments comes from a small
table with one row per segment. Rows are shuffled and sorted once, then materialized for both uses. Series that fit
in a single segment avoid this overhead.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tickloom.operators.segments import assign_segments, find_segment_boundaries
from tickloom.operators.ticks import TICK_ORDER
from tickloom.session import core_count, skewed_task_count
from tickloom.workspace import materialize_preserving_partitioning


class MergeableAggregate(NamedTuple):
    """An aggregate of ``value`` whose partial results can be merged across segments."""

    aggregate: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]
    value: Column


def sum_of(value: Column) -> MergeableAggregate:
    return MergeableAggregate(
        F.sum, lambda left, right: F.coalesce(left + right, left, right), value
    )


def min_of(value: Column) -> MergeableAggregate:
    return MergeableAggregate(F.min, F.least, value)


def max_of(value: Column) -> MergeableAggregate:
    return MergeableAggregate(F.max, F.greatest, value)


@dataclass(frozen=True)
class Series:
    """Ordered series of deduplicated rows, created by :func:`segment_series`.

    ``rows`` includes ``segment``, a 0-based index within each series, and the series' ``segment_count``.
    ``is_cut`` is true if any series has more than one segment.
    """

    rows: DataFrame
    keys: Sequence[str]
    order: Sequence[str]
    is_cut: bool
    is_stored: bool = False

    @property
    def segment_key(self) -> list[str]:
        """The columns that identify a segment. Includes ``segment_count`` so filters on it are pushed below windows."""
        return [*self.keys, "segment_count", "segment"]

    @property
    def placement(self) -> list[str]:
        """The columns by which the rows are partitioned."""
        return [*self.keys, "segment"] if self.is_cut else [*self.keys]

    @property
    def within_segment(self) -> WindowSpec:
        return Window.partitionBy(*self.segment_key).orderBy(*self.order)

    @property
    def so_far_in_segment(self) -> WindowSpec:
        return self.within_segment.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )

    @property
    def cut_rows(self) -> DataFrame:
        """The rows that belong to multi-segment series."""
        return self.rows.filter(F.col("segment_count") > 1)

    def with_rows(self, df: DataFrame) -> "Series":
        """Return a copy with the same segmentation over ``df``, a filtered or extended version of :attr:`rows`."""
        return replace(self, rows=df)

    def stored(self) -> "Series":
        """Return the series with its rows materialized for reuse, preserving their partitioning."""
        return (
            self
            if self.is_stored
            else replace(
                self,
                rows=materialize_preserving_partitioning(self.rows),
                is_stored=True,
            )
        )

    def running(self, **aggregates: MergeableAggregate) -> DataFrame:
        """Add cumulative aggregates from the first row of each series through the current row."""
        if self.is_cut and not self.is_stored:
            return self.stored().running(**aggregates)
        segment_aggs = {
            name: agg.aggregate(agg.value) for name, agg in aggregates.items()
        }
        df = self.rows.withColumns(
            {
                name: value.over(self.so_far_in_segment)
                for name, value in segment_aggs.items()
            }
        )
        if not self.is_cut:
            return df
        prefix_aggs = {
            name: agg.aggregate(F.col(name)).over(self._earlier_segments)
            for name, agg in aggregates.items()
        }
        merged = {
            name: agg.merge(F.col("carried")[name], F.col(name))
            for name, agg in aggregates.items()
        }
        return (
            self._carry(df, segment_aggs, prefix_aggs)
            .withColumns(merged)
            .drop("carried")
        )

    def numbered(self) -> DataFrame:
        """Add each row's 1-based ``position`` in its series and the series' ``length``."""
        if self.is_cut and not self.is_stored:
            return self.stored().numbered()
        df = self.rows.select(
            "*",
            F.row_number().over(self.within_segment).cast("long").alias("position"),
            F.count("*").over(Window.partitionBy(*self.segment_key)).alias("length"),
        )
        if not self.is_cut:
            return df
        cross_segment_aggs = {
            "earlier_rows": F.sum("rows").over(self._earlier_segments),
            "all_rows": F.sum("rows").over(Window.partitionBy(*self.keys)),
        }
        return (
            self._carry(df, {"rows": F.count("*")}, cross_segment_aggs)
            .withColumn(
                "position", F.col("position") + F.zeroifnull("carried.earlier_rows")
            )
            .withColumn("length", F.coalesce("carried.all_rows", "length"))
            .drop("carried")
        )

    def per_series(self, df: DataFrame, *aggregates: Column) -> DataFrame:
        """Aggregate ``df``, a subset of the series' rows, to one row per series for use with :meth:`attach`."""
        return df.groupBy(*self.keys, "segment_count").agg(*aggregates)

    def attach(self, series_stats: DataFrame) -> DataFrame:
        """Join each row to its series' row in ``series_stats``, which is replicated per segment to avoid hot keys."""
        replicated = series_stats.withColumn(
            "segment", F.explode(F.sequence(F.lit(0), F.col("segment_count") - 1))
        )
        return self.rows.join(
            replicated.drop(*{*self.segment_key} - {*self.placement}), self.placement
        )

    def with_lead_in(self, lookback: int) -> DataFrame:
        """Prepend copies of the preceding ``lookback`` rows to each segment, flagged by ``lead_in``.

        The series must have been segmented with ``min_rows`` of at least ``lookback``.
        """
        if self.is_cut and not self.is_stored:
            return self.stored().with_lead_in(lookback)
        original_rows = self.rows.withColumn("lead_in", F.lit(False))
        if not self.is_cut:
            return original_rows
        descending_window = Window.partitionBy(*self.segment_key).orderBy(
            *map(F.desc, self.order)
        )
        overlap_rows = (
            self.cut_rows.withColumn("from_end", F.row_number().over(descending_window))
            .filter(F.col("from_end") <= lookback)
            .withColumns({"segment": F.col("segment") + 1, "lead_in": F.lit(True)})
        )
        return original_rows.unionByName(overlap_rows.drop("from_end"))

    @property
    def _earlier_segments(self) -> WindowSpec:
        return (
            Window.partitionBy(*self.keys)
            .orderBy("segment")
            .rowsBetween(Window.unboundedPreceding, -1)
        )

    def _carry(
        self,
        df: DataFrame,
        segment_aggs: Mapping[str, Column],
        cross_segment_aggs: Mapping[str, Column],
    ) -> DataFrame:
        """Aggregate multi-segment series by segment, apply ``cross_segment_aggs`` and join the result as ``carried``.

        A series with n boundaries has n + 1 segments, so the boundary limit also bounds the broadcast size.
        """
        subtotals = self.cut_rows.groupBy(*self.segment_key).agg(
            *_alias_columns(segment_aggs)
        )
        segment_state = subtotals.select(
            *self.segment_key,
            F.struct(*_alias_columns(cross_segment_aggs)).alias("carried"),
        )
        return df.join(F.broadcast(segment_state), self.segment_key, "left")


def segment_series(
    df: DataFrame,
    keys: Sequence[str],
    value_cols: Sequence[str] = (),
    order: Sequence[str] = TICK_ORDER,
    previous: Sequence[str] = (),
    min_rows: int = 1,
) -> Series:
    """Partition ``df`` into one segmented series per value of ``keys``, keeping ``order`` and ``value_cols``.

    Key and order columns must be non-null, and rows are deduplicated on their combination. Each column in
    ``previous`` gets a lag column, ``previous_<name>``, with the preceding row's value. Every segment except the
    last in a series has at least ``min_rows`` rows. Sampling is eager and triggers a short Spark job.
    """
    spark = df.sparkSession
    df = df.select(*keys, *order, *value_cols)
    boundaries = find_segment_boundaries(df, keys, order, min_rows)

    # The sort makes duplicates adjacent at no extra cost, so only those that could skew a task are removed up front.
    segmented = assign_segments(
        boundaries.thin_out(df, [*keys, *order]), keys, order, boundaries
    )
    num_partitions = min(
        skewed_task_count(spark), max(core_count(spark), boundaries.tasks)
    )
    series = Series(segmented, keys, order, is_cut=boundaries.most > 0)
    series = series.with_rows(segmented.repartition(num_partitions, *series.placement))
    return series.with_rows(_deduplicate_series(series, previous))


def _deduplicate_series(series: Series, previous: Sequence[str]) -> DataFrame:
    """Keep the first row of each run of duplicates and add a lag column for each column in ``previous``."""
    lagged = {
        name: F.lag(name).over(series.within_segment)
        for name in (*series.order, *previous)
    }
    is_duplicate = F.lit(True)
    for name in series.order:
        is_duplicate &= lagged[name].eqNullSafe(F.col(name))

    def get_previous_value(name: str) -> Column:
        if not series.is_cut:
            return lagged[name]
        is_segment_start = lagged[series.order[0]].isNull()
        return F.when(is_segment_start, F.col("cut_before")[name]).otherwise(
            lagged[name]
        )

    flagged = series.rows.withColumns(
        {
            "is_copy": is_duplicate,
            **{f"previous_{name}": get_previous_value(name) for name in previous},
        }
    )
    return flagged.filter(~F.col("is_copy")).drop("is_copy", "cut_before")


def _alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]
