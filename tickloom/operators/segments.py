"""Range-partition long ordered series into consecutive segments of roughly equal size.

Boundaries are sampled rows, so they adapt to the data distribution, whether a symbol is active all day or in a
single burst. Sampling affects only the partitioning, never the results.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickloom.session import TASKS_PER_CORE, core_count
from tickloom.workspace import cached

SEGMENT_ROWS_SETTING = "spark.tickloom.segmentRows"
MIN_SEGMENT_ROWS = 50_000
MAX_SEGMENT_ROWS = 2_000_000
# Segment size grows to stay within this many boundaries, which bounds the broadcast tables with one row per boundary.
MAX_CUTS = 500_000
SAMPLES_PER_SEGMENT = 32

_TOLERATED_SAMPLED_COPIES = 4
# Spark adds the partition index to the seed, so seeds for independent samples must be far apart.
_INDEPENDENT_SEED = 2**40


@dataclass(frozen=True)
class SegmentBoundaries:
    """Segment boundaries. ``table`` holds each long series' keys and ``cuts``, the sorted array of its boundary rows.

    ``most`` is the maximum array length, and ``tasks`` is the estimated row count divided by the segment size.
    ``crowding`` holds rows with enough duplicates to skew a task. It is incomplete if it exceeds ``MAX_CUTS`` rows.
    """

    table: DataFrame | None = None
    most: int = 0
    tasks: int = 0
    crowding: pa.Table | None = None

    def thin_out(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Deduplicate the heavily duplicated rows. Avoids a shuffle unless there are more than ``MAX_CUTS`` of them."""
        if self.crowding is None:
            return df
        if len(self.crowding) > MAX_CUTS:
            return df.distinct()
        skewed_rows = df.sparkSession.createDataFrame(self.crowding)
        return df.join(F.broadcast(skewed_rows), list(keys), "left_anti").unionByName(
            skewed_rows
        )


def segment_rows(spark: SparkSession, row_count: int) -> int:
    """Return the target segment size (rows per task for a single key) for an input of ``row_count`` rows."""
    rows_per_task = row_count // (TASKS_PER_CORE * core_count(spark))
    configured_size = spark.conf.get(SEGMENT_ROWS_SETTING, None)
    target_size = (
        int(configured_size)
        if configured_size
        else min(max(rows_per_task, MIN_SEGMENT_ROWS), MAX_SEGMENT_ROWS)
    )
    return max(target_size, math.ceil(row_count / MAX_CUTS))


def find_segment_boundaries(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], min_rows: int
) -> SegmentBoundaries:
    """Select boundary rows for each series, roughly one segment apart and at least ``min_rows`` rows apart.

    The input is scanned once, sampling enough for the smallest segment size. The sample count sets the actual size.
    """
    spark = df.sparkSession
    min_segment_size = segment_rows(spark, 0)
    stride = max(min(SAMPLES_PER_SEGMENT, min_segment_size), min_rows)
    sample_fraction = min(1.0, stride / min_segment_size)
    with cached(df.sample(fraction=sample_fraction, seed=0)) as sample:
        row_count = round(sample.count() / sample_fraction)
        if row_count <= (segment_size := segment_rows(spark, row_count)):
            return SegmentBoundaries()
        subsample = sample.sample(
            fraction=min(1.0, stride / segment_size / sample_fraction),
            seed=_INDEPENDENT_SEED,
        )
        return replace(
            _boundaries_from_sample(subsample, keys, order, stride),
            tasks=row_count // segment_size,
        )


def _boundaries_from_sample(
    sample: DataFrame, keys: Sequence[str], order: Sequence[str], stride: int
) -> SegmentBoundaries:
    value_cols = [name for name in sample.columns if name not in (*keys, *order)]
    boundary = F.when(F.col("number") % stride == 0, F.struct(*order, *value_cols))
    distinct_rows = sample.groupBy(*sample.columns).agg(
        (F.count("*") > _TOLERATED_SAMPLED_COPIES).alias("is_crowding")
    )
    boundaries = (
        distinct_rows.withColumn(
            "number", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
        )
        .groupBy(*keys)
        .agg(
            F.sort_array(F.collect_list(boundary)).alias("cuts"),
            F.bool_or("is_crowding").alias("is_crowded"),
        )
        .filter((F.size("cuts") > 0) | F.col("is_crowded"))
        .toArrow()
    )
    max_boundaries = pc.max(pc.list_value_length(boundaries["cuts"])).as_py() or 0
    table = (
        sample.sparkSession.createDataFrame(boundaries.drop_columns("is_crowded"))
        if max_boundaries
        else None
    )
    skewed_rows = (
        distinct_rows.filter("is_crowding").drop("is_crowding").limit(MAX_CUTS + 1)
    )
    return SegmentBoundaries(
        table,
        max_boundaries,
        crowding=(
            skewed_rows.toArrow() if pc.any(boundaries["is_crowded"]).as_py() else None
        ),
    )


def assign_segments(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    boundaries: SegmentBoundaries,
) -> DataFrame:
    """Add ``segment_count`` per series and ``segment`` per row (the number of preceding boundaries, by binary search).

    If any series is segmented, also add ``cut_before``, the last row of the preceding segment.
    """
    df = df.withColumns({"segment_count": F.lit(1), "segment": F.lit(0)})
    if boundaries.table is None:
        return df

    segment, probe = F.col("segment"), F.col("probe")
    probe_is_before = F.lit(False)
    for name in reversed(order):
        probe_is_before = (probe[name] < F.col(name)) | (
            (probe[name] == F.col(name)) & probe_is_before
        )
    df = df.join(F.broadcast(boundaries.table), list(keys), "left")
    for step in (2**bit for bit in reversed(range(boundaries.most.bit_length()))):
        df = df.withColumn("probe", F.get("cuts", segment + (step - 1)))
        df = df.withColumn(
            "segment", F.when(probe_is_before, segment + step).otherwise(segment)
        )
    # The generator is an optimizer barrier: without it, the search steps would be inlined into one huge expression.
    return (
        df.withColumn("segment", F.explode(F.array(segment)))
        .withColumn("segment_count", F.coalesce(F.array_size("cuts"), F.lit(0)) + 1)
        .withColumn("cut_before", F.get("cuts", segment - 1))
        .drop("cuts", "probe")
    )
