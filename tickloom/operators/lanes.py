"""Selective salting of hot keys, for skewed joins in which one key may hold a large share of one side's rows."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.operators.segments import MAX_CUTS, SAMPLES_PER_SEGMENT, segment_rows
from tickloom.workspace import materialize


@dataclass(frozen=True)
class SaltPlan:
    """A salting plan. ``crowded`` holds the salt bucket count per hot key, keyed by hash so null keys also match."""

    keys: Sequence[str]
    crowded: DataFrame | None = None

    def deal(self, df: DataFrame, *salt_cols: str) -> DataFrame:
        """Assign each row to one of its key's salt buckets (``lane``) by hashing ``salt_cols``.

        If no columns are given, the source partition ID is hashed. This can spread even identical rows, and a retried
        task assigns the same salts regardless of row order.
        """
        if self.crowded is None:
            return df.withColumn("lane", F.lit(0))
        salt = F.hash(*salt_cols) if salt_cols else F.xxhash64(F.spark_partition_id())
        return (
            self._with_lanes(df)
            .withColumn("lane", F.pmod(salt, "lanes").cast("int"))
            .drop("lanes")
        )

    def copy(self, df: DataFrame) -> DataFrame:
        """Replicate each row to every salt bucket (``lane``) of its key."""
        if self.crowded is None:
            return df.withColumn("lane", F.lit(0))
        all_salts = F.explode(F.sequence(F.lit(0), F.col("lanes") - 1))
        return self._with_lanes(df).withColumn("lane", all_salts).drop("lanes")

    def join(
        self,
        skewed_df: DataFrame,
        lookup_df: DataFrame,
        *salt_cols: str,
        how: str = "inner"
    ) -> DataFrame:
        """Join ``skewed_df``, salted by ``salt_cols``, to ``lookup_df``, which should have few rows per key."""
        if self.crowded is None:
            return skewed_df.join(lookup_df, list(self.keys), how)
        return (
            self.deal(skewed_df, *salt_cols)
            .join(self.copy(lookup_df), [*self.keys, "lane"], how)
            .drop("lane")
        )

    def _with_lanes(self, df: DataFrame) -> DataFrame:
        joined = df.join(
            F.broadcast(self.crowded),
            F.xxhash64(*self.keys) == F.col("key_hash"),
            "left",
        )
        return joined.drop("key_hash").fillna({"lanes": 1})


def plan_salts(
    df: DataFrame,
    keys: Sequence[str],
    row_count: int | None = None,
    lane_rows: int | None = None,
) -> SaltPlan:
    """Estimate each key's row count from a sample of ``df`` and allocate segment-sized salt buckets to cover it.

    ``lane_rows`` requests smaller buckets, as needed for wide rows. In either case, the number of hot keys has the same
    upper bound as a series' split points, so the hot key table is equally safe to broadcast.
    """
    row_count = df.count() if row_count is None else row_count
    bucket_size = segment_rows(df.sparkSession, row_count)
    if lane_rows:
        bucket_size = min(bucket_size, max(lane_rows, math.ceil(row_count / MAX_CUTS)))
    if row_count <= bucket_size:
        return SaltPlan(keys)
    samples_per_bucket = min(SAMPLES_PER_SEGMENT, bucket_size)
    hot_keys = materialize(
        df.sample(fraction=samples_per_bucket / bucket_size, seed=0)
        .groupBy(F.xxhash64(*keys).alias("key_hash"))
        .agg(F.ceil(F.count("*") / samples_per_bucket).cast("int").alias("lanes"))
        .filter(F.col("lanes") > 1)
    )
    return SaltPlan(keys, None if hot_keys.isEmpty() else hot_keys)
