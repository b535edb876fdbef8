"""Tests for the external shuffle: equivalence to a reference Fisher-Yates shuffle and lossless round trips."""

from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    sort_rows,
    uses_only_efficient_operators,
    preserves_conflicting_columns,
    with_conflicting_columns,
)
from tickloom.llm.expressions import indices
from tickloom.llm.sharding import (
    swap_index,
    fisher_yates,
    shuffle_into_shards,
    write_shards,
)


def assert_balanced_and_contiguous(rows, num_shards):
    slots_by_shard = [
        sorted(row.slot for row in rows if row.shard == shard)
        for shard in range(num_shards)
    ]
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard) and sum(
        map(len, slots_by_shard)
    ) == len(rows)
    assert max(map(len, slots_by_shard)) - min(map(len, slots_by_shard)) <= 1


def test_fisher_yates_matches_python_reference(spark):
    count, seed = F.col("count"), F.col("seed")
    cases = [
        (size, seed) for size in (0, 1, 2, 3, 4, 5, 17, 3000) for seed in range(25)
    ]
    swap_indices_col = F.transform(indices(count), lambda step: swap_index(seed, step))
    shuffled_df = spark.createDataFrame(cases, "count int, seed long").select(
        swap_indices_col, fisher_yates(count, seed)
    )
    for swap_indices, permutation in shuffled_df.collect():
        expected = list(range(len(swap_indices)))
        for step in reversed(range(len(swap_indices))):
            expected[step], expected[swap_indices[step]] = (
                expected[swap_indices[step]],
                expected[step],
            )
        assert permutation == expected


def test_permutations_are_uniformly_distributed(spark):
    counts = (
        spark.range(24_000)
        .groupBy(fisher_yates(F.lit(4), F.col("id")).alias("order"))
        .count()
        .collect()
    )
    assert len(counts) == 24 and all(870 < count < 1130 for _, count in counts)


def test_write_shards_writes_each_row_once_sorted_by_slot(spark, tmp_path):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, *map(str, range(300))]),
        *[(None, None)] * 3,
        *[(7, "again")] * 2,
    ]
    input_df = with_conflicting_columns(documents(spark, rows)).withColumn(
        "slot", F.lit("old")
    )
    written_rows = write_shards(input_df, str(tmp_path / "shards"), shards=4).collect()
    assert sort_rows((row.doc_id, row.text) for row in written_rows) == sort_rows(rows)
    assert_balanced_and_contiguous(written_rows, 4)
    assert preserves_conflicting_columns(written_rows)
    for file in tmp_path.glob("shards/shard=*/*.parquet"):
        assert (slots := pq.read_table(file)["slot"].to_pylist()) == sorted(slots)


def test_shuffle_order_depends_on_seed_not_partitioning(spark):
    def get_shuffled_ids(num_partitions, seed):
        shuffled_df = shuffle_into_shards(
            spark.range(0, 5000, 1, num_partitions), 2, seed
        )
        assert uses_only_efficient_operators(shuffled_df)
        return [row.id for row in shuffled_df.orderBy("shard", "slot").collect()]

    baseline_ids = get_shuffled_ids(1, seed=0)
    assert baseline_ids == get_shuffled_ids(7, seed=0) != get_shuffled_ids(1, seed=1)
    assert (
        2400
        < sum(
            row_id < next_id for row_id, next_id in zip(baseline_ids, baseline_ids[1:])
        )
        < 2600
    )
    assert 1150 < sum(row_id < 2500 for row_id in baseline_ids[:2500]) < 1350


def test_heavily_duplicated_row_is_distributed_across_all_shards(spark):
    result = shuffle_into_shards(
        spark.range(3000).select(F.greatest("id", F.lit(999)).alias("id")),
        4,
        bucket_bytes=500,
    )
    assert_balanced_and_contiguous(result := result.collect(), 4)
    duplicates_per_shard = Counter(row.shard for row in result if row.id == 999)
    assert (
        duplicates_per_shard.total() == 1000
        and min(duplicates_per_shard[shard] for shard in range(4)) > 190
    )


@pytest.mark.parametrize("count", [0, 1, 3])
def test_handles_fewer_rows_than_shards(spark, tmp_path, count):
    written_rows = write_shards(
        spark.range(count), str(tmp_path / "shards"), shards=8
    ).collect()
    assert len(written_rows) == count
    assert_balanced_and_contiguous(written_rows, 8)
