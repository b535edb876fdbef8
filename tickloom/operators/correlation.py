"""Exact pairwise correlations between symbols, over the slots in which both have a return.

A self-join of returns on slot would emit a row for every symbol pair in every slot. Instead, symbols are partitioned
into blocks of bounded size, and each tile (a pair of blocks) is computed by one task using matrix multiplication.
A tile processes the history one time slice at a time and merges the slices' moments, so memory use is bounded
and the shuffle grows linearly with the history. Only final correlations are emitted from a tile.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from functools import reduce
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.clock import SLOT_MS
from tickloom.functions.numbers import COMPARISON_DECIMALS
from tickloom.operators.components import connected_components
from tickloom.operators.returns import FLAT_DEVIATION, slot_returns
from tickloom.session import core_count, skewed_task_count
from tickloom.workspace import materialize

MIN_BLOCK_SYMBOLS = 16
MAX_BLOCK_SYMBOLS = 1024
SLICE_SLOTS = 2048

# A centered sum of squares below this fraction of the raw sum indicates catastrophic cancellation and is recomputed.
_CANCELLATION = 1e-5
_PAIRS_PER_REPAIR = 1024


class _Pairs(NamedTuple):
    """Index pairs into a tile's sorted ``symbols``, with their shared slot counts and correlations."""

    family: str
    symbols: pa.Array
    one: np.ndarray
    other: np.ndarray
    slot_count: np.ndarray
    correlation: np.ndarray


class _Moments(NamedTuple):
    """Per-pair statistics over shared slots: count, both means, and centered sums of squares and cross products."""

    count: np.ndarray
    means: np.ndarray
    squares: np.ndarray
    products: np.ndarray

    def merge(self, other: "_Moments") -> "_Moments":
        """Combine two sets of moments using the parallel algorithm of Chan, Golub and LeVeque."""
        count = self.count + other.count
        delta = other.means - self.means
        weight = other.count / np.maximum(count, 1)
        squares = self.squares + other.squares + delta**2 * self.count * weight
        products = (
            self.products + other.products + delta.prod(axis=0) * self.count * weight
        )
        return _Moments(
            count, self.means * (1 - weight) + other.means * weight, squares, products
        )


def industry_correlations(
    ticks: DataFrame, listings: DataFrame, min_slots: int = 20
) -> DataFrame:
    """Correlate each pair of listed symbols in the same industry that share at least ``min_slots`` slots."""

    def build_pair_batch(pairs: _Pairs) -> pa.RecordBatch:
        return pa.record_batch(
            {
                "symbol_a": pairs.symbols.take(np.minimum(pairs.one, pairs.other)),
                "symbol_b": pairs.symbols.take(np.maximum(pairs.one, pairs.other)),
                "industry": pa.repeat(pairs.family, len(pairs.one)),
                "slot_count": pairs.slot_count,
                "correlation": pairs.correlation,
            }
        )

    slices = _return_slices(ticks).join(
        listings.select("symbol", F.col("industry").alias("family")).dropna(), "symbol"
    )
    schema = "symbol_a string, symbol_b string, industry string, slot_count bigint, correlation double"
    return _map_tiles(materialize(slices), min_slots, build_pair_batch, schema)


def comovement_groups(
    ticks: DataFrame, min_correlation: float = 0.4, min_slots: int = 50
) -> DataFrame:
    """Group symbols into connected components, with an edge for each correlation of at least ``min_correlation``.

    Each group is identified by its smallest symbol. An isolated symbol forms a singleton group.
    """

    def build_edge_batch(pairs: _Pairs) -> pa.RecordBatch:
        # One edge per symbol preserves the tile's connectivity, regardless of how many pairs are correlated.
        is_correlated = pairs.correlation.round(COMPARISON_DECIMALS) >= min_correlation
        roots = _local_roots(
            len(pairs.symbols), pairs.one[is_correlated], pairs.other[is_correlated]
        )
        return pa.record_batch(
            {"symbol": pairs.symbols, "linked_to": pairs.symbols.take(roots)}
        )

    slices = materialize(_return_slices(ticks).withColumn("family", F.lit("")))
    roots = connected_components(
        _map_tiles(
            slices, min_slots, build_edge_batch, "symbol string, linked_to string"
        )
    )
    members = (
        slices.select("symbol")
        .distinct()
        .join(roots, F.col("symbol") == F.col("node"), "left")
        .select("symbol", F.coalesce("root", "symbol").alias("group_symbol"))
    )
    group_sizes = members.groupBy("group_symbol").agg(F.count("*").alias("group_size"))
    return members.join(group_sizes, "group_symbol").select(
        "symbol", "group_symbol", "group_size"
    )


def _return_slices(ticks: DataFrame) -> DataFrame:
    """Collect ``returns`` per symbol and time ``slice``, with their ``slots`` as offsets from the slice start."""
    slot = F.floor(F.col("slot_end_ms") / SLOT_MS)
    return (
        slot_returns(ticks)
        .groupBy("symbol", F.floor(slot / SLICE_SLOTS).alias("slice"))
        .agg(
            F.collect_list(
                F.struct(
                    F.pmod(slot, F.lit(SLICE_SLOTS)).cast("int").alias("slot"),
                    "slot_return",
                )
            )
        )
        .toDF("symbol", "slice", "both")
        .select(
            "symbol",
            "slice",
            F.col("both.slot").alias("slots"),
            F.col("both.slot_return").alias("returns"),
        )
    )


def _replicate_to_tiles(slices: DataFrame, min_slots: int) -> DataFrame:
    """Replicate slices across tiles so that each symbol pair in a ``family`` is compared in exactly one tile.

    Each family gets enough blocks for a tile to fit in memory and, given enough symbols, for one tile per core.
    """
    family_size = F.count("*").over(Window.partitionBy("family"))
    parallel_blocks = F.least(
        F.lit(math.sqrt(2 * core_count(slices.sparkSession))),
        family_size / MIN_BLOCK_SYMBOLS,
    )
    block_count = F.ceil(F.greatest(parallel_blocks, family_size / MAX_BLOCK_SYMBOLS))
    symbol_index = (
        F.row_number().over(Window.partitionBy("family").orderBy("symbol")) - 1
    )
    symbols = (
        slices.groupBy("family", "symbol")
        .agg(F.sum(F.size("slots")).alias("slot_count"))
        .filter(F.col("slot_count") >= min_slots)
        .withColumns({"blocks": block_count, "block": symbol_index % block_count})
        .withColumns(
            {
                "place": F.floor(symbol_index / block_count),
                "places": F.ceil(family_size / block_count),
            }
        )
        .drop("family", "slot_count")
    )
    return (
        slices.join(symbols, "symbol")
        .withColumn("partner", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumns(
            {"low": F.least("block", "partner"), "high": F.greatest("block", "partner")}
        )
        .drop("blocks", "partner")
    )


def _map_tiles(
    slices: DataFrame,
    min_slots: int,
    to_batch: Callable[[_Pairs], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    tile_keys = ["family", "low", "high"]

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for key, slice_groups in groupby(
            _iter_groups(batches, [*tile_keys, "slice"]),
            key=lambda group: group[0][:-1],
        ):
            if pairs := _correlate(*key, map(itemgetter(1), slice_groups), min_slots):
                yield to_batch(pairs)

    tiles = _replicate_to_tiles(slices, min_slots).repartition(
        skewed_task_count(slices.sparkSession), *tile_keys
    )
    return tiles.sortWithinPartitions(*tile_keys, "slice").mapInArrow(
        process_partition, schema
    )


def _iter_groups(
    batches: Iterable[pa.RecordBatch], keys: list[str]
) -> Iterator[tuple[tuple, pa.Table]]:
    """Yield ``(key, table)`` for each group of consecutive rows with the same values in ``keys``."""

    def iter_chunks() -> Iterator[tuple[tuple, pa.RecordBatch]]:
        for batch in batches:
            start = 0
            for key, rows in groupby(zip(*(batch[name].to_pylist() for name in keys))):
                yield key, batch.slice(start, count := len(list(rows)))
                start += count

    for key, chunks in groupby(iter_chunks(), key=itemgetter(0)):
        yield key, pa.Table.from_batches(map(itemgetter(1), chunks))


def _correlate(
    family: str, low: int, high: int, slices: Iterable[pa.Table], min_slots: int
) -> _Pairs | None:
    """Correlate the tile's pairs that both vary over at least ``min_slots`` shared slots; return None if none do."""
    symbol_by_position = {}

    def compute_moments(table: pa.Table) -> _Moments:
        symbol_by_position.update(
            zip(
                zip(table["block"].to_pylist(), table["place"].to_pylist()),
                table["symbol"].to_pylist(),
            )
        )
        return _slice_moments(_return_matrix(table, low), _return_matrix(table, high))

    count, _, squares, products = reduce(_Moments.merge, map(compute_moments, slices))
    is_valid = (count >= max(min_slots, 1)) & (
        squares > count * FLAT_DEVIATION**2
    ).all(axis=0)
    is_valid = np.triu(is_valid, 1) if low == high else is_valid
    if not is_valid.any():
        return None

    sorted_positions = sorted(symbol_by_position, key=symbol_by_position.get)
    symbol_index = {
        block: np.zeros(len(count), dtype=np.int64) for block in (low, high)
    }
    for index, (block, offset) in enumerate(sorted_positions):
        symbol_index[block][offset] = index
    rows, columns = np.nonzero(is_valid)
    correlation = (
        products[is_valid] / np.sqrt(squares[:, is_valid]).prod(axis=0)
    ).clip(-1, 1)
    symbols = pa.array([symbol_by_position[position] for position in sorted_positions])
    return _Pairs(
        family,
        symbols,
        symbol_index[low][rows],
        symbol_index[high][columns],
        count[is_valid],
        correlation,
    )


def _return_matrix(rows: pa.Table, block: int) -> np.ndarray:
    """Build a block's return matrix: one row per ``place``, one column per slot in the tile, and NaN where missing."""
    slots, columns = np.unique(
        pc.list_flatten(rows["slots"]).to_numpy(), return_inverse=True
    )
    lengths = pc.list_value_length(rows["slots"]).to_numpy()
    in_block = np.repeat(rows["block"].to_numpy() == block, lengths)
    offsets = np.repeat(rows["place"].to_numpy(), lengths)
    matrix = np.full((rows["places"][0].as_py(), len(slots)), np.nan)
    matrix[offsets[in_block], columns[in_block]] = pc.list_flatten(
        rows["returns"]
    ).to_numpy()[in_block]
    return matrix


def _slice_moments(left: np.ndarray, right: np.ndarray) -> _Moments:
    """Compute pairwise moments between the rows of ``left`` and ``right`` using six matrix products."""
    (x, has_x), (y, has_y) = (
        (np.nan_to_num(side), (~np.isnan(side)).astype(float))
        for side in (left, right.T)
    )
    count = (has_x @ has_y).astype(np.int64)
    means = np.array([x @ has_y, has_x @ y]) / np.maximum(count, 1)
    raw_squares = np.array([x**2 @ has_y, has_x @ y**2])
    squares = raw_squares - count * means**2
    products = x @ y - count * means.prod(axis=0)

    rows, columns = np.nonzero(
        (squares < _CANCELLATION * raw_squares).any(axis=0) & (count > 1)
    )
    for start in range(0, len(rows), _PAIRS_PER_REPAIR):
        i = rows[start : start + _PAIRS_PER_REPAIR]
        j = columns[start : start + _PAIRS_PER_REPAIR]
        deviations = np.array([left[i], right[j]]) - means[:, i, j, None]
        deviations = np.where(np.isnan(deviations).any(axis=0), 0, deviations)
        squares[:, i, j], products[i, j] = (deviations**2).sum(
            axis=2
        ), deviations.prod(axis=0).sum(axis=1)
    return _Moments(count, means, squares, products)


def _local_roots(size: int, one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Label each of ``size`` nodes with the smallest index in its connected component, using union-find."""
    roots = np.arange(size)
    while (roots[one] != roots[other]).any():
        np.minimum.at(
            roots,
            np.maximum(roots[one], roots[other]),
            np.minimum(roots[one], roots[other]),
        )
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots
