"""SimHash near-duplicate detection using a grid range join over per-segment popcounts.

Each fingerprint is split into segments and mapped to a point whose coordinates are the segment popcounts. Flipping one
bit moves the point by one along one axis, so the Manhattan distance between two points is a lower bound on the Hamming
distance between their fingerprints. Points at most ``k`` apart differ on at most ``k`` axes, so they share a cell in
one of ``k + 1`` grids over disjoint axes. Oversized cells are recursively subdivided along their unused axes, which
keeps cells small at any scale without missing any matches.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import count, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.llm.expressions import document_key, indices, let
from tickloom.llm.skew import plan_document_salts
from tickloom.llm.word_arrays import run_start_mask, text_slices, utf8_texts
from tickloom.operators.components import connected_components
from tickloom.operators.lanes import plan_salts
from tickloom.session import skewed_task_count
from tickloom.workspace import broadcast_if_small, materialize

BITS = 64
HASH_SEED = 42

_SHINGLES_PER_CHUNK = 2**16
_POINTS_PER_BATCH = 200_000
_MAX_BROADCAST_ROWS = 200_000
_POPCOUNT_LEVELS = 3
_CELL_KEY = ("axes", "cell")


@dataclass(frozen=True)
class Grid:
    """Grid for matching fingerprints within ``max_distance`` bits. Cells larger than ``cell_points`` are subdivided.

    Short segments are the most selective, which keeps cells sparse even with billions of documents.
    """

    max_distance: int = 3
    segment_bits: int = 2
    cell_points: int = 2048

    def __post_init__(self) -> None:
        if self.segment_bits not in (2, 4, 8, 16):
            raise ValueError("segments must have 2, 4, 8 or 16 bits")

    def point(self, fingerprint: str) -> Column:
        """Unary-encode each segment's popcount at its bit offset, so Hamming distance gives the Manhattan distance."""
        segment_exprs = [
            f"shiftleft(shiftleft(1L, bit_count(shiftrightunsigned({fingerprint}, {pos}) & {self._ones})) - 1, {pos})"
            for pos in range(0, BITS, self.segment_bits)
        ]
        return F.expr(" | ".join(segment_exprs))

    def finer_axes(self, axes: Column) -> Column:
        """Return the axis bitmasks of the subgrids, each extending ``axes`` with a disjoint group of unused axes."""
        all_axes = F.transform(
            indices(F.lit(BITS // self.segment_bits)),
            lambda axis: F.call_function(
                "shiftleft", F.lit(self._ones).cast("long"), axis * self.segment_bits
            ),
        )
        n_groups = self.max_distance + 1

        def add_group(free: Column, group: Column) -> Column:
            group_axes = F.filter(free, lambda _, index: index % n_groups == group)
            return F.aggregate(
                group_axes, axes, lambda mask, axis: mask.bitwiseOR(axis)
            )

        free_axes = F.filter(all_axes, lambda axis: axis.bitwiseAND(axes) == 0)
        return let(
            free_axes,
            lambda free: F.transform(
                indices(F.lit(n_groups)), lambda group: add_group(free, group)
            ),
        )

    def can_divide(self, axes: Column) -> Column:
        return BITS - F.bit_count(axes) > self.max_distance * self.segment_bits

    @property
    def _ones(self) -> int:
        return 2**self.segment_bits - 1


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash of a text. A bit is set if it is set in the XXH64 of more than half of the shingles.

    Text is split on whitespace and A-Z is lowercased. Every occurrence of a shingle counts. A text with fewer than
    ``shingle_words`` words is treated as a single shingle. Null texts and texts without words get fingerprint zero.
    """

    def simhash_batch(texts: pa.Array) -> pa.Array:
        encoded = (
            text
            for row_slice in text_slices(texts)
            for text in utf8_texts(texts[row_slice])
        )
        return pa.array(
            [_simhash(text.lower().split(), shingle_words) for text in encoded],
            pa.int64(),
        )

    return F.arrow_udf(simhash_batch, "long")(text)


def near_duplicate_groups(
    documents: DataFrame, shingle_words: int = 3, grid: Grid = Grid()
) -> DataFrame:
    """Return each document's ``doc_id``, ``fingerprint`` and ``component_id`` (its connected component's smallest id).

    Each input row produces one output row regardless of text length, and duplicate rows get the same result. Null and
    empty texts get fingerprint zero and are matched like any other. Null ids are ignored when taking the minimum, so a
    component with only null ids has a null ``component_id``. Rows that share an id are fingerprinted independently.
    Empty input returns no rows, and extra columns are ignored.
    """
    components = _assign_components(documents, shingle_words, grid)
    return components.select("document.doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, grid: Grid = Grid()
) -> DataFrame:
    """Keep exactly one row per group from :func:`near_duplicate_groups`, preserving all columns.

    The row with the smallest ``doc_id`` is kept. Null ids sort last, and ties are broken by row hash.
    """
    doc_key = F.col("document")
    candidates = _assign_components(documents, shingle_words, grid).filter(
        doc_key.doc_id.eqNullSafe(F.col("component_id"))
    )
    copy_counts = candidates.groupBy("root", "document").agg(
        F.count("*").alias("copies")
    )
    canonical = copy_counts.groupBy("root").agg(
        F.min(F.struct("document", "copies")).alias("keeper")
    )
    canonical = materialize(canonical.select("keeper.*"))
    rows = documents.select(
        document_key().alias("document"), F.struct("*").alias("row")
    )
    salt_plan = plan_document_salts(documents)
    deduped = salt_plan.join(rows, canonical.filter("copies = 1"), how="left_semi")
    ties = canonical.filter("copies > 1")
    if not ties.isEmpty():
        min_hash_row = F.min_by("row", F.xxhash64(F.to_json("row"))).alias("row")
        deduped = deduped.unionByName(
            salt_plan.join(rows, ties, how="left_semi")
            .groupBy("document")
            .agg(min_hash_row)
        )
    return deduped.select("row.*")


def fingerprint_links(fingerprints: DataFrame, grid: Grid = Grid()) -> DataFrame:
    """Return edges between distinct ``fingerprint`` values that give the same components as all matching pairs would.

    Each task emits a spanning forest of the pairs it finds, which avoids emitting every pair in a dense cluster.
    """
    points = fingerprints.select(
        "fingerprint", grid.point("fingerprint").alias("point"), F.expr("0L AS axes")
    )
    leaf_dfs, point_count = [], 0
    for level in count():
        # Dissimilar fingerprints can map to the same point, so split cells that stay oversized on the raw bits.
        coords = F.col("point" if level < _POPCOUNT_LEVELS else "fingerprint")
        points = points.withColumn("axes", F.explode(grid.finer_axes(F.col("axes"))))
        points = materialize(
            points.withColumn("cell", coords.bitwiseAND(F.col("axes")))
        )
        cell_sizes = materialize(points.groupBy(*_CELL_KEY).count())
        is_oversized = (F.col("count") > grid.cell_points) & grid.can_divide(
            F.col("axes")
        )
        row_count, oversized_count = cell_sizes.agg(
            F.zeroifnull(F.sum("count")), F.count_if(is_oversized)
        ).first()
        point_count += row_count
        if not oversized_count:
            leaf_dfs.append(points)
            break
        salt_plan = plan_salts(points, _CELL_KEY, row_count)
        oversized_cells = cell_sizes.filter(is_oversized)
        oversized_cells = (
            F.broadcast(oversized_cells)
            if oversized_count <= _MAX_BROADCAST_ROWS
            else oversized_cells
        )
        leaf_dfs.append(
            salt_plan.join(points, oversized_cells, "fingerprint", how="left_anti")
        )
        points = salt_plan.join(points, oversized_cells, "fingerprint", how="left_semi")

    batch_count = max(
        skewed_task_count(fingerprints.sparkSession),
        math.ceil(point_count / _POINTS_PER_BATCH),
    )
    batch_id = F.pmod(F.xxhash64("axes", "cell"), F.lit(batch_count))
    by_batch = (
        reduce(DataFrame.unionByName, leaf_dfs)
        .withColumn("batch", batch_id)
        .groupBy("batch")
    )
    return by_batch.applyInArrow(
        lambda cells: _link_within_cells(cells, grid.max_distance),
        "one long, other long",
    )


def _assign_components(
    documents: DataFrame, shingle_words: int, grid: Grid
) -> DataFrame:
    """Return each row's ``document``, ``fingerprint``, component ``root`` fingerprint and ``component_id``."""
    simhash = fingerprint(F.col("text"), shingle_words)
    fingerprinted = materialize(
        documents.select(document_key().alias("document"), simhash.alias("fingerprint"))
    )
    distinct = materialize(
        fingerprinted.groupBy("fingerprint").agg(
            F.min("document.doc_id").alias("first_id")
        )
    )
    roots = connected_components(fingerprint_links(distinct, grid)).withColumnRenamed(
        "node", "fingerprint"
    )
    with_roots = distinct.join(roots, "fingerprint", "left")
    with_roots = materialize(
        with_roots.withColumn("root", F.coalesce("root", "fingerprint"))
    )
    by_root = with_roots.groupBy("root").agg(
        F.min("first_id").alias("component_id"), F.count("*").alias("members")
    )
    non_singletons = broadcast_if_small(
        by_root.filter("members > 1").drop("members"), _MAX_BROADCAST_ROWS
    )
    components = plan_salts(with_roots, ["root"]).join(
        with_roots, non_singletons, "fingerprint", how="left"
    )
    components = components.withColumn(
        "component_id", F.coalesce("component_id", "first_id")
    )
    return plan_salts(fingerprinted, ["fingerprint"]).join(fingerprinted, components)


def _simhash(words: list[bytes], shingle_words: int) -> int:
    shingles = zip(
        *(islice(words, start, None) for start in range(min(shingle_words, len(words))))
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED)),
        dtype=">u8",
    )
    bit_counts = np.zeros(BITS, dtype=np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_CHUNK):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_CHUNK].view(np.uint8))
        bit_counts += bits.reshape(-1, BITS).sum(axis=0, dtype=np.int32)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), signed=True
    )


def _link_within_cells(batch: pa.Table, max_distance: int) -> pa.Table:
    axes, cells, points, fingerprints = (
        batch[name].to_numpy() for name in ("axes", "cell", "point", "fingerprint")
    )
    distinct, nodes = np.unique(fingerprints, return_inverse=True)
    parents = np.arange(len(distinct))
    for left, right in _pairs_in_range(axes, cells, points, max_distance):
        is_match = (
            _hamming_distance(fingerprints[left], fingerprints[right]) <= max_distance
        )
        _union_sets(parents, nodes[left[is_match]], nodes[right[is_match]])
    non_roots = np.flatnonzero(parents != np.arange(len(distinct)))
    return pa.table(
        {"one": distinct[non_roots], "other": distinct[_find_roots(parents, non_roots)]}
    )


def _hamming_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.bitwise_count((left ^ right).view(np.uint64))


def _pairs_in_range(
    axes: np.ndarray, cells: np.ndarray, points: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Sweep each cell in coordinate-sum order and yield index pairs within Manhattan distance ``max_distance``."""
    coord_sums = np.bitwise_count(points.view(np.uint64))
    order = np.lexsort((coord_sums, cells, axes))
    sweep_keys = (
        np.cumsum(run_start_mask(axes[order], cells[order])) * (BITS + max_distance + 1)
        + coord_sums[order]
    )
    upper_bounds = np.searchsorted(sweep_keys, sweep_keys + max_distance, side="right")
    points = points[order]
    active = np.arange(len(order))
    offset = 1
    while len(active := active[active + offset < upper_bounds[active]]):
        matches = active[
            _hamming_distance(points[active], points[active + offset]) <= max_distance
        ]
        yield order[matches], order[matches + offset]
        offset += 1


def _find_roots(parents: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    roots = parents[nodes]
    while not np.array_equal(ancestors := parents[roots], roots):
        parents[nodes] = roots = ancestors
    return roots


def _union_sets(parents: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    while len(left):
        left = _find_roots(parents, left)
        right = _find_roots(parents, right)
        left, right = left[left != right], right[left != right]
        np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))
