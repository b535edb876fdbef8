"""Cross-document substring deduplication with a count-min sketch prefilter.

Most word windows in a corpus are unique, and an exact group-by over all of them would shuffle several times the corpus
size. Instead, documents are hash-partitioned into buckets once, and each bucket is processed in three passes:

1. Emit a sparse sketch of the bucket's windows, at four bytes per window. These are merged into a count-min sketch,
   which never underestimates. That sketch is sharded by hash, so it scales with the corpus and is never collected.
2. Run an exact group-by on only the windows estimated to occur in multiple documents, to find each one's first document.
3. Remove the words covered by windows that first occur in an earlier document.

A bucket emits each window at most twice, so even a passage that appears in every document causes no task skew.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.llm.expressions import collapse_duplicates, expand_duplicates
from tickloom.llm.word_arrays import (
    Words,
    span_coverage_mask,
    lengths_to_offsets,
    run_start_mask,
    split_words,
    window_hashes,
)
from tickloom.session import skewed_task_count

BUCKET_BYTES = 6 * 2**20
SKETCH_DEPTH = 4
COUNTERS_PER_WINDOW = 4

_SKETCHES = "shard long, bucket long, keys array<int>"
_ESTIMATES = "bucket long, shard long, repeated array<boolean>"
_CANDIDATES = (
    "shard long, bucket long, keys array<int>, checks array<long>, windows array<int>, first_ids array<long>, "
    "recurs array<boolean>"
)
_FIRSTS = "bucket long, windows array<int>, first_ids array<long>"
_RESULT = "doc_id long, text string, n_words long, n_removed long, removed array<struct<start:long,end:long>>"


def remove_repeated_passages(
    documents: DataFrame, window_words: int = 50, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Remove every window of ``window_words`` words that also occurs in a document with a smaller ``doc_id``.

    Words are split on whitespace and compared without normalization, and windows are matched against the original
    input. Returns ``doc_id``, the remaining ``text``, the original ``n_words``, ``n_removed`` and the ``removed`` word
    spans (end-exclusive). Windows are identified by a fingerprint of over 100 bits.

    Each input row produces one output row, and texts are processed in full. Null text has no words and stays null. Rows
    that share an id are not deduplicated against each other, and rows with a null id are excluded from matching. Empty
    input returns no rows, and extra columns are ignored. ``bucket_bytes`` only affects partitioning; a task needs about
    30 times that much memory. Increase it for larger corpora to keep the bucket count under about 100,000.
    """
    texts = documents.select(F.col("doc_id").cast("long"), "text")
    size_bytes = F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 16)
    by_id = texts.groupBy("doc_id").agg(
        size_bytes.alias("bytes"), F.count("*").alias("rows")
    )
    total_bytes, max_dup_id_bytes = by_id.agg(
        F.sum("bytes"), F.max(F.when(F.col("rows") > 1, F.col("bytes")))
    ).first()
    bucket_count = max(
        skewed_task_count(texts.sparkSession),
        math.ceil((total_bytes or 0) / bucket_bytes),
    )
    passes = _Passes(window_words, bucket_count)
    if (max_dup_id_bytes or 0) > bucket_bytes:
        return expand_duplicates(_deduplicate(collapse_duplicates(texts), passes)).drop(
            "copy"
        )
    return _deduplicate(texts.withColumn("copies", F.lit(1).cast("long")), passes).drop(
        "copies"
    )


def count_min_estimates(
    keys: np.ndarray, depth: int = SKETCH_DEPTH, width: int | None = None
) -> np.ndarray:
    """Estimate each key's frequency with a count-min sketch. Collisions can overestimate but never underestimate."""
    width = width or COUNTERS_PER_WINDOW * len(keys)
    estimates = np.full(len(keys), len(keys))
    for multiplier in (
        np.random.default_rng(0).integers(2**64, size=depth, dtype=np.uint64) | 1
    ):
        counter_idx = (
            ((keys.astype(np.uint64) * multiplier) >> 32) * width >> 32
        ).astype(np.int64)
        np.minimum(estimates, np.bincount(counter_idx)[counter_idx], out=estimates)
    return estimates


def _deduplicate(texts: DataFrame, passes: "_Passes") -> DataFrame:
    def bucketize():
        # All three passes have the same plan up to the shuffle, so Spark reuses the exchange.
        bucket = F.pmod(F.xxhash64("doc_id", "text"), F.lit(passes.shards))
        return texts.withColumn("bucket", bucket).groupBy("bucket")

    sketches = bucketize().applyInArrow(lambda rows: passes.sketch(rows), _SKETCHES)
    estimates = (
        sketches.groupBy("shard")
        .applyInArrow(_find_candidate_keys, _ESTIMATES)
        .groupBy("bucket")
    )
    candidates = (
        bucketize()
        .cogroup(estimates)
        .applyInArrow(lambda left, right: passes.select(left, right), _CANDIDATES)
    )
    first_seen = (
        candidates.groupBy("shard")
        .applyInArrow(_find_first_occurrences, _FIRSTS)
        .groupBy("bucket")
    )
    return (
        bucketize()
        .cogroup(first_seen)
        .applyInArrow(
            lambda left, right: passes.cut(left, right), f"{_RESULT}, copies long"
        )
    )


@dataclass(frozen=True)
class _Windows:
    """A bucket's ``rows`` sorted by id, with the starting word index, document id and sketch address of each window.

    An address packs the sketch shard into its high 32 bits and the key within that shard into its low 32 bits.
    """

    rows: pa.Table
    words: Words
    length: int
    starts: np.ndarray
    doc_ids: np.ndarray
    addresses: np.ndarray

    def checks(self) -> np.ndarray:
        """Return each window's checksum, an independent hash that identifies the window together with its address."""
        return window_hashes(self.words.hashes(seed=1), self.starts, self.length).view(
            np.int64
        )

    def sparse_sketch(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the address sort order and a mask selecting each address once, or twice if documents share it."""
        order = np.argsort(self.addresses)
        emit_mask = run_start_mask(self.addresses[order])
        run_starts = np.flatnonzero(emit_mask)
        doc_ids = self.doc_ids[order]
        emit_mask[
            run_starts[
                np.minimum.reduceat(doc_ids, run_starts)
                < np.maximum.reduceat(doc_ids, run_starts)
            ]
            + 1
        ] = True
        return order, emit_mask


@dataclass(frozen=True)
class _Passes:
    """Per-bucket logic for the three passes. The number of sketch ``shards`` equals the number of buckets."""

    window_words: int
    shards: int

    def sketch(self, rows: pa.Table) -> pa.Table:
        windows = self._windows(rows)
        order, emit_mask = windows.sparse_sketch()
        return _group_by_shard(rows, windows.addresses[order[emit_mask]])

    def select(self, rows: pa.Table, estimates: pa.Table) -> pa.Table:
        """Return one entry per distinct candidate duplicate window, with its smallest document id in this bucket."""
        windows = self._windows(rows)
        order, emit_mask = windows.sparse_sketch()
        candidates = order[
            _flatten_column(estimates.sort_by("shard"), "repeated")[
                np.cumsum(emit_mask) - 1
            ]
        ]
        checksums = windows.checks()
        candidates = candidates[
            np.lexsort(
                (candidates, checksums[candidates], windows.addresses[candidates])
            )
        ]
        is_run_start = run_start_mask(
            windows.addresses[candidates], checksums[candidates]
        )
        first = candidates[is_run_start]
        last = candidates[np.roll(is_run_start, -1)]
        return _group_by_shard(
            rows,
            windows.addresses[first],
            checks=checksums[first],
            windows=first.astype(np.int32),
            first_ids=windows.doc_ids[first],
            recurs=windows.doc_ids[first] < windows.doc_ids[last],
        )

    def cut(self, rows: pa.Table, first_seen: pa.Table) -> pa.Table:
        windows = self._windows(rows)
        duplicates = _flatten_column(first_seen, "windows")
        first_ids = _flatten_column(first_seen, "first_ids")
        checksums = windows.checks()
        lookup_idx = (
            pc.index_in(checksums, pa.array(checksums[duplicates]))
            .fill_null(-1)
            .to_numpy()
        )
        matches = np.flatnonzero(lookup_idx >= 0)
        same_address = (
            windows.addresses[matches]
            == windows.addresses[duplicates[lookup_idx[matches]]]
        )
        starts = windows.starts[
            matches[
                same_address
                & (windows.doc_ids[matches] > first_ids[lookup_idx[matches]])
            ]
        ]
        return _remove_words(
            windows,
            span_coverage_mask(
                starts, starts + self.window_words, len(windows.words.ids)
            ),
        )

    def _windows(self, rows: pa.Table) -> _Windows:
        rows = rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        words = split_words(rows["text"])
        starts = words.window_starts(self.window_words)
        word_to_row = words.owners()
        starts = starts[rows["doc_id"].is_valid().to_numpy()[word_to_row[starts]]]
        hashes = window_hashes(words.hashes(), starts, self.window_words)
        addresses = ((hashes >> 32) * self.shards >> 32 << 32) | (
            hashes ^ hashes >> 32
        ) & 0xFFFFFFFF
        doc_ids = rows["doc_id"].fill_null(0).to_numpy()[word_to_row[starts]]
        return _Windows(
            rows, words, self.window_words, starts, doc_ids, addresses.view(np.int64)
        )


def _flatten_column(table: pa.Table, name: str) -> np.ndarray:
    return pc.list_flatten(table[name]).to_numpy()


def _to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def _group_by_shard(
    rows: pa.Table, addresses: np.ndarray, **extra_cols: np.ndarray
) -> pa.Table:
    """Group a bucket's sorted addresses into one row per shard, with list columns for the keys and ``extra_cols``."""
    starts = np.flatnonzero(run_start_mask(addresses >> 32))
    offsets = np.append(starts, len(addresses))
    list_cols = {
        name: _to_list_array(values, offsets)
        for name, values in {"keys": addresses.astype(np.int32), **extra_cols}.items()
    }
    return pa.table(
        {
            "shard": addresses[starts] >> 32,
            "bucket": pa.repeat(rows["bucket"][0], len(starts)),
            **list_cols,
        }
    )


def _list_offsets(table: pa.Table) -> np.ndarray:
    return lengths_to_offsets(pc.list_value_length(table["keys"]).to_numpy())


def _find_candidate_keys(sketches: pa.Table) -> pa.Table:
    """Merge the bucket sketches for one shard and flag each bucket's keys that may occur in multiple documents."""
    repeated = _to_list_array(
        count_min_estimates(_flatten_column(sketches, "keys")) > 1,
        _list_offsets(sketches),
    )
    return pa.table(
        {"bucket": sketches["bucket"], "shard": sketches["shard"], "repeated": repeated}
    )


def _find_first_occurrences(candidates: pa.Table) -> pa.Table:
    """Find the smallest document id of each window in a shard and emit it for buckets with a later occurrence."""
    keys, checksums, local_ids = (
        _flatten_column(candidates, name) for name in ("keys", "checks", "first_ids")
    )
    order = np.lexsort((checksums, keys))
    is_run_start = run_start_mask(keys[order], checksums[order])
    first_ids = np.empty_like(local_ids)
    first_ids[order] = np.minimum.reduceat(
        local_ids[order], np.flatnonzero(is_run_start)
    )[np.cumsum(is_run_start) - 1]
    emit_mask = (first_ids < local_ids) | _flatten_column(candidates, "recurs")
    offsets = lengths_to_offsets(emit_mask)[_list_offsets(candidates)]
    windows = _to_list_array(_flatten_column(candidates, "windows")[emit_mask], offsets)
    first_ids = _to_list_array(first_ids[emit_mask], offsets)
    return pa.table(
        {"bucket": candidates["bucket"], "windows": windows, "first_ids": first_ids}
    )


def _remove_words(windows: _Windows, removed: np.ndarray) -> pa.Table:
    """Return the bucket's documents without the ``removed`` words, preserving whitespace around each removed span."""
    rows, words = windows.rows, windows.words
    is_run_start = run_start_mask(removed, words.owners())
    first_words = np.flatnonzero(is_run_start & removed)
    last_words = np.flatnonzero(np.roll(is_run_start, -1) & removed)
    span_bounds = np.searchsorted(first_words, words.bounds)
    texts = []
    for row, has_text in enumerate(rows["text"].is_valid().to_pylist()):
        spans = slice(span_bounds[row], span_bounds[row + 1])
        starts = [words.text_starts[row], *words.ends[last_words[spans]]]
        ends = [*words.starts[first_words[spans]], words.text_starts[row + 1] - 1]
        texts.append(
            b"".join(words.data[start:end] for start, end in zip(starts, ends))
            if has_text
            else None
        )
    doc_offsets = np.repeat(words.bounds[:-1], np.diff(span_bounds))
    spans = pa.StructArray.from_arrays(
        [first_words - doc_offsets, last_words + 1 - doc_offsets], ["start", "end"]
    )
    return pa.table(
        {
            "doc_id": rows["doc_id"],
            "text": pa.array(texts, pa.binary()).view(pa.string()),
            "n_words": words.counts(),
            "n_removed": np.diff(lengths_to_offsets(removed)[words.bounds]),
            "removed": _to_list_array(spans, span_bounds),
            "copies": rows["copies"],
        }
    )
