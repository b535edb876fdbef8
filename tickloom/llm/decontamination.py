"""Detect benchmark contamination in training documents using suffix arrays.

Each task splits its documents into shards and builds a word-level suffix array per shard. Every suffix of every
benchmark item is looked up by binary search, and the hits are merged into maximal exact matches. Documents are never
shuffled. The benchmark is broadcast in blocks of bounded size, with one pass over the documents per block.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.llm.expressions import with_struct_fields
from tickloom.llm.suffix_arrays import search_suffixes, suffix_array
from tickloom.llm.word_arrays import (
    NOT_ALPHANUMERIC,
    Words,
    slice_by_weight,
    lengths_to_offsets,
    split_words,
    text_slices,
)
from tickloom.workspace import materialize

BLOCK_BYTES = 16 * 2**20

_HITS_PER_BATCH = 2**20
_MATCHES_SCHEMA = "array<struct<start:long,length:long,item_id:long,item_start:long>>"


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return each document's ``doc_id``, ``n_words``, exact benchmark ``matches`` and matched word count ``n_hit``.

    ``benchmark`` has ``item_id`` and ``text`` columns. Words are sequences of letters, digits and non-ASCII characters,
    with A-Z lowercased. A match is maximal and spans at least ``window_words`` words, or all of a shorter item. Each
    match has a ``start`` and ``length`` in document words, an ``item_id`` and an ``item_start``.

    The output has one row per input row, preserving null IDs and duplicates, and texts are not truncated. Null and
    empty texts have no words or matches. All matches are returned, sorted by their fields. Benchmark items are
    deduplicated, and items with a null ID still match. An empty benchmark yields no matches. Other columns are ignored.
    """
    matches_df = _with_matches(
        documents.select("doc_id", "text"), benchmark, window_words, block_bytes
    )
    return matches_df.select(
        "doc_id",
        "n_words",
        "matches",
        _count_covered_words(F.col("matches")).alias("n_hit"),
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Drop rows in which :func:`find_contamination` finds a match. Other rows keep all their columns unchanged."""
    matches_df = _with_matches(
        documents.select(F.struct("*").alias("row"), "text"),
        benchmark,
        window_words,
        block_bytes,
    )
    return matches_df.filter(F.size("matches") == 0).select("row.*")


def get_longest_matches(contamination_df: DataFrame) -> DataFrame:
    """Return each item's longest match from :func:`find_contamination`, breaking ties by lowest ``(doc_id, start)``."""
    matches_df = contamination_df.select("doc_id", F.inline("matches"))
    longest_match = F.min(
        F.struct(-F.col("length"), "doc_id", "start", "item_start", "length")
    )
    longest_df = matches_df.groupBy("item_id").agg(
        longest_match.alias("best"), F.count("*").alias("n_matches")
    )
    return longest_df.select(
        "item_id",
        "best.length",
        "best.doc_id",
        "best.start",
        "best.item_start",
        "n_matches",
    )


def _with_matches(
    df: DataFrame, benchmark: DataFrame, window_words: int, block_bytes: int
) -> DataFrame:
    df = df.withColumn("matches", F.array().cast(_MATCHES_SCHEMA))
    for block_index, block in enumerate(
        _broadcast_benchmark_blocks(benchmark, block_bytes)
    ):
        # Materialize the previous pass so that a task never holds more than one block in memory.
        df = materialize(df) if block_index else df
        df = with_struct_fields(df, _search_block(F.col("text"), block, window_words))
        df = df.withColumn("matches", F.sort_array(F.concat("matches", "found"))).drop(
            "found"
        )
    return df


def _broadcast_benchmark_blocks(
    benchmark: DataFrame, block_bytes: int
) -> Iterator[Broadcast]:
    """Hash-partition the distinct benchmark items into blocks of about ``block_bytes`` and broadcast each block."""
    items_df = (
        benchmark.select(F.col("item_id").cast("long"), "text")
        .filter(F.length("text") > 0)
        .distinct()
    )
    total_bytes = items_df.agg(F.sum(F.octet_length("text") + 16)).first()[0] or 1
    num_blocks = math.ceil(total_bytes / block_bytes)
    for block_index in range(num_blocks):
        block_df = items_df.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(num_blocks)) == block_index
        )
        yield benchmark.sparkSession.sparkContext.broadcast(block_df.toArrow())


def _count_covered_words(matches: Column) -> Column:
    """Count the words covered by at least one match. ``matches`` must be sorted by ``start``."""

    def merge_interval(acc: Column, match: Column) -> Column:
        max_end = F.greatest(acc.reach, match.start + match.length)
        total = acc.total + max_end - F.greatest(acc.reach, match.start)
        return F.struct(total.alias("total"), max_end.alias("reach"))

    return F.aggregate(
        matches,
        F.expr("struct(0L AS total, 0L AS reach)"),
        merge_interval,
        lambda acc: acc.total,
    )


def _search_block(text: Column, block: Broadcast, window_words: int) -> Column:
    def search_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        items = _tokenize(block.value["text"])
        item_ids = block.value["item_id"].combine_chunks()
        for texts in batches:
            shards = (
                _tokenize(texts[shard_slice]) for shard_slice in text_slices(texts)
            )
            yield pa.concat_arrays(
                [
                    _search_shard(shard, items, item_ids, window_words)
                    for shard in shards
                ]
            )

    return F.arrow_udf(search_batches, f"n_words long, found {_MATCHES_SCHEMA}")(text)


def _tokenize(texts: pa.Array) -> Words:
    return split_words(texts, NOT_ALPHANUMERIC, lower=True)


def _search_shard(
    shard: Words, items: Words, item_ids: pa.Array, window_words: int
) -> pa.StructArray:
    # Each document ends with a unique sentinel. Items end with -1, which also marks words not in the shard vocabulary.
    sentinels = len(shard.vocabulary) + np.arange(len(shard.counts()))
    corpus = np.insert(shard.ids.astype(np.int64), shard.bounds[1:], sentinels)
    vocab_mapping = (
        pc.index_in(items.vocabulary, shard.vocabulary)
        .fill_null(-1)
        .to_numpy()
        .astype(np.int64)
    )
    query = np.insert(vocab_mapping[items.ids], items.bounds[1:], -1)
    doc_starts, item_starts = (
        words.bounds + np.arange(len(words.bounds)) for words in (shard, items)
    )

    min_lengths = np.full(len(query), window_words)
    min_lengths[item_starts[:-1]] = np.clip(items.counts(), 1, window_words)
    corpus_pos, query_pos, lengths = _find_maximal_matches(
        corpus, query, min_lengths, window_words
    )

    doc_idx = np.searchsorted(doc_starts, corpus_pos, side="right") - 1
    item_idx = np.searchsorted(item_starts, query_pos, side="right") - 1
    fields = [
        corpus_pos - doc_starts[doc_idx],
        lengths,
        item_ids.take(item_idx),
        query_pos - item_starts[item_idx],
    ]
    matches = pa.StructArray.from_arrays(
        fields, ["start", "length", "item_id", "item_start"]
    )
    matches_by_doc = pa.ListArray.from_arrays(
        np.searchsorted(corpus_pos, doc_starts).astype(np.int32), matches
    )
    return pa.StructArray.from_arrays(
        [shard.counts(), matches_by_doc], ["n_words", "found"]
    )


def _find_maximal_matches(
    corpus: np.ndarray, query: np.ndarray, min_lengths: np.ndarray, window_words: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the ``corpus`` offset, ``query`` offset and length of each maximal match, sorted by ``corpus`` offset.

    All windows of a match share a diagonal (corpus offset minus query offset). Only windows that start or end a match
    are kept. Starts and ends alternate along a diagonal, so sorting both by diagonal and offset pairs them up.
    """
    suffixes = suffix_array(corpus)
    match_lengths, low, high = search_suffixes(corpus, suffixes, query, window_words)
    windows = np.flatnonzero(match_lengths >= min_lengths)
    match_starts = [np.empty((2, 0), dtype=np.int64)]
    match_ends = [np.empty((2, 0), dtype=np.int64)]
    for batch in slice_by_weight((high - low)[windows], _HITS_PER_BATCH):
        counts = high[windows[batch]] - low[windows[batch]]
        query_pos = np.repeat(windows[batch], counts)
        corpus_pos = suffixes[
            low[query_pos]
            + np.arange(len(query_pos))
            - np.repeat(lengths_to_offsets(counts)[:-1], counts)
        ]
        starts = np.stack([corpus_pos, query_pos])
        ends = starts + min_lengths[query_pos]
        match_starts.append(starts[:, corpus[corpus_pos - 1] != query[query_pos - 1]])
        match_ends.append(ends[:, corpus[ends[0]] != query[ends[1]]])

    def sort_by_diagonal(positions: np.ndarray) -> np.ndarray:
        return positions[:, np.lexsort((positions[0], positions[0] - positions[1]))]

    (corpus_pos, query_pos), (end_pos, _) = sort_by_diagonal(
        np.hstack(match_starts)
    ), sort_by_diagonal(np.hstack(match_ends))
    order = np.argsort(corpus_pos)
    return corpus_pos[order], query_pos[order], (end_pos - corpus_pos)[order]
