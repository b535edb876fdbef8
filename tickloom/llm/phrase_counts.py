"""Count occurrences of short phrases in a corpus without shuffling its words."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.llm.word_arrays import (
    NOT_ALPHANUMERIC,
    split_words,
    text_slices,
    window_hashes,
)
from tickloom.workspace import materialize

# Number of hash bits used to index the broadcast Bloom filter, fixing its size at 8 MB regardless of phrase count.
_FILTER_BITS = 26


def count_phrases(
    phrases: DataFrame, documents: DataFrame, max_words: int
) -> DataFrame:
    """Add an ``occurrences`` column counting each ``phrase`` of 1 to ``max_words`` words in the documents' ``text``.

    Matching ignores case and ASCII punctuation. Tasks count only the windows that pass a Bloom filter of the phrases.
    A saturated filter produces more false positives, which slows the job but does not affect the counts.
    """
    hashed = materialize(
        phrases.withColumn("phrase_hash", F.arrow_udf(_hash_phrases, "long")("phrase"))
    )
    bit_index = F.shiftrightunsigned("phrase_hash", 64 - _FILTER_BITS)
    mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), (bit_index % 64).cast("int")
    )
    filter_rows = (
        hashed.groupBy(F.shiftright(bit_index, 6).alias("word"))
        .agg(F.bit_or(mask).alias("bits"))
        .toArrow()
    )
    bloom_filter = np.zeros(2**_FILTER_BITS // 64, dtype=np.uint64)
    bloom_filter[filter_rows["word"].to_numpy()] = (
        filter_rows["bits"].to_numpy().view(np.uint64)
    )
    broadcast_filter = phrases.sparkSession.sparkContext.broadcast(bloom_filter)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in text_slices(batch["text"]):
                yield _count_windows(
                    batch["text"][row_slice], broadcast_filter.value, max_words
                )

    partial_counts = documents.select("text").mapInArrow(
        count_partition, "phrase_hash long, count long"
    )
    totals = partial_counts.groupBy("phrase_hash").agg(
        F.sum("count").alias("occurrences")
    )
    return (
        hashed.join(totals, "phrase_hash", "left")
        .fillna({"occurrences": 0})
        .drop("phrase_hash")
    )


def _hash_phrases(phrases: pa.Array) -> pa.Array:
    words = split_words(phrases, NOT_ALPHANUMERIC, lower=True)
    return pa.array(
        window_hashes(words.hashes(), words.bounds[:-1], words.counts()).view(np.int64)
    )


def _count_windows(
    texts: pa.Array, bloom_filter: np.ndarray, max_words: int
) -> pa.RecordBatch:
    words = split_words(texts, NOT_ALPHANUMERIC, lower=True)
    word_hashes, candidate_hashes = words.hashes(), []
    for length in range(1, max_words + 1):
        hashes = window_hashes(word_hashes, words.window_starts(length), length)
        bit_indices = hashes >> (64 - _FILTER_BITS)
        candidate_hashes.append(
            hashes[
                (bloom_filter[bit_indices >> 6] >> (bit_indices & 63) & 1).astype(bool)
            ]
        )
    distinct_hashes, counts = np.unique(
        np.concatenate(candidate_hashes), return_counts=True
    )
    return pa.record_batch(
        {"phrase_hash": distinct_hashes.view(np.int64), "count": counts}
    )
