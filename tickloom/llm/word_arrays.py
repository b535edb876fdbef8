"""The words of a batch of texts as NumPy arrays, for use inside tasks."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Bytes that separate words: white space, or every ASCII character that is no lower-case letter or digit.
WHITESPACE = b" \t\n\x0b\x0c\r"
NOT_ALPHANUMERIC = bytes([*range(0x00, 0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)])

# Text that a task works on at once. Its arrays take some twenty times as much.
SLICE_BYTES = 2 * 2**20

_ROLLING_HASH_BASE = 0x9E3779B97F4A7C15


@dataclass(frozen=True)
class Words:
    """Text ``i`` has the words ``vocabulary[ids[bounds[i]:bounds[i + 1]]]``.

    Word ``k`` is ``data[starts[k]:ends[k]]``, and text ``i`` starts at ``data[text_starts[i]]``.
    """

    ids: np.ndarray
    vocabulary: pa.Array
    bounds: np.ndarray
    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    text_starts: np.ndarray

    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """The text of each word."""
        return np.repeat(np.arange(len(self.bounds) - 1, dtype=np.int32), self.counts())

    def window_starts(self, length: int) -> np.ndarray:
        """The words that begin ``length`` consecutive words of one text."""
        return np.flatnonzero(
            np.arange(len(self.ids)) + length
            <= np.repeat(self.bounds[1:], self.counts())
        )

    def hashes(self, seed: int = 0) -> np.ndarray:
        """A 64-bit hash of each word, which is the same in every batch."""
        distinct = [
            xxhash.xxh3_64_intdigest(word, seed)
            for word in self.vocabulary.to_numpy(zero_copy_only=False)
        ]
        return np.array(distinct, dtype=np.uint64)[self.ids]


def utf8_texts(texts: pa.Array | pa.ChunkedArray) -> list[bytes]:
    """The bytes of each text, with null as empty."""
    return [text or b"" for text in texts.cast(pa.large_binary()).to_pylist()]


def split_words(
    texts: pa.Array | pa.ChunkedArray,
    separators: bytes = WHITESPACE,
    lower: bool = False,
) -> Words:
    """Split texts at ``separators``, which include the space. ``lower`` first turns A-Z into a-z."""
    encoded = utf8_texts(texts)
    data = b" ".join([*encoded, b""])
    data = data.lower() if lower else data
    in_word = np.frombuffer(
        data.translate(bytes(byte not in separators for byte in range(256))), dtype=bool
    )
    starts, ends = np.flatnonzero(np.diff(in_word, prepend=False)).reshape(-1, 2).T
    buffers = [
        None,
        pa.py_buffer(lengths_to_offsets(ends - starts)),
        pa.py_buffer(data.translate(None, separators)),
    ]
    coded = pa.Array.from_buffers(
        pa.large_binary(), len(starts), buffers
    ).dictionary_encode()
    text_starts = lengths_to_offsets([len(text) + 1 for text in encoded])
    bounds = np.searchsorted(starts, text_starts)
    return Words(
        coded.indices.to_numpy(),
        coded.dictionary,
        bounds,
        data,
        starts,
        ends,
        text_starts,
    )


def window_hashes(
    word_hashes: np.ndarray, starts: np.ndarray, length: int | np.ndarray
) -> np.ndarray:
    """A rolling hash of the ``length`` words from each of ``starts``. Its high bits are the well-mixed ones."""
    count = len(word_hashes)
    powers = np.cumprod(np.full(count, _ROLLING_HASH_BASE, dtype=np.uint64))
    inverse_powers = np.cumprod(
        np.full(count, pow(_ROLLING_HASH_BASE, -1, 2**64), dtype=np.uint64)
    )
    sums = np.concatenate(
        [np.zeros(1, dtype=np.uint64), np.cumsum(word_hashes * powers)]
    )
    return (sums[starts + length] - sums[starts]) * inverse_powers[starts]


def lengths_to_offsets(lengths) -> np.ndarray:
    """Where each of some consecutive runs starts, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Which rows of sorted columns differ from the row before them."""
    heads = np.ones(len(columns[0]), dtype=bool)
    heads[1:] = np.logical_or.reduce([column[1:] != column[:-1] for column in columns])
    return heads


def span_coverage_mask(starts: np.ndarray, ends: np.ndarray, count: int) -> np.ndarray:
    """Which of ``count`` places lie in at least one of the spans."""
    return (
        np.cumsum(
            np.bincount(starts, minlength=count + 1)
            - np.bincount(ends, minlength=count + 1)
        )[:count]
        > 0
    )


def slice_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Cut items into consecutive runs that weigh at most ``limit`` plus their last item."""
    cuts = [
        *np.flatnonzero(
            run_start_mask(lengths_to_offsets(weights)[:-1] // limit)
        ).tolist(),
        len(weights),
    ]
    return map(slice, cuts, cuts[1:])


def text_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Cut a batch into runs of whole texts of about ``limit`` bytes."""
    yield from slice_by_weight(pc.binary_length(texts).fill_null(0).to_numpy(), limit)
    release_memory()


def release_memory() -> None:
    """Hand freed memory back. A worker is reused, and Arrow's allocator and NumPy's would each keep their own peak."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()
