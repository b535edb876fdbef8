"""Document tokenization and chunking."""

import os
import string
from array import array
from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tickloom.llm.word_arrays import split_words, text_slices

ID_TYPE = np.dtype("<u4")
MAX_CACHED_WORDS = 1_000_000

_TEXTS_PER_CALL = 256
# Larger slices have a higher share of repeated words, which only need encoding once.
_SLICE_BYTES = 4 * 2**20
# Latin-1 letters, which are unchanged by Unicode normalization and lowercase to a single character.
_PLAIN_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
_TRAILING_PUNCTUATION = '.,:;!?")]*#%&$'
_PROBE_TEXT = "The  tokenizer's\nQUICK test: 12 naïve Élans, (e.g.) done?!"
_PIECES_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "piece": pa.int32(),
        "start": pa.int64(),
        "length": pa.int64(),
        "ids": pa.binary(),
    }
)


def tokenize_into_pieces(
    documents: DataFrame,
    tokenizer_path: str,
    max_tokens: int,
    eos_id: int,
    by_word: bool = False,
) -> DataFrame:
    """Tokenize each text, append ``eos_id``, and split the ids into pieces of ``max_tokens`` (the last may be shorter).

    Returns ``doc_id``, the zero-based ``piece`` index, its ``start`` token offset, its ``length`` and its ``ids`` packed
    as little-endian uint32. ``tokenizer_path`` points to a ``tokenizers`` file on the driver.

    ``by_word`` encodes each distinct word once, producing the same ids several times faster. It requires a tokenizer
    that lowercases, drops whitespace and splits punctuation from words. Raises ``ValueError`` if the tokenizer fails a
    compatibility check on a sample text.

    Null or empty text produces only ``eos_id``. Null document ids are preserved, duplicate rows produce duplicate
    pieces, empty input returns no rows, and extra columns are ignored.
    """
    tokenizer_json = Path(tokenizer_path).read_text("utf-8")
    if by_word:
        tokenizer = _load_tokenizer(tokenizer_json)
        probe = pa.array([_PROBE_TEXT])
        if _encode_by_word(tokenizer, probe, _empty_cache()) != _encode(
            tokenizer, probe
        ):
            raise ValueError(f"{tokenizer_path} cannot be applied word by word")
    # Workers reuse broadcast values across tasks, so the word cache persists along with the tokenizer.
    broadcast_state = documents.sparkSession.sparkContext.broadcast(
        (tokenizer_json, _empty_cache())
    )

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Spark already runs one task per core, so tokenizer threads would only add CPU contention.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = _load_tokenizer(broadcast_state.value[0])
        cache = broadcast_state.value[1]
        eos_bytes = np.array(eos_id, ID_TYPE).tobytes()
        for batch in batches:
            for row_slice in text_slices(batch["text"], _SLICE_BYTES):
                texts = batch["text"][row_slice].fill_null("")
                encoded = (
                    _encode_by_word(tokenizer, texts, cache)
                    if by_word
                    else _encode(tokenizer, texts)
                )
                yield _split_into_pieces(
                    batch["doc_id"][row_slice].to_pylist(),
                    [ids.as_py() + eos_bytes for ids in encoded],
                    max_tokens,
                )

    texts = documents.select(F.col("doc_id").cast("long"), "text")
    return texts.mapInArrow(
        tokenize, "doc_id long, piece int, start long, length long, ids binary"
    )


def _load_tokenizer(tokenizer_json: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _as_binary(id_lists: Iterable[list[int]]) -> pa.Array:
    ids, offsets = array("I"), array("q", [0])
    for id_list in id_lists:
        ids.fromlist(id_list)
        offsets.append(len(ids))
    buffers = [
        None,
        pa.py_buffer(np.asarray(offsets) * ID_TYPE.itemsize),
        pa.py_buffer(np.asarray(ids, ID_TYPE)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def _encode(tokenizer: Tokenizer, texts: pa.Array) -> pa.Array:
    texts = texts.to_numpy(zero_copy_only=False).tolist()
    batches = (
        texts[start : start + _TEXTS_PER_CALL]
        for start in range(0, len(texts), _TEXTS_PER_CALL)
    )
    return _as_binary(
        enc.ids
        for batch in batches
        for enc in tokenizer.encode_batch_fast(batch, add_special_tokens=False)
    )


def _encode_by_word(
    tokenizer: Tokenizer, texts: pa.Array, cache: dict[str, pa.Array]
) -> pa.Array:
    """Like :func:`_encode`, but encode each distinct word's stem and trailing punctuation once and reuse the ids."""
    words = split_words(texts)
    separator = pa.scalar(b"", pa.large_binary())
    vocab = words.vocabulary.view(pa.large_string())
    suffixes = pc.utf8_ltrim(vocab, _PLAIN_LETTERS)
    is_plain = pc.equal(pc.ascii_rtrim(suffixes, _TRAILING_PUNCTUATION), "")
    stems = pc.if_else(
        is_plain, pc.utf8_lower(pc.ascii_rtrim(vocab, _TRAILING_PUNCTUATION)), vocab
    )
    parts = pa.concat_arrays(
        [stems, pc.if_else(is_plain, suffixes, "")]
    ).dictionary_encode()
    part_ids = _encode_with_cache(tokenizer, parts.dictionary, cache).take(
        parts.indices
    )
    word_ids = pc.binary_join_element_wise(
        part_ids[: len(vocab)], part_ids[len(vocab) :], separator
    )
    return pc.binary_join(
        pa.LargeListArray.from_arrays(words.bounds, word_ids.take(words.ids)), separator
    )


def _empty_cache() -> dict[str, pa.Array]:
    return {
        "words": pa.array([], pa.large_string()),
        "ids": pa.array([], pa.large_binary()),
    }


def _encode_with_cache(
    tokenizer: Tokenizer, words: pa.Array, cache: dict[str, pa.Array]
) -> pa.Array:
    """Return the token ids of distinct ``words``. Cache misses are encoded, and added to ``cache`` if they all fit."""
    cache_to_word = pc.index_in(cache["words"], words)
    cache_idx = np.full(len(words), -1)
    cache_idx[cache_to_word.drop_null()] = pc.indices_nonzero(cache_to_word.is_valid())
    misses = np.flatnonzero(cache_idx < 0)
    new_words = words.take(misses)
    is_stem = np.asarray(
        pc.and_(
            pc.equal(pc.utf8_ltrim(new_words, _PLAIN_LETTERS), ""),
            pc.not_equal(new_words, ""),
        )
    )
    stems = new_words.filter(is_stem)
    non_stems = new_words.filter(~is_stem)
    cache_idx[np.append(misses[is_stem], misses[~is_stem])] = len(
        cache["words"]
    ) + np.arange(len(new_words))
    ids = pa.concat_arrays(
        [cache["ids"], _encode_stems(tokenizer, stems), _encode(tokenizer, non_stems)]
    )
    if len(ids) <= MAX_CACHED_WORDS:
        cache.update(
            words=pa.concat_arrays([cache["words"], stems, non_stems]), ids=ids
        )
    return ids.take(cache_idx)


def _encode_stems(tokenizer: Tokenizer, stems: pa.Array) -> pa.Array:
    """Encode stems directly with the tokenizer model, as lowercase Latin-1 words need no normalization or splitting."""
    char_map = {
        ord(letter): tokenizer.pre_tokenizer.pre_tokenize_str(letter)[0][0]
        for letter in _PLAIN_LETTERS
    }
    translated = (
        stem if stem.isascii() else stem.translate(char_map)
        for stem in stems.to_numpy(zero_copy_only=False)
    )
    return _as_binary(
        [token.id for token in tokens]
        for tokens in map(tokenizer.model.tokenize, translated)
    )


def _split_into_pieces(
    doc_ids: list[int | None], encoded: list[bytes], max_tokens: int
) -> pa.RecordBatch:
    bytes_per_id, rows = ID_TYPE.itemsize, []
    for doc_id, ids in zip(doc_ids, encoded):
        for piece, start in enumerate(range(0, len(ids) // bytes_per_id, max_tokens)):
            piece_ids = ids[start * bytes_per_id : (start + max_tokens) * bytes_per_id]
            rows.append(
                (doc_id, piece, start, len(piece_ids) // bytes_per_id, piece_ids)
            )
    return pa.record_batch(list(zip(*rows)), schema=_PIECES_SCHEMA)
