"""Test tokenization and sequence packing with exact round trips and inputs whose optimal packing is known."""

import os
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    sort_rows,
    preserves_conflicting_columns,
    make_prose,
    with_conflicting_columns,
)
from tickloom.llm.genetic import Island
from tickloom.llm.packing import EvolutionConfig, assemble_sequences, pack_pieces
from tickloom.llm.queries import packed_pieces
from tickloom.llm.tokens import tokenize_into_pieces


def get_tokenizer_path(name="word_bpe_49k.json"):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR does not name the folder with the tokenizer files")
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def get_token_ids(row):
    return np.frombuffer(row.ids, "<u4").tolist()


def make_triplet_lengths(num_bins):
    """Yield length triplets that exactly fill ``num_bins`` bins of 1000, an optimum that best-fit decreasing misses."""
    rng = random.Random(0)
    for _ in range(num_bins):
        first = rng.randint(380, 490)
        second = rng.randint(250, (1000 - first) // 2)
        yield from (first, second, 1000 - first - second)


def pieces(spark, lengths):
    return spark.createDataFrame(list(enumerate(lengths)), "doc_id long, length long")


def validate_and_group_sequences(rows, max_tokens):
    """Group rows by sequence ID, asserting that the pieces are contiguous and fit within ``max_tokens``."""
    sequences = defaultdict(list)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sum(
            previous.length for previous in sequences[row.sequence_id]
        )
        assert row.offset + row.length <= max_tokens
        sequences[row.sequence_id].append(row)
    return sequences


@pytest.mark.parametrize(
    ("name", "by_word"), [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def test_piece_token_ids_match_reference_tokenizer(spark, name, by_word):
    edge_case_text = "It's ΟΔΟΣ é ́a b\x1c <|endoftext|>x 12,5 'll\r\n" + make_prose(
        0, 15
    )
    rows = [
        *enumerate(
            [
                edge_case_text,
                "a " * 15,
                "a " * 16,
                make_prose(1, 5000),
                *EDGE_CASE_TEXTS,
            ]
        ),
        *[(None, "again")] * 2,
    ]
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    expected = []
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        expected += [
            (
                doc_id,
                start // 16,
                start,
                len(ids[start : start + 16]),
                ids[start : start + 16],
            )
            for start in range(0, len(ids), 16)
        ]
    actual = tokenize_into_pieces(
        with_conflicting_columns(documents(spark, rows)),
        get_tokenizer_path(name),
        16,
        0,
        by_word,
    ).collect()
    assert sort_rows((*row[:4], get_token_ids(row)) for row in actual) == sort_rows(
        expected
    )


def test_per_word_encoding_matches_full_text_encoding_on_random_input(spark):
    fragments = [*map(chr, range(0x20, 0x180)), *"aAjJI  ..,'\u0301\u030c\u0307\n" * 20]
    fragments += ["<|endoftext|>", "<|ENDOFTEXT|>", "'S"]
    texts = [
        "".join(random.Random(seed).choices(fragments, k=3000)) for seed in range(60)
    ]
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    for row in tokenize_into_pieces(
        documents(spark, texts), get_tokenizer_path(), 10**6, 0, by_word=True
    ).collect():
        assert (
            get_token_ids(row)[:-1]
            == tokenizer.encode(texts[row.doc_id], add_special_tokens=False).ids
        )


def test_per_word_encoding_rejects_tokenizer_that_crosses_word_boundaries(spark):
    with pytest.raises(ValueError, match="word by word"):
        tokenize_into_pieces(
            documents(spark, []),
            get_tokenizer_path("byte_bpe_50k.json"),
            16,
            0,
            by_word=True,
        )


def test_partition_without_words_yields_only_eos_tokens(spark):
    pieces_df = tokenize_into_pieces(
        documents(spark, [None, " "]), get_tokenizer_path(), 16, 9, by_word=True
    )
    assert [get_token_ids(row) for row in pieces_df.collect()] == [[9], [9]]


def test_assembled_sequences_contain_each_piece_at_its_offset(spark):
    docs_df = documents(spark, [make_prose(seed, 1 + seed) for seed in range(40)])
    packed_df = pack_pieces(
        tokenize_into_pieces(docs_df, get_tokenizer_path(), 64, 0), 64
    )
    sequences = validate_and_group_sequences(packed_df.collect(), 64)
    for sequence in assemble_sequences(packed_df).collect():
        piece_rows = sequences.pop(sequence.sequence_id)
        assert get_token_ids(sequence) == [
            token for piece in piece_rows for token in get_token_ids(piece)
        ]
        assert list(zip(sequence.doc_ids, sequence.offsets)) == [
            (piece.doc_id, piece.offset) for piece in piece_rows
        ]
    assert not sequences


def test_genetic_packing_beats_best_fit_decreasing_regardless_of_partitioning(spark):
    def run_packing(num_partitions):
        packed_df = pack_pieces(
            pieces(spark, lengths).repartition(num_partitions),
            1000,
            EvolutionConfig(children=150),
        )
        return sorted(
            sorted(row.doc_id for row in rows)
            for rows in validate_and_group_sequences(packed_df.collect(), 1000).values()
        )

    lengths = list(make_triplet_lengths(40))
    greedy_bin_count = (
        Island(np.array(lengths), 1000, np.random.default_rng(0))
        .best_fit_decreasing()
        .max()
        + 1
    )
    bins = run_packing(1)
    assert len(bins) <= 42 < greedy_bin_count and bins == run_packing(5)


def test_crossover_injects_whole_bins_without_duplicating_items():
    island = Island(
        np.array(list(make_triplet_lengths(30))), 1000, np.random.default_rng(0)
    )

    def get_bins(packing):
        return {
            frozenset(np.flatnonzero(packing == bin_id))
            for bin_id in set(packing) - {-1}
        }

    receiver = island.best_fit_decreasing()
    donor = island.best_fit_decreasing(noise=1.0)
    child = get_bins(island.crossover(receiver, donor))
    injected = child - get_bins(receiver)
    assert injected and injected <= get_bins(donor)
    assert child - injected == {
        items for items in get_bins(receiver) if all(map(items.isdisjoint, injected))
    }


def test_multi_pool_packing_is_near_optimal_when_all_pieces_share_doc_id(spark):
    lengths = random.Random(0).choices([1, 2, 3, 7, 20, 35, 60, 100], k=3000)
    edge_case_columns = {"doc_id": F.lit(None).cast("long"), "offset": F.lit("old")}
    input_df = with_conflicting_columns(pieces(spark, lengths)).withColumns(
        edge_case_columns
    )
    packed_rows = pack_pieces(
        input_df, 100, EvolutionConfig(pool_pieces=150, islands=2, epochs=2)
    ).collect()
    assert sorted(row.length for row in packed_rows) == sorted(
        lengths
    ) and preserves_conflicting_columns(packed_rows)
    assert len(validate_and_group_sequences(packed_rows, 100)) <= sum(lengths) / 100 + 3


def test_packing_handles_empty_input_and_rejects_invalid_lengths(spark):
    assert pack_pieces(pieces(spark, []), 10).isEmpty()
    for length in (None, 0, 11):
        with pytest.raises(ValueError, match="from 1 to 10"):
            pack_pieces(pieces(spark, [5, length]), 10)


def test_sample_data_packs_within_one_sequence_of_lower_bound(spark, sample_market):
    packed_rows = packed_pieces(spark, sample_market).collect()
    assert (
        len(validate_and_group_sequences(packed_rows, 2048))
        <= sum(row.length for row in packed_rows) // 2048 + 2
    )
