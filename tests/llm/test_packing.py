"""Tests that packing preserves all tokens, respects capacity limits and is near-optimal."""

import math
import os
import zlib
from collections import defaultdict
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import SYLLABLES, connect_corpus_db, generate_text, table
from tests.support import assert_rows, collect_sorted_rows
from tritally.llm import jobs, tokenizing
from tritally.llm.packing import BestFitConfig, assemble_sequences, pack_documents
from tritally.llm.tokenizing import Encoder

EDGE_CASE_FRAGMENTS = [
    *"AaJIsZ.,!'9 \n\t\0\x1c ́̇̌ÉΣİ語<|",
    "'S",
    "<|endoftext|>",
    "'ll",
]
edge_case_texts = (
    st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join) | st.text()
)


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(jobs.default_tokenizer())


@pytest.fixture(scope="module")
def encoder():
    return Encoder(Path(jobs.default_tokenizer()).read_text())


def assert_same_encoding(
    encoder: Encoder, tokenizer: Tokenizer, texts: list[str]
) -> None:
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected


def expected_pieces(rows, tokenizer: Tokenizer, size: int) -> list[tuple]:
    pieces = []
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for index, part in enumerate(np.split(ids, range(size, len(ids), size))):
            pieces.append((doc_id, index, index * size, len(part), part.tobytes()))
    return [piece for piece in pieces if piece[0] is not None]


def validate_and_count_sequences(placements, config: BestFitConfig) -> int:
    """Validate ``(sequence_id, offset, length)`` rows and return the number of sequences."""
    sequences = defaultdict(list)
    for sequence_id, *piece in placements:
        sequences[sequence_id].append(piece)
    for pieces in sequences.values():
        offsets, lengths = zip(*sorted(pieces))
        assert list(offsets) == [0, *accumulate(lengths[:-1])]
        assert sum(lengths) <= config.tokens and len(lengths) <= config.documents
        assert (
            len(lengths) == 1
            or sum(n * n for n in lengths) <= config.attention * config.tokens**2
        )
    return len(sequences)


@given(st.lists(edge_case_texts, min_size=1))
@settings(deadline=None, max_examples=300)
def test_cached_word_encoding_matches_tokenizer(encoder, tokenizer, texts):
    assert encoder.by_word
    assert_same_encoding(encoder, tokenizer, texts)


@given(st.lists(st.text(f"{tokenizing.PLAIN_LETTERS} "), min_size=1))
@settings(deadline=None, max_examples=300)
def test_plain_word_encoding_matches_tokenizer(encoder, tokenizer, texts):
    assert_same_encoding(encoder, tokenizer, texts)


def test_plain_words_skip_normalization_and_pre_tokenization(
    encoder, tokenizer, monkeypatch
):
    monkeypatch.setattr(encoder, "_ids", pytest.fail)
    assert_same_encoding(
        encoder, tokenizer, [generate_text(50, 7, language) for language in SYLLABLES]
    )


def test_matches_added_token_inside_plain_word():
    extended = Tokenizer.from_file(jobs.default_tokenizer())
    extended.add_tokens(["zzq"])
    assert_same_encoding(Encoder(extended.to_str()), extended, ["zzq azzqa plain"])


def test_full_word_cache_does_not_change_token_ids(encoder, tokenizer, monkeypatch):
    monkeypatch.setattr(tokenizing, "REMEMBERED_WORDS", 1)
    for seed in range(2):
        assert_same_encoding(encoder, tokenizer, [generate_text(300, seed), "x" * 500])


def test_whitespace_sensitive_tokenizer_encodes_whole_texts():
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json").read_text()
    assert not Encoder(tokenizer_json).by_word
    assert_same_encoding(
        Encoder(tokenizer_json), Tokenizer.from_str(tokenizer_json), ["A  b,\nc", ""]
    )


@given(
    st.lists(st.integers(1, 20), max_size=40),
    st.builds(
        BestFitConfig,
        st.just(20),
        st.integers(1, 6),
        st.floats(0.1, 1),
        st.sampled_from(["dot", "norm"]),
    ),
)
def test_placement_respects_capacity_limits(lengths, config):
    validate_and_count_sequences(
        zip(*config.place(np.array(lengths, int)), lengths), config
    )


@given(st.lists(st.integers(1, 16), max_size=40), st.sampled_from(["dot", "norm"]))
def test_placement_matches_brute_force(lengths, rule):
    # Powers of two keep floating-point arithmetic exact, so rounding cannot affect ties.
    config = BestFitConfig(16, 4, 0.5, rule, (1, 0.25, 0.125))
    capacity = (16, 4, 128)
    sequences, expected = [], []
    for length in lengths:
        candidates = []
        for sequence_id, piece_lengths in enumerate(
            [*pieces, length] for pieces in sequences
        ):
            used = (
                sum(piece_lengths),
                len(piece_lengths),
                sum(n * n for n in piece_lengths),
            )
            free = [1 - amount / limit for amount, limit in zip(used, capacity)]
            demand = [
                amount / limit
                for amount, limit in zip((length, 1, length**2), capacity)
            ]
            terms = zip(config.weights, free, demand if rule == "dot" else free)
            candidates += [(sum(map(math.prod, terms)), sequence_id)] * (min(free) >= 0)
        _, chosen = min(candidates, default=(0, len(sequences)))
        sequences += [[]] * (chosen == len(sequences))
        expected.append((chosen, sum(sequences[chosen])))
        sequences[chosen].append(length)
    assert list(zip(*config.place(np.array(lengths, int)))) == expected


@pytest.mark.parametrize("rule", ["dot", "norm"])
@pytest.mark.parametrize(
    ("options", "chosen"),
    [
        ({}, 1),
        ({"documents": 2}, 0),
        ({"weights": (0, 0, 1)}, 0),
        ({"attention": 0.64}, 1),
    ],
)
def test_assigns_piece_to_best_fit_sequence(rule, options, chosen):
    sequence_ids, _ = BestFitConfig(tokens=10, rule=rule, **options).place(
        np.array([8, 5, 4, 1])
    )
    assert sequence_ids.tolist() == [0, 1, 1, chosen]


def test_edge_case_rows_across_multiple_pools(spark, tokenizer):
    rows = [
        (1, None),
        (2, ""),
        (3, "a " * 63),
        (4, "a " * 64),
        (5, generate_text(20_000, 1)),
        (None, "a"),
    ]
    rows += [(6, "again")] * 2 + [(10 + n, "all of equal length") for n in range(50)]
    config = BestFitConfig(tokens=64, documents=5)
    path = jobs.default_tokenizer()
    packed = pack_documents(table(spark, rows), path, config, pool_pieces=300)
    assert_rows(
        packed.drop("sequence_id", "offset"), expected_pieces(rows, tokenizer, 64)
    )
    num_sequences = validate_and_count_sequences(
        packed.select("sequence_id", "offset", "length").collect(), config
    )

    pieces = collect_sorted_rows(packed)
    assert (
        collect_sorted_rows(
            pack_documents(table(spark, rows[::-1]), path, config, pool_pieces=300)
        )
        == pieces
    )
    sequences = collect_sorted_rows(assemble_sequences(packed))
    expected_bytes = b"".join(
        piece[4] for piece in sorted(pieces, key=lambda piece: piece[5:])
    )
    assert (
        len(sequences) == num_sequences
        and b"".join(row[3] for row in sequences) == expected_bytes
    )


def test_empty_input(spark):
    assert_rows(pack_documents(table(spark, []), jobs.default_tokenizer()), [])


def test_job_sequence_count_is_near_optimal(spark, medium_dir, tokenizer):
    rows = (
        connect_corpus_db(medium_dir)
        .sql("SELECT doc_id, text FROM documents")
        .fetchall()
    )
    expected = [
        (*piece, zlib.crc32(ids))
        for *piece, ids in expected_pieces(rows, tokenizer, 2048)
    ]
    packed = collect_sorted_rows(jobs.best_fit_packing(spark, medium_dir))
    assert [row[:5] for row in packed] == sorted(expected)
    num_sequences = validate_and_count_sequences(
        ((*row[5:], row[3]) for row in packed), BestFitConfig()
    )
    assert num_sequences <= math.ceil(sum(row[3] for row in packed) / 2048) + 1
