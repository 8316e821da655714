"""Tests for suffix arrays and substring deduplication against brute force."""

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import connect_corpus_db, generate_text, table
from tests.support import assert_rows
from tritally.llm import jobs, repeats, suffix_arrays
from tritally.llm.repeats import remove_duplicate_substrings
from tritally.settings import TILE_ROWS

repetitive_bytes = st.lists(
    st.sampled_from([b"a", b"b", b"\0", b"\xff", b"ab" * 30]), min_size=1
)


def brute_force(rows, window: int) -> list[tuple]:
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    window_counts = Counter(
        hash(t[i : i + window]) for _, t in texts for i in range(len(t) - window + 1)
    )
    result = []
    for doc_id, text in texts:
        is_duplicate = np.zeros(len(text), bool)
        for start in range(len(text) - window + 1):
            if window_counts[hash(text[start : start + window])] > 1:
                is_duplicate[start : start + window] = True
        boundaries = np.flatnonzero(
            np.diff(is_duplicate, prepend=False, append=False)
        ).tolist()
        kept_bytes = np.frombuffer(text, np.uint8)[~is_duplicate].tobytes()
        result.append(
            (
                doc_id,
                len(text),
                list(zip(boundaries[::2], boundaries[1::2])),
                kept_bytes,
            )
        )
    return result


@given(repetitive_bytes.map(b"".join), st.integers(1, 120))
@settings(deadline=None)
def test_suffix_array_and_lcp_array(text, depth):
    data = np.frombuffer(text, np.uint8)
    suffix_array = suffix_arrays.build_suffix_array(data, depth)
    prefixes = [text[start : start + depth] for start in suffix_array]
    assert sorted(suffix_array) == list(range(len(text))) and prefixes == sorted(
        prefixes
    )
    words = suffix_arrays.read_uint64_words(data)
    rank = suffix_arrays.invert_permutation(suffix_array)
    expected = [
        len(os.path.commonprefix(pair)) for pair in zip([b"", *prefixes], prefixes)
    ]
    assert (
        suffix_arrays.compute_lcp_array(words, suffix_array, rank, depth).tolist()
        == expected
    )


@given(
    st.lists(
        st.lists(st.binary(min_size=3, max_size=3), min_size=1).map(sorted), min_size=1
    )
)
@settings(deadline=None)
def test_merges_sorted_runs(runs):
    suffixes = [suffix for run in runs for suffix in run]
    order = suffix_arrays.merge_sorted_runs(
        np.frombuffer(b"".join(suffixes), np.uint8).reshape(-1, 3)
    )
    assert [suffixes[index] for index in order] == sorted(suffixes)


def test_edge_case_rows(spark):
    passage = generate_text(200, 1)[:200]
    long_text = generate_text(150_000, 2)
    split_text = generate_text(100, 3)[:300]
    rows = [
        (1, None),
        (2, ""),
        (3, "a" * 200),
        (4, "b" * 201),
        (5, f"<{passage}>"),
        (6, f"[{passage}]"),
        (7, f"({passage[:199]})"),
        (8, "é" + "語" * 67 + "é"),
        (9, "©" + "語" * 67 + "è"),
        (10, split_text[:150]),
        (11, split_text[150:]),
        (12, split_text),
        (13, "\0" * 500),
        (None, passage + passage[::-1]),
        *[(14, generate_text(80, 4))] * 2,
        (14, generate_text(80, 5)),
        (15, long_text),
        (16, long_text[2**19 - 150 : 2**19 + 150] + long_text[-250:]),
    ]
    assert_rows(remove_duplicate_substrings(table(spark, rows)), brute_force(rows, 200))


@pytest.mark.parametrize(("window", "shard_bytes"), [(32, 64), (57, 700)])
def test_overlapping_excerpts_across_many_shards(
    spark, both_plans, window, shard_bytes
):
    rng = random.Random(window)
    source = "".join(rng.choices("ab\0", k=6000))
    shared_text = source[:90]

    def sample_excerpt() -> str:
        start = rng.randrange(len(source))
        return source[start : start + rng.randrange(150)] + rng.choice(
            ["", "c", "ab" * 40]
        )

    rows = [
        (n, sample_excerpt() + shared_text * (n % 3 == 0) + sample_excerpt())
        for n in range(120)
    ]
    result = remove_duplicate_substrings(
        table(spark, rows), window, shard_bytes=shard_bytes
    )
    assert_rows(result, brute_force(rows, window))


@pytest.fixture
def merged_per_anchor(monkeypatch):
    """Record the number of suffixes passed to the merge step for each anchor."""
    suffix_counts = []
    original_merge = repeats._merged

    def merge_spy(suffixes, *args):
        suffix_counts.extend(
            count for _, count in suffixes.groupBy("anchor").count().collect()
        )
        return original_merge(suffixes, *args)

    monkeypatch.setattr(repeats, "_merged", merge_spy)
    return suffix_counts


@pytest.mark.parametrize("line_bytes", [95, 195, 400])
def test_line_shared_by_all_documents_does_not_skew_merge(
    spark, configure, merged_per_anchor, line_bytes
):
    configure({TILE_ROWS.key: 40})
    line = generate_text(100, 0)[:line_bytes]
    rows = [
        (n, f"{generate_text(40, n)}\n{line}\n{generate_text(40, n + 5000)}")
        for n in range(1, 1001)
    ]
    assert_rows(
        remove_duplicate_substrings(table(spark, rows), shard_bytes=2048),
        brute_force(rows, 200),
    )
    assert max(merged_per_anchor, default=0) <= 40 and sum(
        merged_per_anchor
    ) < 10 * len(rows)


def test_row_duplicated_across_shards_merges_two_suffixes_per_anchor(
    spark, merged_per_anchor
):
    rows = [(1, generate_text(300, 1))] * 2000
    result = remove_duplicate_substrings(table(spark, rows), shard_bytes=8192)
    assert_rows(result, brute_force(rows[:2], 200) * 1000)
    assert set(merged_per_anchor) == {2}


def test_empty_input(spark):
    assert_rows(remove_duplicate_substrings(table(spark, [])), [])


def test_job_matches_brute_force(spark, small_dir):
    rows = (
        connect_corpus_db(small_dir)
        .sql("SELECT doc_id, text FROM documents")
        .fetchall()
    )
    expected = [
        (
            doc_id,
            size,
            size - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, size, spans, kept_bytes in brute_force(rows, 200)
    ]
    assert_rows(jobs.suffix_array_dedup(spark, small_dir), expected)
