"""Test the MinHash LSH similarity join against a brute-force all-pairs comparison."""

import random
from collections import Counter
from itertools import combinations

import pyarrow as pa
import pytest

from tests import brute_force
from tests.llm.corpus import connect_corpus_db, generate_text, table, words
from tests.support import assert_rows
from tritally.llm import jobs
from tritally.llm.jaccard_join import JaccardJoin
from tritally.llm.minhash import Banding, Shingles


def grams(text: str | None) -> set[tuple]:
    tokens = (text or "").lower().encode().split()
    return {
        tuple(tokens[start : start + 5]) for start in range(max(len(tokens) - 4, 1))
    }


def expected_similar_pairs(rows) -> dict[tuple, float]:
    shingle_sets = list(enumerate(grams(text) for _, text in rows))
    similarities = {
        (i, j): len(a & b) / len(a | b)
        for (i, a), (j, b) in combinations(shingle_sets, 2)
    }
    return {pair: jaccard for pair, jaccard in similarities.items() if jaccard >= 0.8}


def expected_clusters(rows) -> list[tuple]:
    rows = sorted((row for row in rows if row[0] is not None), key=lambda row: row[0])
    pairs = expected_similar_pairs(rows)
    roots = dict(enumerate(range(len(rows)))) | brute_force.connected_components(pairs)
    sizes = Counter(roots.values())
    degrees = Counter(row for pair in pairs for row in pair)
    return [
        (rows[n][0], rows[root][0], sizes[root], degrees[n])
        for n, root in roots.items()
    ]


def mutate_text(base_words: list[str], num_edits: int, seed: int) -> str:
    rng = random.Random(seed)
    result = list(base_words)
    for _ in range(num_edits):
        result[rng.randrange(len(result))] = f"edit{rng.randrange(10**6)}"
    return " ".join(result)


def test_chooses_most_selective_banding_that_meets_target_recall():
    banding = Banding.for_recall(0.8, 0.9999, 192)
    assert banding == Banding(bands=31, rows=6) and banding.recall(0.8) >= 0.9999
    assert (
        Banding(30, 6).recall(0.8) < 0.9999
        and Banding(192 // 7, 7).recall(0.8) < 0.9999
    )
    with pytest.raises(ValueError, match="cannot reach"):
        Banding.for_recall(0.1, 0.9999, 8)


def test_band_collision_rate_matches_theoretical_probability():
    texts = [
        " ".join(f"w{n}x{k}" for k in range(end))
        for n in range(300)
        for end in (84, 104)
    ]
    _, bands = Shingles(pa.array(texts), 5).sketch(Banding(31, 6), seed=0)
    assert (bands[::2] == bands[1::2]).mean() == pytest.approx(0.8**6, abs=0.02)


def test_edge_cases_and_pairs_at_threshold(spark):
    unique_words = [f"w{n}" for n in range(200)]
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "two words"),
        (5, "Two\tWORDS"),
        (6, "two words more"),
        (None, "two words"),
        *[(7, generate_text(50, 1))] * 2,
        (8, generate_text(51, 1)),
        *((size, " ".join(unique_words[:size])) for size in (67, 84, 104, 129)),
        (20, generate_text(120_000, 2)),
        (21, mutate_text(words(120_000, 2), 50, 3)),
        (22, f"{generate_text(60_000, 2)} {generate_text(60_000, 4)}"),
    ]
    join = JaccardJoin(table(spark, rows))
    assert_rows(join.classes_with_links(), expected_clusters(rows))
    assert_rows(join.pairs().drop("jaccard"), [(7, 8), (20, 21), (84, 104), (104, 129)])
    assert_rows(
        join.copies().filter("doc_id != representative"), [(2, 1), (3, 1), (5, 4)]
    )


def test_skewed_bucket_is_tiled_without_losing_pairs(spark, cluster_plans):
    rows = [(n, mutate_text(words(130, 1), 1 + n % 3, n)) for n in range(60)]
    rows += [(100 + n, mutate_text(words(90, n // 2 + 2), 1, n)) for n in range(40)]
    join = JaccardJoin(table(spark, rows), tile_texts=7)
    pairs = expected_similar_pairs(rows)
    assert len(pairs) > 200
    assert_rows(
        join.pairs(),
        [(rows[i][0], rows[j][0], jaccard) for (i, j), jaccard in pairs.items()],
    )
    assert_rows(join.classes_with_links(), expected_clusters(rows))


def test_clustering_with_pair_pruning_finds_all_small_clusters(spark):
    # One large cluster, plus small ones that share its LSH buckets but fall below the threshold.
    rows = [(n, mutate_text(words(200, 1), 1, n)) for n in range(80)]
    for group in range(10):
        base_words = mutate_text(words(200, 1), 6, 1000 + group).split()
        rows += [
            (100 + 2 * group + n, mutate_text(base_words, 1, 2000 + 2 * group + n))
            for n in range(2)
        ]
    expected = [row[:3] for row in expected_clusters(rows)]
    assert len({row[1] for row in expected}) > 5
    assert_rows(JaccardJoin(table(spark, rows), tile_texts=4).classes(), expected)


def count_shuffled_texts(join: JaccardJoin) -> int:
    return join._units(join._every_seat()).count()


def test_texts_sharing_only_boilerplate_are_shuffled_about_once(spark):
    def make_boilerplate_rows(count: int) -> list[tuple]:
        unique_suffixes = (
            " ".join(f"w{n}x{k}" for k in range(25)) for n in range(count)
        )
        rows = list(
            enumerate(f"{generate_text(120, 1)} {text}" for text in unique_suffixes)
        )
        return [*rows, (-1, f"{rows[0][1]} more"), (-2, f"{rows[1][1]} more")]

    small_join, large_join = (
        JaccardJoin(table(spark, make_boilerplate_rows(n)), tile_texts=16)
        for n in (400, 1600)
    )
    assert count_shuffled_texts(large_join) <= min(
        5 * count_shuffled_texts(small_join), 2 * 1600
    )
    assert_rows(
        small_join.classes_with_links(), expected_clusters(make_boilerplate_rows(400))
    )


def test_near_duplicate_cluster_is_verified_once_across_bands(spark):
    rows = [(n, mutate_text(words(150, 1), 1 + n % 2, n)) for n in range(512)]
    join = JaccardJoin(table(spark, rows), tile_texts=64)
    assert count_shuffled_texts(join) < 2 * len(rows) * (len(rows) // 64)
    expected = expected_clusters(rows)
    assert_rows(join.classes_with_links(), expected)
    assert_rows(join.classes(), [row[:3] for row in expected])


def test_empty_input(spark):
    assert_rows(JaccardJoin(table(spark, [])).classes_with_links(), [])


def test_job_matches_brute_force(spark, small_dir):
    rows = (
        connect_corpus_db(small_dir)
        .sql("SELECT doc_id, text FROM documents")
        .fetchall()
    )
    assert_rows(jobs.ngram_jaccard_join(spark, small_dir), expected_clusters(rows))
