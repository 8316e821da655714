"""Test tree-merge exact deduplication against a plain group-by on normalized text."""

import hashlib
import random
import re
from collections import defaultdict

import pytest

from tests.llm.corpus import connect_corpus_db, is_jvm_only_plan, generate_text, table
from tests.support import assert_rows, executed_plan
from tritally.llm import exact_dedup, jobs, jobs_sql
from tritally.llm.exact_dedup import find_exact_duplicates, merge_digest_runs

LONG_TEXT = generate_text(200_000, 1)
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " "),
    (4, "\t\n\x0b\x0c\r "),
    (5, "a b"),
    (-6, "a\r\n b"),
    (7, "a b"),
    (8, "A b"),
    (9, " a b"),
    (10, "twice"),
    (10, "twice"),
    (None, "a b"),
    (11, LONG_TEXT),
    (12, LONG_TEXT.replace(" ", "\n")),
    (13, LONG_TEXT + "."),
]


def brute_force(rows) -> list[tuple]:
    ids_by_text = defaultdict(list)
    for doc_id, text in rows:
        if doc_id is not None:
            ids_by_text[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    return [
        (
            doc_id,
            min(ids),
            len(ids),
            doc_id == min(ids),
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for text, ids in ids_by_text.items()
        for doc_id in ids
    ]


def test_edge_cases(spark):
    assert_rows(
        find_exact_duplicates(table(spark, EDGE_CASE_ROWS)), brute_force(EDGE_CASE_ROWS)
    )


@pytest.mark.parametrize("fan_in", [2, 3])
def test_deep_merge_tree_with_skewed_duplicates(spark, cluster_plans, fan_in):
    rng = random.Random(fan_in)
    rows = [
        (n * 7919 % 1000, f"text {n % 3 and rng.randrange(300)}") for n in range(900)
    ]
    docs = table(spark, rows).repartition(13)
    assert_rows(
        find_exact_duplicates(docs, fan_in=fan_in, run_entries=16), brute_force(rows)
    )


def test_colliding_digests_are_not_merged_at_any_level(spark):
    # Simulate a collision: texts share a digest but differ in length or secondary hash.
    rows = [(n, b"\x01" * 32, 5 + n % 2, n % 3, n % 8) for n in range(48)]
    schema = "id int, digest binary, length int, witness long, node int"
    digests = spark.createDataFrame(rows, schema)
    merged = merge_digest_runs(digests, fan_in=2, run_entries=4)
    assert_rows(merged.select("keep_id", "copies"), [(n, 8) for n in range(6)])
    assert executed_plan(merged).count("- Exchange ") == 2 + 3


def test_text_comparison_raises_when_all_hashes_collide(spark, monkeypatch):
    # Force a collision with a stub digest that uses only the first character.
    monkeypatch.setattr(
        exact_dedup, "_digest", lambda text: text.substr(1, 1).cast("binary")
    )
    monkeypatch.setattr(exact_dedup, "IDENTITY", ["digest"])
    with pytest.raises(RuntimeError, match="document 2 shares its digests"):
        find_exact_duplicates(table(spark, [(1, "one"), (2, "two"), (3, "three")]))


def test_empty_input(spark):
    assert_rows(find_exact_duplicates(table(spark, [])), [])


def test_custom_column_names_and_string_ids(spark):
    docs = spark.createDataFrame([("b", "x"), ("a", "x")], "name string, body string")
    actual = find_exact_duplicates(docs, id_column="name", text_column="body")
    assert_rows(actual.select("name", "keep_id"), [("a", "a"), ("b", "a")])


def test_job_matches_reference_sql_with_jvm_only_plan(spark, medium_dir):
    actual = jobs.exact_dedup(spark, medium_dir)
    expected = connect_corpus_db(medium_dir).sql(jobs_sql.EXACT_DEDUP)
    assert actual.columns == expected.columns and is_jvm_only_plan(actual)
    assert_rows(actual, expected.fetchall())
