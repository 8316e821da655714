"""Tests for line deduplication against a brute-force Python implementation."""

import string
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    connect_corpus_db,
    generate_garbled_text,
    generate_text,
    table,
)
from tests.support import assert_rows
from tritally.llm import bloom, jobs, jobs_sql
from tritally.llm.line_dedup import drop_repeated_lines, find_candidate_lines

ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
MANY_LINES = "\n".join(f"line {n}" for n in range(40_000))
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, "\n\n \n"),
    (4, " \t Menu\x0b\x0c\r\nown\nmenu\nown\n"),
    (-5, "first\nMENU"),
    (6, " menu\nÉ\né\nx"),
    (7, "é\nx"),
    *[(8, "twice\nmenu")] * 2,
    (9, "one id"),
    (9, "two texts"),
    (None, "x\nnameless"),
    (10, MANY_LINES),
    (11, f"{generate_text(100_000, 1)}\n{MANY_LINES}\nend"),
]


def brute_force(rows, min_documents=2, min_chars=1, keep_first=True) -> list[tuple]:
    def normalize(line: str) -> str:
        return line.strip(" \t\n\x0b\x0c\r").translate(ASCII_LOWERCASE_TABLE)

    docs = [(doc_id, (text or "").split("\n")) for doc_id, text in rows]
    doc_counts = Counter(key for _, lines in docs for key in set(map(normalize, lines)))
    first_seen, results = {}, []
    for doc_id, lines in sorted(docs, key=lambda doc: (doc[0] is not None, doc[0])):
        kept_lines, dropped_indices = [], []
        for index, line in enumerate(lines):
            is_first = first_seen.setdefault(normalize(line), (doc_id, index)) == (
                doc_id,
                index,
            )
            is_repeated = (
                len(normalize(line)) >= min_chars
                and doc_counts[normalize(line)] >= min_documents
            )
            if is_repeated and not (keep_first and is_first):
                dropped_indices.append(index)
            else:
                kept_lines.append(line)
        results.append((doc_id, "\n".join(kept_lines), len(lines), dropped_indices))
    return results


@pytest.mark.parametrize(
    "options",
    [{}, {"keep_first": False, "min_documents": 3}, {"min_chars": 0}, {"min_chars": 2}],
)
def test_edge_case_rows(spark, options):
    result = drop_repeated_lines(table(spark, EDGE_CASE_ROWS), **options)
    assert_rows(result, brute_force(EDGE_CASE_ROWS, **options))


def test_line_splitting_and_normalization_are_ascii_only(spark):
    rows = [(n, generate_garbled_text(n % 50, n)) for n in range(1500)]
    result = drop_repeated_lines(table(spark, rows).repartition(5), min_documents=10)
    assert_rows(result, brute_force(rows, 10))


def test_skewed_line_with_bloom_filter_too_large_to_broadcast(spark, cluster_plans):
    rows = [
        (n, f"Home\nown {n}\nshared {n % 90}\nhome") for n in range(100, 300)
    ] + EDGE_CASE_ROWS[:-2]
    assert_rows(
        drop_repeated_lines(table(spark, rows), min_documents=3), brute_force(rows, 3)
    )


def test_candidate_false_positive_rate_is_low(spark, both_plans):
    text_expr = (
        "concat('own ', id, '\n', 'shared ', id % 500, '\nalso own ', id, '\nown ', id)"
    )
    docs = spark.range(0, 20_000, 1, 5).selectExpr("id AS doc", f"{text_expr} AS text")
    counts = dict(
        find_candidate_lines(docs)
        .groupBy(F.col("key").startswith("shared"))
        .count()
        .collect()
    )
    assert counts[True] == 20_000 and counts.get(False, 0) < 0.02 * 60_000


def test_saturated_bloom_filters_do_not_change_results(spark, monkeypatch):
    monkeypatch.setattr(bloom, "ROOM_BITS", 0.01)
    rows = [(n, f"own {n}\nshared {n % 700}") for n in range(1000)]
    docs = table(spark, rows)
    candidates = find_candidate_lines(docs.selectExpr("doc_id AS doc", "text"))
    assert candidates.filter("key LIKE 'own%'").count() > len(rows) / 2
    assert_rows(drop_repeated_lines(docs), brute_force(rows))


@pytest.mark.parametrize("rows", [[], [(1, None), (2, " ")]])
def test_empty_or_blank_input(spark, rows):
    assert_rows(drop_repeated_lines(table(spark, rows)), brute_force(rows))


def test_job_matches_reference_sql(spark, medium_dir):
    result = jobs.line_dedup(spark, medium_dir)
    expected = connect_corpus_db(medium_dir).sql(jobs_sql.LINE_DEDUP)
    assert (
        result.columns == expected.columns
        and not result.filter("n_dropped > 0").isEmpty()
    )
    assert_rows(result, expected.fetchall())
