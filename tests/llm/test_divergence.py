"""Test the source divergence audit against a pure-Python reference implementation."""

import re
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from tests.llm.corpus import (
    DOCUMENT_COLUMNS,
    connect_corpus_db,
    generate_garbled_text,
    generate_text,
    table,
)
from tests.support import assert_rows
from tritally.llm import divergence, jobs, jobs_sql, term_counts
from tritally.llm.divergence import audit_sources
from tritally.llm.term_counts import Tally

EDGE_CASE_ROWS = [
    (1, None, None, None),
    (2, "", "", "b"),
    (3, "12 -- \x00", "en", "no terms"),
    (4, "The the, THE. the-the l'été ÉTÉ tie\x0beit \U0001f600 ～", "en", "a"),
    (5, "the\tété x twice Twice twice, tie eit \U0001f600 ～", "en", "a"),
    (6, "a1b_the été twice tie eit \U0001f600 ～", "en", None),
    (None, "été", "en", "é"),
    *[(7, "again the", "de", "a")] * 3,
    (8, "twice " + generate_text(200_000, 1, "de"), "de", "long"),
    (9, generate_text(300, 2, "de"), "de", "b"),
    (10, generate_text(300, 3, "de"), "de", "b"),
    (11, "alone", "fr", "a"),
]


def brute_force(rows, min_documents=3, top_terms=200) -> list[tuple]:
    term_freqs = defaultdict(lambda: defaultdict(Counter))
    doc_freqs = defaultdict(Counter)
    results = []
    for _, text, lang, source in rows:
        terms = re.findall(
            rb"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").encode().lower()
        )
        term_freqs[lang or ""][source or ""].update(terms)
        doc_freqs[lang or ""].update(set(terms))

    def compute_smoothed_shares(counts: Counter, vocab: list) -> dict:
        total = sum(counts[term] + 1 for term in vocab)
        return {term: 1 + 10**9 * (counts[term] + 1) // total for term in vocab}

    for lang, source_counts in term_freqs.items():
        vocab = [term for term, n in doc_freqs[lang].items() if n >= min_documents]
        overall_shares = compute_smoothed_shares(
            sum(source_counts.values(), Counter()), vocab
        )
        source_shares = {
            source: compute_smoothed_shares(counts, vocab)
            for source, counts in source_counts.items()
        }
        for source, p in source_shares.items():
            pair_scores = {
                other.encode(): sum((p[t] - q[t]) ** 2 // q[t] for t in vocab)
                for other, q in source_shares.items()
                if other != source
            }
            overrepresented = (
                (t, q)
                for t, q in overall_shares.items()
                if source_counts[source][t] and p[t] > q
            )
            terms = {t: (p[t] - q) ** 2 // q for t, q in overrepresented}
            for part, scores, limit in (
                ("pair", pair_scores, None),
                ("term", terms, top_terms),
            ):
                ranked = sorted((-value, item) for item, value in scores.items())[
                    :limit
                ]
                for rank, (value, item) in enumerate(ranked, 1):
                    results.append((lang, source, part, item.decode(), -value, rank))
    return results


@pytest.mark.parametrize("min_documents", [1, 3])
def test_edge_cases(spark, min_documents):
    actual = audit_sources(
        table(spark, EDGE_CASE_ROWS, DOCUMENT_COLUMNS), min_documents=min_documents
    )
    assert_rows(actual, brute_force(EDGE_CASE_ROWS, min_documents))


def test_tokenization_and_lowercasing_use_ascii_rules(spark):
    rows = [
        (
            n,
            generate_garbled_text(n % 50, n),
            generate_garbled_text(1, n % 3),
            generate_garbled_text(2, n % 7),
        )
        for n in range(1500)
    ]
    actual = audit_sources(table(spark, rows, DOCUMENT_COLUMNS).repartition(5))
    assert_rows(actual, brute_force(rows))


def test_multiple_tiles_and_slices_with_skewed_source(
    spark, cluster_plans, monkeypatch
):
    monkeypatch.setattr(divergence, "TILE_SOURCES", 4)
    monkeypatch.setattr(divergence, "SLICE_TERMS", 40)
    rows = [
        (n, generate_text(n % 40, n), "en", f"s{n % 3 and n % 17}") for n in range(200)
    ]
    actual = audit_sources(
        table(spark, rows, DOCUMENT_COLUMNS).repartition(7), top_terms=5
    )
    assert_rows(actual, brute_force(rows, top_terms=5))


def make_synthetic_tally(start_id: int) -> Tally:
    docs = [
        {"text": f"the the own{n}", "language": 0, "group": n % 2, "document": n}
        for n in range(start_id, start_id + 1000)
    ]
    return Tally.of_chunks(pa.RecordBatch.from_pylist(docs)).merged(named=3)


def test_entry_count_is_bounded_for_term_in_every_document(monkeypatch):
    monkeypatch.setattr(term_counts, "MERGED_BYTES", 1)
    partial_counts = [
        make_synthetic_tally(start_id).packed(1) for start_id in range(0, 5000, 1000)
    ]
    (tally,) = term_counts._merge_bucket_counts(partial_counts, named=3)
    is_common_term = tally.word == tally.words.index("the").as_py()
    assert (
        is_common_term.sum() == 3 + 2
        and tally.occurrences[is_common_term].sum() == 10_000
    )
    assert len(tally.words) == 5001


def test_smoothed_share_avoids_int64_overflow(spark):
    counts = spark.createDataFrame([(10**15 + 1, 3 * 10**15)], "n long, mass long")
    assert_rows(
        counts.select(divergence._smoothed_share("n", "mass")), [(333_333_334,)]
    )


def test_empty_input(spark):
    assert_rows(audit_sources(table(spark, [], DOCUMENT_COLUMNS)), [])


def test_job_matches_reference_sql(spark, medium_dir):
    actual = jobs.source_divergence(spark, medium_dir)
    expected = connect_corpus_db(medium_dir).sql(jobs_sql.SOURCE_DIVERGENCE)
    assert actual.columns == expected.columns
    assert actual.dtypes[-2:] == [("value", "bigint"), ("rank", "int")]
    assert_rows(actual, expected.fetchall())
