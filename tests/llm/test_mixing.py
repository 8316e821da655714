"""Tests for temperature sampling: source weights and per-source token quotas."""

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import connect_corpus_db, is_jvm_only_plan, generate_text, table
from tests.support import assert_rows, collect_sorted_rows
from tritally.llm import jobs
from tritally.llm.mixing import SourceSizeHistogram, temperature_mixture

DOCUMENT_SCHEMA = "doc_id bigint, source string, text string"
SOURCE_SIZES = SourceSizeHistogram({100: 3, 2_000: 1, 50_000: 1})
SKEWED_ROWS = [
    (n, "hot" if n % 4 else ["a", "b", None][n % 3], generate_text(n % 17, n))
    for n in range(1, 1200)
]


def assert_valid_samples(rows, samples, budget: float, max_epochs: float) -> dict:
    """Check each source's weight, token quota and even repetition, and return the weights."""
    tokens_by_source = defaultdict(dict)
    for doc_id, source, text in rows:
        tokens_by_source[source][doc_id] = len((text or "").encode().split()) + 1
    totals = {
        source: sum(doc_tokens.values())
        for source, doc_tokens in tokens_by_source.items()
    }
    (exponent,) = {sample.exponent for sample in samples}
    normalizer = sum(total**exponent for total in totals.values())
    weights = {source: total**exponent / normalizer for source, total in totals.items()}
    for source, doc_tokens in tokens_by_source.items():
        source_samples = sorted(
            (sample for sample in samples if sample.source == source),
            key=lambda s: s.position,
        )
        quota = round(weights[source] * budget * sum(totals.values()))
        tokens_read = 0
        for sample in source_samples:
            assert sample.weight == pytest.approx(weights[source])
            assert (sample.tokens, sample.epoch) == (
                doc_tokens[sample.doc_id],
                tokens_read // totals[source],
            )
            assert sample.position == pytest.approx(tokens_read / quota)
            tokens_read += sample.tokens
        assert (
            quota - max(doc_tokens.values())
            < tokens_read
            <= min(quota, max_epochs * totals[source])
        )
        assert (
            max(
                Counter(
                    (sample.doc_id, sample.epoch) for sample in source_samples
                ).values()
            )
            == 1
        )
    return weights


def find_exponent_by_scan(
    rows, target_entropy: float, max_oversampling: float, min_gain: float = 0
) -> float:
    """Decrease the exponent from 1 until the target entropy or oversampling limit is reached."""
    totals = Counter()
    for _, source, text in rows:
        totals[source] += len((text or "").encode().split()) + 1

    def weights(exponent: float) -> list[float]:
        powers = [total**exponent for total in sorted(totals.values())]
        return [power / sum(powers) for power in powers]

    def entropy(exponent: float) -> float:
        return -sum(
            weight * math.log(weight, len(totals)) for weight in weights(exponent)
        )

    exponent, target_entropy = 1.0, max(
        target_entropy, 1 - (1 - min_gain) * (1 - entropy(1))
    )
    while (
        entropy(exponent) < target_entropy
        and weights(exponent)[0] / weights(1)[0] < max_oversampling
    ):
        exponent -= 1e-4
    return exponent


def test_bisection_stops_at_target_entropy_or_oversampling_limit():
    assert SOURCE_SIZES.entropy(SOURCE_SIZES.exponent(0.8, math.inf)) == pytest.approx(
        0.8
    )
    capped_exponent = SOURCE_SIZES.exponent(0.8, 3)
    assert (
        SOURCE_SIZES.oversampling(capped_exponent) == pytest.approx(3)
        and SOURCE_SIZES.entropy(capped_exponent) < 0.8
    )
    assert SOURCE_SIZES.exponent(0.01, 3) == 1
    assert SOURCE_SIZES.exponent(1, math.inf) == pytest.approx(0, abs=1e-6)


def test_oversamples_small_sources_to_reach_target_entropy(spark, cluster_plans):
    options = {"target_entropy": 0.95, "block_documents": 8}
    mixture = temperature_mixture(table(spark, SKEWED_ROWS, DOCUMENT_SCHEMA), **options)
    samples = mixture.collect()
    weights = assert_valid_samples(
        SKEWED_ROWS, samples, budget=1, max_epochs=4
    ).values()
    assert -sum(weight * math.log(weight, 4) for weight in weights) == pytest.approx(
        0.95
    )

    sorted_samples = sorted(
        (s for s in samples if s.source == "a"), key=lambda sample: sample.position
    )
    first_epoch, second_epoch = (
        [s.doc_id for s in sorted_samples if s.epoch == epoch] for epoch in (0, 1)
    )
    assert first_epoch != second_epoch and sorted(first_epoch) == sorted(second_epoch)
    reordered = temperature_mixture(
        table(spark, SKEWED_ROWS[::-1], DOCUMENT_SCHEMA), **options
    )
    assert collect_sorted_rows(reordered) == collect_sorted_rows(mixture)


def test_single_epoch_samples_without_replacement(spark):
    mixture = temperature_mixture(
        table(spark, SKEWED_ROWS, DOCUMENT_SCHEMA), budget=0.5, max_epochs=1
    )
    samples = mixture.collect()
    assert_valid_samples(SKEWED_ROWS, samples, budget=0.5, max_epochs=1)
    assert (
        len({sample.doc_id for sample in samples}) == len(samples)
        and 0 < samples[0].exponent < 1
    )
    assert samples[0].exponent == pytest.approx(
        find_exponent_by_scan(SKEWED_ROWS, 0.999, 2), abs=1e-3
    )


def test_stretch_expands_budget_to_cover_smallest_source(spark):
    options = {"budget": 0.1, "stretch": True, "max_epochs": 1, "target_entropy": 0.9}
    samples = temperature_mixture(
        table(spark, SKEWED_ROWS, DOCUMENT_SCHEMA), **options
    ).collect()
    assert samples[0].exponent == pytest.approx(
        find_exponent_by_scan(SKEWED_ROWS, 0.9, 10), abs=1e-3
    )
    input_counts = Counter(row[1] for row in SKEWED_ROWS)
    sample_counts = Counter(sample.source for sample in samples)
    sampling_rates = sorted(
        sample_counts[source] / input_counts[source] for source in input_counts
    )
    assert (
        sampling_rates[0] < 0.5 and sampling_rates[1] > 0.9 and sampling_rates[-1] == 1
    )


def test_edge_case_rows(spark):
    rows = [
        (1, None, None),
        (2, None, ""),
        *[(3, None, "x y")] * 2,
        (4, None, generate_text(100_000, 1)),
    ]
    mixture = temperature_mixture(
        table(spark, [*rows, (None, "a", "x")], DOCUMENT_SCHEMA)
    )
    expected = [(1, 1, 1.0), (2, 1, 1.0), (3, 3, 1.0), (3, 3, 1.0), (4, 100_001, 1.0)]
    assert_rows(mixture.select("doc_id", "tokens", "weight"), expected)


def test_explicit_token_counts_with_equal_sized_sources(spark):
    docs = table(spark, [(n, f"s{n % 2}", None) for n in range(20)], DOCUMENT_SCHEMA)
    mixture = temperature_mixture(docs, budget=0.5, tokens=F.lit(10))
    assert_rows(
        mixture.groupBy("source", "weight").count(), [("s0", 0.5, 5), ("s1", 0.5, 5)]
    )


def test_empty_input_and_invalid_budget(spark):
    assert_rows(temperature_mixture(table(spark, [], DOCUMENT_SCHEMA)), [])
    with pytest.raises(ValueError, match="budget <= max_epochs"):
        temperature_mixture(table(spark, [], DOCUMENT_SCHEMA), budget=2, max_epochs=1)


def test_job_runs_without_python_udfs(spark, medium_dir):
    rows = (
        connect_corpus_db(medium_dir)
        .sql("SELECT doc_id, source, text FROM documents")
        .fetchall()
    )
    mixture = jobs.source_mixing(spark, medium_dir)
    assert is_jvm_only_plan(mixture)
    assert_valid_samples(rows, samples := mixture.collect(), budget=1, max_epochs=4)
    assert samples[0].exponent == pytest.approx(
        find_exponent_by_scan(rows, 0.999, 4, 0.75), abs=1e-3
    )


def test_min_gain_applies_to_nearly_balanced_sources(spark):
    rows = [(n, f"s{n % 2}", "x") for n in range(999)]
    mixture = temperature_mixture(table(spark, rows, DOCUMENT_SCHEMA), min_gain=0.75)
    assert mixture.first().exponent == pytest.approx(0.5, abs=1e-3)
