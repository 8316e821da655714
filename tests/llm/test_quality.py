"""Tests for the co-trained quality classifier, evaluated on held-out labels."""

import math
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import DOCUMENT_COLUMNS, generate_text, table
from tests.support import assert_rows, collect_sorted_rows
from tritally.llm import jobs, quality
from tritally.llm.logistic import Logistic, smooth_labels
from tritally.llm.quality import score_quality
from tritally.llm.tables import read_table
from tritally.llm.text_features import extract_content_features

LABEL_SCHEMA = "doc_id bigint, quality int"


def generate_junk_text(seed: int) -> str:
    """Generate synthetic low-quality text."""
    return generate_text(40, seed).upper().replace(" ", "!! ")


def test_features_detect_repetition_and_are_batch_independent():
    texts = ["", generate_text(60, 1), "same line\n" * 30, "é", " \n "]
    features = extract_content_features(pa.array(texts))
    assert np.array_equal(
        features, np.vstack([extract_content_features(pa.array([t])) for t in texts])
    )
    assert not features[0].any() and features[1, -1] == 0 and features[2, -1] > 0.9


def test_logistic_fit_and_calibration_recover_true_weights():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(20_000, 2))
    labels = rng.random(20_000) < 1 / (1 + np.exp(-(features @ [2, -1] + 0.5)))
    overconfident = Logistic(np.array([20.0, -10.0]), 0.0)
    for model in (
        Logistic.fit(features, labels, 0.1),
        overconfident.calibrated(features, labels),
    ):
        assert [*model.weights, model.bias] == pytest.approx([2, -1, 0.5], abs=0.1)


def test_content_view_learns_unlabeled_spam_from_metadata_pseudo_labels(spark):
    # A second type of synthetic low-quality text, initially identifiable only by its source.
    def generate_price_spam(seed: int) -> str:
        return (
            f"{generate_text(40, seed)} {'$9 ' * random.Random(seed).randint(15, 30)}"
        )

    rows = [(n, generate_text(40, n), "en", "library") for n in range(300)]
    rows += [
        (n, generate_junk_text(n) if n < 450 else generate_price_spam(n), "en", "spam")
        for n in range(300, 600)
    ]
    rows += [(n, generate_price_spam(n), "en", "elsewhere") for n in range(600, 610)]
    docs = table(spark, rows, DOCUMENT_COLUMNS)
    labels = table(spark, [(n, int(n < 300)) for n in range(150, 450)], LABEL_SCHEMA)

    def mean_content_score(rounds: int) -> float:
        scored = score_quality(docs, labels, ["source"], rounds=rounds)
        return scored.filter("doc_id >= 600").agg(F.avg("content_score")).first()[0]

    assert mean_content_score(rounds=2) < 0.2 < 0.5 < mean_content_score(rounds=0)


def test_single_co_training_round_matches_reference_implementation(spark):
    rows = [
        (n, generate_junk_text(n) if n % 3 else generate_text(40, n), "en", f"s{n % 3}")
        for n in range(400)
    ]
    docs = table(spark, rows, DOCUMENT_COLUMNS)
    y_true = np.arange(400) % 3 == 0
    feature_rows = sorted(
        quality._extract_features(docs, ["source"], "doc_id", "text").collect()
    )
    one_hot = [np.eye(quality.METADATA_SLOTS)[row.metadata[0]] for row in feature_rows]
    views = {
        "content": np.array([row.content for row in feature_rows]),
        "metadata": np.array(one_hot),
    }
    held_out = [
        n for n in range(300) if feature_rows[n].text_hash % quality.NUM_FOLDS == 0
    ]
    seed_examples = [(n, y_true[n]) for n in range(300) if n not in held_out]

    def predict_log_odds(view: str, examples: list[tuple]) -> np.ndarray:
        indices, labels = map(np.array, zip(*examples))
        model = Logistic.fit(
            views[view][indices], labels, quality.REGULARIZATION_BY_VIEW[view]
        )
        return model.calibrated(views[view][held_out], y_true[held_out]).log_odds(
            views[view]
        )

    def select_pseudo_labels(view: str) -> list[tuple]:
        best_by_bucket = {}
        for n, log_odds in list(enumerate(predict_log_odds(view, seed_examples)))[300:]:
            num_buckets = math.ceil(30 * (101 if log_odds > 0 else 201) / 302)
            bucket = (log_odds > 0, feature_rows[n].text_hash % num_buckets)
            features = feature_rows[n].content
            if abs(log_odds) >= math.log(0.95 / 0.05):
                best_by_bucket[bucket] = max(
                    best_by_bucket.get(bucket, ()), (abs(log_odds), features, n)
                )
        return [(n, label) for (label, _), (*_, n) in best_by_bucket.items()]

    pseudo_labels = {
        "content": select_pseudo_labels("metadata"),
        "metadata": select_pseudo_labels("content"),
    }
    log_odds = np.column_stack(
        [predict_log_odds(view, seed_examples + pseudo_labels[view]) for view in views]
    )
    combined = Logistic.fit(
        log_odds[held_out], smooth_labels(y_true[held_out]), 1.0
    ).log_odds(log_odds)
    labels = table(spark, enumerate(y_true[:300].astype(int).tolist()), LABEL_SCHEMA)
    scored = score_quality(docs, labels, ["source"], rounds=1, labels_per_round=30)
    scores = np.array([row[1:4] for row in collect_sorted_rows(scored)])
    assert all(pseudo_labels.values())
    assert np.allclose(
        np.log(scores / (1 - scores)), np.column_stack([log_odds, combined]), atol=0.01
    )


def test_edge_case_rows_and_labels(spark, cluster_plans):
    rows = [
        (n, generate_junk_text(n) if n % 2 else generate_text(40, n), None, None)
        for n in range(80)
    ]
    edge_cases = [
        (100, None),
        (101, ""),
        (102, generate_junk_text(1) * 3000),
        *[(103, generate_text(40, 103))] * 2,
    ]
    rows += [(*row, "en", "x") for row in [*edge_cases, (None, generate_text(40, 104))]]
    label_rows = [(n, 1 - n % 2) for n in range(80)] + [
        (0, 1),
        (0, 0),
        (1, None),
        (None, 1),
        (999, 0),
    ]
    labels = table(spark, [*label_rows, (103, 0), (103, 1)], LABEL_SCHEMA)
    docs = table(spark, rows, DOCUMENT_COLUMNS)
    scored = score_quality(docs, labels, ["source", "lang"], rounds=1)
    expected_edge_cases = [
        (100, False),
        (101, False),
        (102, False),
        (103, True),
        (103, True),
        (None, True),
    ]
    assert_rows(
        scored.select("doc_id", "keep"),
        [*((n, n % 2 == 0) for n in range(80)), *expected_edge_cases],
    )


@pytest.mark.parametrize("rows", [[], [(1, "text", None, None)]])
def test_scores_default_to_one_half_without_labels(spark, rows):
    docs = table(spark, rows, DOCUMENT_COLUMNS)
    labels = table(spark, [], LABEL_SCHEMA)
    scored = score_quality(docs, labels, [F.length("source")], rounds=1)
    assert_rows(scored, [(1, 0.5, 0.5, 0.5, True)] * len(rows))


def test_held_out_accuracy_and_calibration(spark, medium_dir, tmp_path):
    labels = read_table(spark, medium_dir, "labels")
    labels.filter("doc_id % 3 != 0").write.parquet(str(tmp_path / "labels.parquet"))
    (tmp_path / "documents.parquet").symlink_to(f"{medium_dir}/documents.parquet")
    scores = {
        row[0]: row[3]
        for row in collect_sorted_rows(jobs.quality_classifier(spark, str(tmp_path)))
    }
    assert len(scores) == read_table(spark, medium_dir, "documents").count()
    held_out = labels.filter("doc_id % 3 = 0").collect()
    errors = np.array([scores[row.doc_id] - row.quality for row in held_out])
    assert np.mean(abs(errors) < 0.5) >= 0.95 and np.mean(errors**2) < 0.04
