"""Tests for the link prediction and fake vertex models, evaluated on held-out rows."""

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from tests.made_up_tables import make_adversarial_graph
from tests.support import connect_duckdb, make_edge_df, collect_sorted_rows
from tritally.operators import learning
from tritally.plans import structure as jobs
from tritally.plans.structure_sql import PAIR_COMMON_NEIGHBORS, VERTEX_CLUSTERING
from tritally.sources.tables import read_graph, read_table


def area_under_curve(scores: dict, labels: dict) -> float:
    positives = [scores[key] for key, label in labels.items() if label]
    negatives = [scores[key] for key, label in labels.items() if not label]
    u_statistic = sum((p > n) + (p == n) / 2 for p in positives for n in negatives)
    return u_statistic / (len(positives) * len(negatives))


def assert_beats_baselines(
    predictions: list[tuple], ground_truth: list[tuple], slack: float
) -> None:
    """Assert that the model meets the AUC and Brier score baselines on held-out rows.

    AUC may be at most ``slack`` below the baseline's, and the Brier score must beat always
    predicting the training base rate. ``ground_truth`` holds (key, label, baseline score) rows.
    """
    assert [row[:2] for row in predictions] == sorted(
        (key, key % 5 == 0) for key, *_ in ground_truth
    )
    scores = {key: score for key, _, score in predictions}
    assert all(0 <= score <= 1 for score in scores.values())
    labels = {key: label for key, label, _ in ground_truth if label is not None}
    holdout_labels = {key: label for key, label in labels.items() if key % 5 == 0}
    train_labels = [label for key, label in labels.items() if key % 5]
    baseline_scores = {key: value for key, _, value in ground_truth}
    assert (
        area_under_curve(scores, holdout_labels)
        >= area_under_curve(baseline_scores, holdout_labels) - slack
    )
    base_rate = sum(train_labels) / len(train_labels)
    assert sum(
        (scores[key] - label) ** 2 for key, label in holdout_labels.items()
    ) < sum((base_rate - label) ** 2 for label in holdout_labels.values())


def assert_same_scores(actual: list[tuple], expected: list[tuple]) -> None:
    assert [row[2] for row in actual] == pytest.approx(
        [row[2] for row in expected], abs=1e-9
    )


def test_link_prediction_meets_baselines_without_label_leakage(
    spark, medium_dir, tmp_path, caplog
):
    caplog.set_level("INFO", "tritally")
    predictions = collect_sorted_rows(
        jobs.link_prediction(spark, medium_dir, output=str(tmp_path / "model"))
    )
    ground_truth = connect_duckdb(medium_dir).sql(
        f"""SELECT pair_id, linked, common_neighbors
        FROM ({PAIR_COMMON_NEIGHBORS}) JOIN link_labels USING (pair_id)"""
    )
    assert_beats_baselines(predictions, ground_truth.fetchall(), slack=0.02)
    metrics = spark.read.parquet(str(tmp_path / "model" / "quality")).first()
    assert "baseline_auc" in caplog.text and metrics.auc >= metrics.baseline_auc - 0.02
    assert PipelineModel.load(str(tmp_path / "model")).stages[-1].numFeatures == 9

    swapped_and_relabeled_df = read_table(spark, medium_dir, "link_labels").selectExpr(
        "pair_id",
        "dst AS src",
        "src AS dst",
        "if(pair_id % 5 = 0, NOT linked, linked) AS linked",
    )
    edges_df = read_graph(spark, medium_dir)
    rescored_df = learning.predict_links(
        edges_df, swapped_and_relabeled_df, str(tmp_path / "again")
    )
    assert_same_scores(collect_sorted_rows(rescored_df), predictions)


def test_fake_vertex_scores_meet_baselines_without_label_leakage(
    spark, medium_dir, tmp_path
):
    predictions = collect_sorted_rows(jobs.fake_vertex_scores(spark, medium_dir))
    ground_truth = connect_duckdb(medium_dir).sql(
        f"""SELECT vertex, bool_or(is_fake), -clustering
        FROM ({VERTEX_CLUSTERING}) LEFT JOIN vertex_labels ON vertex_id = vertex
        GROUP BY vertex, clustering"""
    )
    assert_beats_baselines(predictions, ground_truth.fetchall(), slack=0.03)

    relabeled_df = read_table(spark, medium_dir, "vertex_labels").withColumn(
        "is_fake", F.expr("if(vertex_id % 5 = 0, true, is_fake)")
    )
    edges_df = read_graph(spark, medium_dir)
    rescored_df = learning.score_fake_vertices(
        edges_df, relabeled_df, str(tmp_path / "again")
    )
    assert_same_scores(collect_sorted_rows(rescored_df), predictions)


@pytest.mark.parametrize("verdicts", [[], [(1, True), (2, True), (3, None)]])
def test_scores_every_vertex_when_label_class_is_missing(spark, tmp_path, verdicts):
    verdicts = spark.createDataFrame(verdicts, "vertex_id bigint, is_fake boolean")
    edges_df = make_edge_df(spark, [(1, 2), (2, 3), (1, 3), (3, 5)])
    predictions = collect_sorted_rows(
        learning.score_fake_vertices(edges_df, verdicts, str(tmp_path / "model"))
    )
    assert [row[:2] for row in predictions] == [
        (1, False),
        (2, False),
        (3, False),
        (5, True),
    ]
    assert all(0 <= row[2] <= 1 for row in predictions)


def test_link_features_are_zero_for_unknown_vertex(spark):
    rows = [(1, 0, 777777), (2, 5, 5), (3, None, 5)]
    pairs_df = spark.createDataFrame(rows, "id int, src long, dst long")
    (row,) = learning.add_link_features(
        make_edge_df(spark, make_adversarial_graph()), pairs_df
    ).collect()
    assert (row.id, row.dst_degree, row.common, row.adamic_adar, row.is_edge) == (
        1,
        0,
        0,
        0,
        False,
    )
