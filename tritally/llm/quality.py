"""Score document quality by co-training a content classifier and a metadata classifier."""

import logging
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from tritally.llm.batches import Batches, chunks, to_lists, to_matrix
from tritally.llm.frames import bounded_sample, valid_utf8_or_empty
from tritally.llm.logistic import Logistic, sigmoid, smooth_labels
from tritally.llm.text_features import extract_content_features
from tritally.operators.joins import SkewAwareLookup
from tritally.settings import require_positive
from tritally.sources.scratch import materialize

log = logging.getLogger(__name__)

VIEWS = ("content", "metadata")
METADATA_SLOTS = 256
REGULARIZATION_BY_VIEW = {"content": 0.02, "metadata": 2.0}

# Labeled texts are split into this many folds. One is held out to calibrate and combine the views.
NUM_FOLDS = 4


@dataclass(frozen=True)
class QualityModel:
    """A calibrated classifier per view, and a stacked classifier that combines their log-odds."""

    views: dict[str, Logistic]
    combined: Logistic

    def log_odds_of(self, view: str) -> Column:
        """Return one view's predicted log-odds as a column expression over the feature table."""
        model = self.views[view]
        return (model.log_odds_of if view == "content" else model.log_odds_of_slots)(
            F.col(view)
        )


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    metadata: Sequence[str | Column],
    *,
    rounds: int = 3,
    labels_per_round: int = 300,
    min_confidence: float = 0.95,
    max_labeled: int = 20_000,
    threshold: float = 0.5,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
) -> DataFrame:
    """Score every document with two co-trained classifiers.

    One uses text features and the other only the ``metadata`` columns, with categorical values
    hashed and numeric values binned on a log scale. Both start from a hash-based sample of at most
    ``max_labeled`` documents labeled 0 or 1 in ``labels``. In each of the ``rounds``, each
    classifier scores all unlabeled documents and gives the other ``labels_per_round`` more of its
    most confident predictions as pseudo-labels, provided their calibrated confidence is at least
    ``min_confidence``. See Blum and Mitchell, "Combining labeled and unlabeled data with
    co-training" (1998).

    Returns ``(id, content_score, metadata_score, quality_score, keep)`` for every row. The scores
    are probabilities of label 1, and ``keep`` is true when ``quality_score >= threshold``.

    Texts are never truncated; a null or empty text has a ``quality_score`` of 0. Null metadata is
    a separate category. Null labels are ignored, conflicting labels are resolved by majority vote,
    and a tie leaves the document unlabeled. Without labels, the classifiers predict 0.5. Null ids
    and duplicate rows are scored normally. Other columns are ignored, and empty input produces an
    empty result.
    """
    require_positive(labels_per_round=labels_per_round, max_labeled=max_labeled)
    if not metadata or rounds < 0 or not 0.5 < min_confidence < 1:
        raise ValueError("need some metadata, rounds >= 0 and 0.5 < min_confidence < 1")
    votes_df = labels.select(
        F.col(id_column).alias("id"), F.col(label_column).cast("int").alias("y")
    )
    majority_labels_df = materialize(
        votes_df.groupBy("id")
        .agg(F.avg("y").alias("share"))
        .filter("share != 0.5")
        .selectExpr("id", "share > 0.5 AS label")
    )
    features_df = _extract_features(docs, metadata, id_column, text_column)
    dataset_df = SkewAwareLookup(majority_labels_df, "id").join(
        materialize(features_df), "left"
    )

    labeled = bounded_sample(dataset_df.filter("label IS NOT NULL"), "id", max_labeled)
    # Keep duplicate texts in the same fold to avoid train/holdout leakage in the content view.
    labeled = labeled.select(
        *VIEWS, "label", F.pmod("text_hash", NUM_FOLDS).alias("fold")
    ).toArrow()
    holdout, train = (
        labeled.filter(compare(labeled["fold"], 0))
        for compare in (pc.equal, pc.not_equal)
    )
    positive_rate = (_to_label_array(labeled).sum() + 1) / (len(labeled) + 2)

    model = _fit_quality_model({view: [train] for view in VIEWS}, holdout)
    unlabeled_df = dataset_df.filter("label IS NULL AND NOT is_empty")
    for round_number in range(1, rounds + 1):
        num_labels = round_number * labels_per_round
        pseudo_labels = _select_pseudo_labels(
            unlabeled_df, model, num_labels, positive_rate, min_confidence
        )
        pseudo_labels_by_view = {
            view: pseudo_labels.filter(pc.not_equal(pseudo_labels["teacher"], view))
            for view in VIEWS
        }
        log.info(
            "round %d, pseudo-labels for %s",
            round_number,
            {v: len(t) for v, t in pseudo_labels_by_view.items()},
        )
        model = _fit_quality_model(
            {view: [train, pseudo_labels_by_view[view]] for view in VIEWS}, holdout
        )

    combined_score = sigmoid(model.combined.log_odds_of(F.array(*VIEWS)))
    score = F.when(F.col("is_empty"), 0.0).otherwise(combined_score)
    return dataset_df.withColumns(
        {view: model.log_odds_of(view) for view in VIEWS}
    ).select(
        F.col("id").alias(id_column),
        *(sigmoid(F.col(view)).alias(f"{view}_score") for view in VIEWS),
        score.alias("quality_score"),
        (score >= threshold).alias("keep"),
    )


def _extract_features(
    docs: DataFrame, metadata: Sequence[str | Column], id_column: str, text_column: str
) -> DataFrame:
    """Compute each document's ``content`` feature vector and hashed ``metadata`` indices."""
    feature_indices = []
    for position, (value, field) in enumerate(
        zip(metadata, docs.select(*metadata).schema)
    ):
        if isinstance(field.dataType, NumericType):
            value = F.signum(value) * F.floor(2 * F.log2(F.abs(value) + 1.0))
        feature_indices.append(F.pmod(F.hash(F.lit(position), value), METADATA_SLOTS))
    text = valid_utf8_or_empty(text_column)
    input_df = docs.select(
        F.col(id_column).alias("id"),
        F.array(*feature_indices).alias("metadata"),
        F.xxhash64(text).alias("text_hash"),
        (text == "").alias("is_empty"),
        text.alias("text"),
    )

    def add_content_features(batches: Batches) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches, "text"):
            content = to_lists(extract_content_features(chunk["text"]))
            yield chunk.drop_columns("text").append_column("content", content)

    return input_df.mapInArrow(
        add_content_features,
        f"{input_df.drop('text').schema.toDDL()}, content array<float>",
    )


def _select_pseudo_labels(
    unlabeled_df: DataFrame,
    model: QualityModel,
    num_labels: int,
    positive_rate: float,
    min_confidence: float,
) -> pa.Table:
    """Select about ``num_labels`` confident rows per ``teacher`` view, preserving class balance.

    Texts are hashed into that many buckets, and the most confident row in each is selected. This
    distributes the selection across tasks and prevents duplicates of one text from dominating it.
    """
    predictions = (
        F.struct(F.lit(view).alias("teacher"), model.log_odds_of(view).alias("odds"))
        for view in VIEWS
    )
    confident_df = (
        unlabeled_df.select("text_hash", *VIEWS, F.inline(F.array(*predictions)))
        .filter(F.abs("odds") >= math.log(min_confidence / (1 - min_confidence)))
        .withColumn("label", F.col("odds") > 0)
    )
    class_prior = F.when(F.col("label"), float(positive_rate)).otherwise(
        float(1 - positive_rate)
    )
    bucket = F.pmod("text_hash", F.ceil(class_prior * num_labels)).alias("lane")
    most_confident = F.max(F.struct(F.abs("odds"), *VIEWS)).alias("row")
    keys = ["teacher", "label", "lane"]
    selected_df = (
        confident_df.groupBy("teacher", "label", bucket)
        .agg(most_confident)
        .select(*keys, "row.*")
    )
    return selected_df.toArrow().sort_by([(key, "ascending") for key in keys])


def _fit_quality_model(
    train_by_view: dict[str, list[pa.Table]], holdout: pa.Table
) -> QualityModel:
    """Fit a classifier per view, then calibrate and stack on ``holdout`` if it has both classes."""
    classifiers = {
        view: Logistic.fit(
            np.vstack([_to_feature_matrix(table, view) for table in tables]),
            np.concatenate([_to_label_array(table) for table in tables]),
            REGULARIZATION_BY_VIEW[view],
        )
        for view, tables in train_by_view.items()
    }
    holdout_labels = _to_label_array(holdout)
    if holdout_labels.all() or not holdout_labels.any():
        return QualityModel(
            classifiers, Logistic(np.full(len(VIEWS), 1 / len(VIEWS)), 0.0)
        )
    holdout_features = {view: _to_feature_matrix(holdout, view) for view in VIEWS}
    classifiers = {
        view: classifiers[view].calibrated(holdout_features[view], holdout_labels)
        for view in VIEWS
    }
    log_odds = np.column_stack(
        [classifiers[view].log_odds(holdout_features[view]) for view in VIEWS]
    )
    return QualityModel(
        classifiers, Logistic.fit(log_odds, smooth_labels(holdout_labels), penalty=1.0)
    )


def _to_label_array(table: pa.Table) -> np.ndarray:
    return table["label"].to_numpy().astype(bool)


def _to_feature_matrix(table: pa.Table, view: str) -> np.ndarray:
    if view == "content":
        return to_matrix(table[view], extract_content_features(pa.array([""])).shape[1])
    counts = np.zeros((len(table), METADATA_SLOTS), np.float32)
    indices = table[view].combine_chunks()
    np.add.at(
        counts,
        (indices.value_parent_indices().to_numpy(), indices.flatten().to_numpy()),
        1,
    )
    return counts
