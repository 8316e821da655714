"""Link prediction and fake account detection models trained on triangle-based features."""

import logging

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tritally.operators.aggregation import union_by_name
from tritally.operators.clustering import compute_local_clustering
from tritally.operators.graph import canonicalize_edges
from tritally.operators.joins import SkewAwareLookup
from tritally.operators.neighbors import PairNeighborhoods
from tritally.sources.scratch import materialize, write_metrics

log = logging.getLogger(__name__)

# Rows whose id is a multiple of this are held out from training but still scored.
HOLDOUT_MODULUS = 5

LINK_FEATURES = {
    "log_common": "ln(1 + common)",
    "any_common": "double(common > 0)",
    "log_adamic_adar": "ln(1 + adamic_adar)",
    "root_allocation": "sqrt(allocation)",
    "jaccard": "common / greatest(src_degree + dst_degree - common, 1)",
    "log_lower_degree": "ln(1 + least(src_degree, dst_degree))",
    "log_higher_degree": "ln(1 + greatest(src_degree, dst_degree))",
    "outside_graph": "double(least(src_degree, dst_degree) = 0)",
    "adjacent": "double(is_edge)",
}

VERTEX_FEATURES = {
    "log_degree": "ln(degree)",
    "log_degree_squared": "pow(ln(degree), 2)",
    "log_triangles": "ln(1 + triangles)",
    "any_triangle": "double(triangles > 0)",
    "local_clustering": "clustering",
    "root_clustering": "sqrt(clustering)",
}


def add_link_features(edges: DataFrame, pairs: DataFrame) -> DataFrame:
    """Add symmetric graph features to every row of ``pairs`` with two distinct vertices.

    The features are the endpoint degrees, ``is_edge``, the common neighbor count (``common``),
    the Adamic-Adar index (``adamic_adar``) and the resource allocation index (``allocation``).
    """
    neighborhoods = PairNeighborhoods(edges, pairs)
    degree_lookup = neighborhoods.degrees
    # Decimal sums do not depend on row order, which keeps the features deterministic.
    pair_features = (
        union_by_name(
            [
                neighborhoods.pairs,
                degree_lookup.attach(neighborhoods.shared(), neighbor="neighbor"),
            ]
        )
        .groupBy("src", "dst")
        .agg(
            F.max("is_edge").alias("is_edge"),
            F.count("neighbor").alias("common"),
            F.expr(
                "double(sum(cast(1 / ln(neighbor_degree) AS decimal(13, 12)))) AS adamic_adar"
            ),
            F.expr(
                "double(sum(cast(1 / neighbor_degree AS decimal(13, 12)))) AS allocation"
            ),
        )
    )
    keep_cols = [name for name in pairs.columns if name not in ("src", "dst")]
    pairs_with_degrees = degree_lookup.attach(
        canonicalize_edges(pairs, keep_cols), src="src", dst="dst"
    )
    zero_fill_cols = ["src_degree", "dst_degree", "adamic_adar", "allocation"]
    return neighborhoods.onto(pairs_with_degrees, pair_features).fillna(
        0, zero_fill_cols
    )


def predict_links(edges: DataFrame, pairs: DataFrame, model_path: str) -> DataFrame:
    """Train a link predictor on pairs ``(pair_id, src, dst, linked)`` and score them all.

    Returns ``(pair_id, held_out, score)``. The baseline is the number of common neighbors.
    """
    examples = add_link_features(edges, pairs).withColumns(
        {
            "label": F.col("linked").cast("double"),
            "baseline": F.col("common").cast("double"),
        }
    )
    return _train_and_score(examples, "pair_id", LINK_FEATURES, model_path)


def score_fake_vertices(
    edges: DataFrame, raw_labels: DataFrame, model_path: str
) -> DataFrame:
    """Train a classifier on labels ``(vertex_id, is_fake)`` and score every vertex.

    Returns ``(vertex, held_out, score)``. A vertex is fake if any of its labels is true. The
    baseline ranks vertices by lowest clustering coefficient.
    """
    labels = raw_labels.groupBy(F.col("vertex_id").alias("vertex")).agg(
        F.max("is_fake").cast("double").alias("label")
    )
    examples = compute_local_clustering(edges).join(labels, "vertex", "left")
    examples = examples.withColumn("baseline", 1 - F.col("clustering"))
    return _train_and_score(examples, "vertex", VERTEX_FEATURES, model_path)


def _train_and_score(
    examples: DataFrame, id_col: str, features: dict[str, str], model_path: str
) -> DataFrame:
    """Fit a logistic regression, save it, and score every row with the reloaded model.

    Also writes the ``evaluate_holdout`` metrics as a one-row ``quality`` table in ``model_path``.
    """
    examples = materialize(
        examples.select(
            id_col,
            (F.col(id_col) % HOLDOUT_MODULUS == 0).alias("held_out"),
            "label",
            "baseline",
            *(F.expr(formula).alias(name) for name, formula in features.items()),
        )
    )
    training_data = examples.filter("NOT held_out AND label IS NOT NULL").select(
        "label", *features
    )
    # One all-zero example per class keeps the fit defined if a class is missing or there is no data.
    pseudo_examples = examples.sparkSession.range(0, 2, 1, 1).select(
        F.col("id").cast("double"), *(F.lit(0.0) for _ in features)
    )
    stages = [
        VectorAssembler(inputCols=list(features), outputCol="features"),
        # With few features, Newton's method needs a fifth as many passes as a gradient-based solver.
        GeneralizedLinearRegression(
            family="binomial", regParam=1e-3, predictionCol="score"
        ),
    ]
    Pipeline(stages=stages).fit(training_data.union(pseudo_examples)).save(model_path)
    predictions = PipelineModel.load(model_path).transform(examples)
    metrics = evaluate_holdout(predictions)
    log.info("held-out quality of %s: %s", model_path, metrics)
    write_metrics(examples.sparkSession, metrics, f"{model_path}/quality")
    # Round the scores because the last digits of a fit depend on task completion order.
    return predictions.select(id_col, "held_out", F.round("score", 9).alias("score"))


def evaluate_holdout(predictions: DataFrame) -> dict[str, float]:
    """Evaluate ``score`` on the labeled holdout rows.

    Reports its ROC AUC alongside that of ``baseline``, and its mean squared error alongside that
    of always predicting the training set's positive rate.
    """
    stats = (
        predictions.filter("label IS NOT NULL")
        .selectExpr(
            "count_if(held_out) AS rows",
            "coalesce(avg(label) FILTER (WHERE NOT held_out), 0.5D) AS training_rate",
            "avg(label) FILTER (WHERE held_out) AS rate",
            "avg(pow(score - label, 2)) FILTER (WHERE held_out) AS error",
        )
        .first()
    )
    if not stats.rows:
        return {"rows": 0}
    holdout = predictions.filter("held_out AND label IS NOT NULL")
    auc, baseline_auc = (
        BinaryClassificationEvaluator(rawPredictionCol=column).evaluate(holdout)
        for column in ("score", "baseline")
    )
    base_rate = stats.training_rate
    return {
        "rows": stats.rows,
        "auc": auc,
        "baseline_auc": baseline_auc,
        "squared_error": stats.error,
        "baseline_squared_error": stats.rate * (1 - 2 * base_rate) + base_rate**2,
    }
