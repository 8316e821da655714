"""Approximate triangle counting by hash-partitioning edges into buckets.

All edges of a triangle share one of ``C`` buckets with probability ``1 / C^2``. The bucket is a
hash of the seed and the edge, so it is independent of row order, duplicates and file layout.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tritally.functions.hashing import DEFAULT_SEED, seeded_hash
from tritally.functions.numeric import total
from tritally.operators.aggregation import (
    get_distinct_groups,
    join_summaries,
    union_by_name,
)
from tritally.operators.graph import canonical_edges, canonicalize_edges
from tritally.operators.subgraphs import count_subgraph_triangles
from tritally.operators.triangles import TRIANGLE_EDGE_COLUMNS
from tritally.settings import require_positive


def _edge_bucket_column(buckets: int, seed: int) -> Column:
    require_positive(buckets=buckets)
    return F.pmod(seeded_hash(seed, "src", "dst"), buckets).cast("int").alias("bucket")


def _count_bucket_triangles(
    edges: DataFrame, buckets: int, seed: int, by: Sequence[str]
) -> DataFrame:
    pairs = canonicalize_edges(edges, by)
    bucket = _edge_bucket_column(buckets, seed)
    keys = [*by, "bucket"]
    subgraph_id = F.col("bucket").cast("long") + F.hash(F.lit(0), *by)
    counts = count_subgraph_triangles(
        pairs, keys, lambda df: df.select("*", bucket), subgraph_id
    )
    return counts.groupBy(*keys).agg(F.sum("triangles").alias("triangles"))


def bucket_edges(edges: DataFrame, buckets: int, seed: int = DEFAULT_SEED) -> DataFrame:
    """Assign each distinct edge to a bucket, returning ``(bucket, src, dst)``."""
    return canonical_edges(edges).select(
        _edge_bucket_column(buckets, seed), "src", "dst"
    )


def count_triangles_per_bucket(
    edges: DataFrame, buckets: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Count the triangles fully contained in each bucket, 0 if none: ``(bucket, triangles)``."""
    counts = _count_bucket_triangles(edges, buckets, seed, ())
    all_buckets = edges.sparkSession.range(buckets).selectExpr("int(id) AS bucket")
    return join_summaries([all_buckets, counts], ["bucket"]).fillna({"triangles": 0})


def approx_triangles_by_bucket(
    edges: DataFrame, buckets: int, seed: int = DEFAULT_SEED, by: Sequence[str] = ()
) -> DataFrame:
    """Return ``(by..., estimate)``: the same-bucket triangle count scaled by ``buckets^2``."""
    counts = _count_bucket_triangles(edges, buckets, seed, by)
    estimate = (total("triangles") * buckets**2).alias("estimate")
    return (
        union_by_name([get_distinct_groups(edges, by), counts])
        .groupBy(*by)
        .agg(estimate)
    )


def count_same_bucket_triangles(
    triangles: DataFrame, bucket_counts: Sequence[int], seed: int
) -> DataFrame:
    """Count same-bucket triangles for each bucket count in one pass: ``(buckets, triangles)``."""
    return (
        triangles.select(
            *(
                seeded_hash(seed, *cols).alias(name)
                for name, cols in TRIANGLE_EDGE_COLUMNS.items()
            )
        )
        .selectExpr(
            "*", f"explode(array({', '.join(map(str, bucket_counts))})) AS buckets"
        )
        .filter("pmod(side1, buckets) = pmod(side2, buckets)")
        .filter("pmod(side1, buckets) = pmod(side3, buckets)")
        .groupBy("buckets")
        .agg(F.count("*").alias("triangles"))
    )
