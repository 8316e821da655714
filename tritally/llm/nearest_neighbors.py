"""Approximate nearest neighbor search by cosine similarity, using a hierarchical k-means tree."""

import math
from collections.abc import Callable, Iterator
from functools import partial
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tritally.functions.arrays import sizes_to_offsets, run_offsets
from tritally.llm.batches import Batches, iter_sorted_groups, to_matrix
from tritally.llm.frames import bounded_sample
from tritally.llm.kmeans_tree import KMeansTree
from tritally.operators.aggregation import union_by_name, get_top_n_per_group
from tritally.settings import BROADCAST_BYTES, require_positive, get_shuffle_partitions
from tritally.sources.scratch import materialize

# Number of queries scored against a shard at a time.
QUERY_BLOCK_SIZE = 512

# A leaf is refitted when it exceeds its target size by this factor.
LEAF_OVERFLOW_FACTOR = 2

# One refit can multiply the leaf count by hundreds. More rounds would only split near-duplicates.
MAX_REFITS = 4

# Loose upper bound on the position-dependent rounding error of a cosine from a matrix product.
ROUNDING_TOLERANCE = 1e-12


class Calibration(NamedTuple):
    """The number of leaves to probe per query, and the recall measured against brute force."""

    leaf_visits: int
    recall: float


class VectorIndex:
    """An index that assigns each vector of a table to a leaf of a k-means tree.

    The top of the tree is fitted on a hash-based sample of at most ``sample_rows`` vectors. Leaves
    far larger than ``leaf_rows`` are recursively refitted into subtrees on the executors, each on
    its own sample. The tree therefore grows with the table while leaf size stays stable, until the
    centroids take about ``BROADCAST_BYTES``; beyond that, leaves get larger.

    For search, leaves are assigned to shards (the ``shelf`` column) of about ``shelf_rows``
    vectors. Small leaves share a shard and large ones span several, which keeps task memory low
    under skew, even if a third of the vectors are identical.

    An index covers one ``dimension``, by default the most common. Vectors that are null or zero,
    contain a null or non-finite component, or have a null id are excluded as both queries and
    candidates. Rows are deduplicated, and other columns are ignored.
    """

    def __init__(
        self,
        vectors: DataFrame,
        *,
        dimension: int | None = None,
        branching: int = 16,
        leaf_rows: int = 48,
        sample_rows: int = 32_768,
        shelf_rows: int = 2048,
        seed: int = 0,
        id_column: str = "vec_id",
        vector_column: str = "embedding",
    ):
        require_positive(
            branching=branching,
            leaf_rows=leaf_rows,
            sample_rows=sample_rows,
            shelf_rows=shelf_rows,
        )
        spark = vectors.sparkSession
        self._id_column = id_column
        self._vector_column = vector_column
        self._seed = seed
        if dimension is None:
            dimension = next(
                iter(_get_vector_dimensions(vectors, id_column, vector_column)), 1
            )
        self.dimension = dimension
        valid_df = self._conforming(vectors)
        # Leaves end up about half full, and internal nodes add a few more centroids.
        max_leaves = max(BROADCAST_BYTES.of(spark) // (8 * dimension) // 3, 1)
        leaf_rows = max(leaf_rows, math.ceil((total := valid_df.count()) / max_leaves))
        fit = partial(
            KMeansTree.fit, branching=branching, leaf_rows=leaf_rows, seed=seed
        )

        sample = bounded_sample(valid_df, "id", sample_rows, seed).toArrow()["vector"]
        assigned_df = self._file_under(
            fit(_units(sample, dimension), total=total), valid_df.distinct()
        )
        for _ in range(MAX_REFITS):
            if not (
                subtrees := self._refitted(
                    assigned_df, fit, LEAF_OVERFLOW_FACTOR * leaf_rows, sample_rows
                )
            ):
                break
            assigned_df = self._file_under(
                self.tree.grafted(subtrees), assigned_df.drop("leaf")
            )
        self._first_shelf, self._shelf_count = _assign_leaf_shards(
            self.leaf_sizes, shelf_rows
        )
        shard_columns = {"first_shelf": self._first_shelf, "shelves": self._shelf_count}
        layout_df = _build_leaf_lookup(
            spark, leaf=np.arange(len(self.leaf_sizes)), **shard_columns
        )
        shard = (F.col("first_shelf") + F.pmod(F.xxhash64("id"), "shelves")).alias(
            "shelf"
        )
        self._shelved = assigned_df.join(layout_df, "leaf").select(
            shard, "id", "vector", "leaf"
        )

    def calibrate(
        self, queries: DataFrame, k: int, recall: float, sample_queries: int = 256
    ) -> Calibration:
        """Find the fewest leaves to probe for a sample of the queries to reach the target recall.

        Ground truth comes from a brute-force search. The sample's recall must exceed ``recall`` by
        two standard errors, so that the remaining queries also meet the target.
        """
        if not 0 < recall <= 1:
            raise ValueError(f"recall must lie in (0, 1], got {recall!r}")
        sample_df = bounded_sample(
            self._conforming(queries), "id", sample_queries, self._seed + 1
        )
        sample_df = materialize(sample_df)
        sample = sample_df.toArrow()
        ground_truth_df = self._nearest(sample_df, k, self.tree.leaf_count())
        leaves_by_query = dict(
            ground_truth_df.groupBy("query_id").agg(F.collect_list("leaf")).collect()
        )
        probe_ranks = []
        for query_id, query_vector in zip(
            sample["id"].to_pylist(), _units(sample["vector"], self.dimension)
        ):
            remaining = leaves_by_query.pop(query_id, [])
            for rank, leaf in enumerate(self.tree.best_bins(query_vector), start=1):
                probe_ranks += [rank] * remaining.count(leaf)
                if not (remaining := [other for other in remaining if other != leaf]):
                    break
        if not probe_ranks:
            return Calibration(1, 1.0)
        required_recall = min(
            1.0, recall + 2 * math.sqrt(recall * (1 - recall) / len(probe_ranks))
        )
        recall_by_visits = np.cumsum(np.bincount(probe_ranks)) / len(probe_ranks)
        leaf_visits = int(np.argmax(recall_by_visits >= required_recall))
        return Calibration(leaf_visits, float(recall_by_visits[leaf_visits]))

    def search(self, queries: DataFrame, k: int, leaf_visits: int) -> DataFrame:
        """Return ``(query_id, rank, id, score)`` for the top ``k`` in each query's probed leaves.

        A query never matches its own id, and probes extra leaves until it has ``k`` other
        candidates. The score is the double-precision cosine similarity, with ties broken by
        ascending id. The result is empty if there are no queries or no candidates.
        """
        return self._nearest(self._conforming(queries), k, leaf_visits).select(
            "query_id",
            F.col("place").alias("rank"),
            F.col("id").alias(self._id_column),
            "score",
        )

    def _file_under(self, tree: KMeansTree, df: DataFrame) -> DataFrame:
        """Set and broadcast the index's tree, and materialize the rows with their ``leaf``."""
        self.tree, dimension = tree, self.dimension
        self._shared_tree = broadcast_tree = df.sparkSession.sparkContext.broadcast(
            tuple(tree)
        )

        def assign_leaves(batches: Batches) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                leaves = KMeansTree(*broadcast_tree.value).leaves_of(
                    _units(batch["vector"], dimension)
                )
                yield batch.append_column("leaf", pa.array(leaves))

        assigned_df = materialize(
            df.mapInArrow(assign_leaves, f"{df.schema.toDDL()}, leaf int")
        )
        sizes = assigned_df.groupBy("leaf").count().toArrow()
        self.leaf_sizes = np.zeros(tree.leaf_count(), np.int64)
        self.leaf_sizes[sizes["leaf"].to_numpy()] = sizes["count"].to_numpy()
        return assigned_df

    def _refitted(
        self,
        assigned_df: DataFrame,
        fit: Callable[..., KMeansTree],
        max_leaf_rows: int,
        sample_rows: int,
    ) -> dict[int, KMeansTree]:
        """Fit a subtree for each leaf over ``max_leaf_rows``, unless its sample cannot be split."""
        dimension = self.dimension
        leaves = np.flatnonzero(self.leaf_sizes > max_leaf_rows)
        if not leaves.size:
            return {}

        def fit_subtree(sample: pa.Table) -> pa.Table:
            unit_vectors = _units(sample.sort_by("id")["vector"], dimension)
            tree = fit(unit_vectors, total=sample["size"][0].as_py())
            nodes = {
                "centers": [tree.centers.ravel()],
                "children": [tree.children.ravel()],
            }
            return pa.table({"leaf": sample["leaf"][:1], **nodes})

        sizes_df = _build_leaf_lookup(
            assigned_df.sparkSession, leaf=leaves, size=self.leaf_sizes[leaves]
        )
        bucket = F.pmod(F.xxhash64(F.lit(self._seed), "leaf", "id"), "size")
        samples = (
            assigned_df.join(sizes_df, "leaf")
            .filter(bucket < sample_rows)
            .groupBy("leaf")
        )
        trees_df = samples.applyInArrow(
            fit_subtree, "leaf int, centers array<double>, children array<long>"
        )
        return {
            leaf.as_py(): KMeansTree.numbered(
                centers.values.to_numpy().reshape(-1, dimension),
                children.values.to_numpy().reshape(-1, 2),
            )
            for leaf, centers, children in zip(
                *trees_df.filter("size(children) > 2").toArrow()
            )
        }

    def _conforming(self, df: DataFrame) -> DataFrame:
        valid_df = _select_valid_vectors(df, self._id_column, self._vector_column)
        return valid_df.filter(F.size("vector") == self.dimension)

    def _nearest(self, queries: DataFrame, k: int, leaf_visits: int) -> DataFrame:
        require_positive(k=k, leaf_visits=leaf_visits)
        broadcast_tree = self._shared_tree
        dimension = self.dimension
        leaf_sizes = self.leaf_sizes
        first_shard = self._first_shelf
        shard_counts = self._shelf_count

        def route_queries(batches: Batches) -> Iterator[pa.RecordBatch]:
            """Emit one row per query and shard range, listing the leaves to probe in that range."""
            tree = KMeansTree(*broadcast_tree.value)
            for batch in batches:
                for row_index, query_vector in enumerate(
                    _units(batch["vector"], dimension)
                ):
                    leaves = _select_probe_leaves(
                        tree.best_bins(query_vector), leaf_sizes, leaf_visits, k + 1
                    )
                    offsets = run_offsets(first_shard[leaves])
                    first_leaves = leaves[offsets[:-1]]
                    yield pa.record_batch(
                        batch.take(np.full(len(first_leaves), row_index)).columns
                        + [first_shard[first_leaves], shard_counts[first_leaves]]
                        + [pa.ListArray.from_arrays(offsets, leaves)],
                        ["id", "vector", "first_shelf", "shelves", "leaves"],
                    )

        route_schema = f"{queries.schema.toDDL()}, first_shelf long, shelves long, leaves array<int>"
        shards = F.expr(
            "explode(sequence(first_shelf, first_shelf + shelves - 1)) AS shelf"
        )
        # Queries are small but compute-heavy, so AQE must not coalesce these partitions.
        num_partitions = get_shuffle_partitions(queries.sparkSession)
        routed_df = (
            queries.repartition(num_partitions, "id")
            .distinct()
            .mapInArrow(route_queries, route_schema)
        )
        probes_df = routed_df.select(shards, "id", "vector", "leaves")
        id_type = queries.schema["id"].dataType.simpleString()
        neighbors_df = (
            self._shelved.unionByName(probes_df, allowMissingColumns=True)
            .withColumn("is_query", F.col("leaf").isNull().cast("int"))
            .repartition(num_partitions, "shelf")
            .sortWithinPartitions("shelf", "is_query", "id")
            .mapInArrow(
                partial(_search_shards, k=k, dimension=dimension),
                f"query_id {id_type}, id {id_type}, leaf int, score double",
            )
        )
        return get_top_n_per_group(
            neighbors_df, ["query_id"], [F.desc("score"), F.col("id")], k
        )


def calibrated_search(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    recall: float = 0.95,
    *,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    **index_options,
) -> DataFrame:
    """Index ``vectors``, calibrate for ``recall`` and search. See ``VectorIndex`` for details.

    Builds one index per query dimension, since cosine similarity requires equal dimensions.
    Returns the columns of ``search``, followed by ``leaf_visits`` and ``calibrated_recall``.
    """
    results = []
    columns = {"id_column": id_column, "vector_column": vector_column}
    for dimension in _get_vector_dimensions(queries, **columns) or [1]:
        index = VectorIndex(vectors, dimension=dimension, **columns, **index_options)
        leaf_visits, measured_recall = index.calibrate(queries, k, recall)
        metrics = {
            "leaf_visits": F.lit(leaf_visits),
            "calibrated_recall": F.lit(measured_recall),
        }
        results.append(index.search(queries, k, leaf_visits).withColumns(metrics))
    return union_by_name(results)


def _select_valid_vectors(
    df: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    return df.select(
        F.col(id_column).alias("id"),
        F.col(vector_column).cast("array<double>").alias("vector"),
    ).filter(
        F.col("id").isNotNull()
        & F.forall("vector", lambda x: F.abs(x) < math.inf)
        & F.exists("vector", lambda x: x != 0)
    )


def _get_vector_dimensions(
    df: DataFrame, id_column: str, vector_column: str
) -> list[int]:
    """Return the distinct dimensions of the valid vectors, most common first."""
    by_length = _select_valid_vectors(df, id_column, vector_column).groupBy(
        F.size("vector").alias("length")
    )
    return [
        row.length
        for row in by_length.count().orderBy(F.desc("count"), "length").collect()
    ]


def _build_leaf_lookup(spark: SparkSession, **columns: np.ndarray) -> DataFrame:
    """Build a per-leaf lookup table, safe to broadcast because it is smaller than the tree."""
    return F.broadcast(spark.createDataFrame(pa.table(columns)))


def _units(vectors: pa.Array | pa.ChunkedArray, dimension: int) -> np.ndarray:
    matrix = to_matrix(vectors, dimension)
    # Scaling by a power of two is exact, and prevents overflow and underflow in the L2 norm.
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _assign_leaf_shards(
    leaf_sizes: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each leaf's first shard and the number of shards it spans."""
    shard_counts = np.maximum(-(-leaf_sizes // capacity), 1)
    new_shards = np.zeros_like(shard_counts)
    remaining_capacity = -1
    for leaf, size in enumerate(leaf_sizes):
        if size > remaining_capacity:
            new_shards[leaf], remaining_capacity = shard_counts[leaf], capacity
        remaining_capacity -= size
    return sizes_to_offsets(new_shards)[1:] - shard_counts, shard_counts


def _select_probe_leaves(
    ranked_leaves: Iterator[int],
    leaf_sizes: np.ndarray,
    leaf_visits: int,
    rows_needed: int,
) -> np.ndarray:
    """Return the top ``leaf_visits`` leaves, or enough to cover ``rows_needed``, sorted by id."""
    if leaf_visits >= len(leaf_sizes):
        return np.arange(len(leaf_sizes), dtype=np.int32)
    leaves = []
    for leaf in ranked_leaves:
        leaves.append(leaf)
        rows_needed -= leaf_sizes[leaf]
        if len(leaves) >= leaf_visits and rows_needed <= 0:
            break
    return np.array(sorted(leaves), np.int32)


def _search_shards(
    batches: Batches, k: int, dimension: int
) -> Iterator[pa.RecordBatch]:
    """Load each shard's candidate vectors, then stream and score its queries in blocks."""
    for shard_batches in iter_sorted_groups(batches, "shelf"):
        candidates = None
        for group in iter_sorted_groups(shard_batches, "is_query"):
            first_batch = next(group)
            if not first_batch["is_query"][0].as_py():
                candidates = pa.concat_batches([first_batch, *group])
            elif candidates is not None:
                candidate_vectors = _units(candidates["vector"], dimension)
                for queries in chain([first_batch], group):
                    for start in range(0, len(queries), QUERY_BLOCK_SIZE):
                        yield _search_shard_top_k(
                            candidates,
                            candidate_vectors,
                            queries.slice(start, QUERY_BLOCK_SIZE),
                            k,
                        )


def _search_shard_top_k(
    candidates: pa.RecordBatch,
    candidate_vectors: np.ndarray,
    queries: pa.RecordBatch,
    k: int,
) -> pa.RecordBatch:
    """Return each query's top ``k`` in its probed leaves. ``candidates`` must be sorted by id."""
    query_vectors = _units(queries["vector"], candidate_vectors.shape[1])
    candidate_leaves = candidates["leaf"].to_numpy()
    probe_queries = queries["leaves"].value_parent_indices().to_numpy()
    probe_leaves = queries["leaves"].flatten().to_numpy()
    similarities = np.full((len(query_vectors), len(candidate_vectors)), -np.inf)
    for leaf in np.unique(probe_leaves):
        leaf_queries = probe_queries[probe_leaves == leaf]
        candidate_indices = np.flatnonzero(candidate_leaves == leaf)
        similarities[np.ix_(leaf_queries, candidate_indices)] = (
            query_vectors[leaf_queries] @ candidate_vectors[candidate_indices].T
        )
    similarities[
        queries["id"].to_numpy(False)[:, None] == candidates["id"].to_numpy(False)
    ] = -np.inf

    effective_k = min(k, len(candidate_vectors))
    thresholds = (
        np.maximum(
            np.partition(similarities, -effective_k, axis=1)[:, -effective_k], -1
        )
        - ROUNDING_TOLERANCE
    )
    top_indices, scores = [], []
    for query_vector, query_similarities, threshold in zip(
        query_vectors, similarities, thresholds
    ):
        # Rescore row by row so identical vectors get identical scores regardless of position.
        shortlist = np.flatnonzero(query_similarities >= threshold)
        exact_scores = (candidate_vectors[shortlist] * query_vector).sum(axis=1)
        order = np.argsort(-exact_scores, kind="stable")[:k]
        top_indices.append(shortlist[order])
        scores.append(exact_scores[order])
    query_indices = np.repeat(np.arange(len(top_indices)), list(map(len, top_indices)))
    candidate_indices = np.concatenate(top_indices)
    return pa.record_batch(
        {
            "query_id": queries["id"].take(query_indices),
            "id": candidates["id"].take(candidate_indices),
            "leaf": candidate_leaves[candidate_indices],
            "score": np.concatenate(scores),
        }
    )
