"""Corpus self-join on the Jaccard similarity of word n-grams, using MinHash LSH banding."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tritally.functions.kernels import component_roots
from tritally.llm.batches import (
    Batches,
    chunks,
    iter_sorted_groups,
    limit_arrow_batch_size,
    to_lists,
    to_matrix,
)
from tritally.llm.buckets import BUCKET_KEY, CandidateBuckets, assign_tiles
from tritally.llm.frames import document_key, salted_join_groups, valid_utf8_or_empty
from tritally.llm.minhash import Banding, Shingles
from tritally.operators.components import label_connected_components
from tritally.operators.joins import SkewAwareLookup
from tritally.settings import require_positive, get_shuffle_partitions
from tritally.sources.scratch import materialize

# The unit of verification work: two tiles of a bucket, or one tile paired with itself.
TILE_PAIR_KEY = [*BUCKET_KEY, "low_tile", "high_tile"]

# Results from small tile pairs are coalesced into batches of about this many rows.
RESULT_BATCH_ROWS = 10_000


class JaccardJoin:
    """Find document pairs whose sets of ``gram_words``-grams meet a Jaccard ``threshold``.

    Documents with the same words are exact duplicates, and only one representative is compared.
    Bands and rows are chosen, within ``max_hashes``, so that a pair exactly at the threshold is
    found with probability ``recall``; recall is higher for more similar pairs. Every candidate is
    verified against the full n-gram sets, so there are no false positives.

    Only band hashes are shuffled to build the buckets, followed by only the texts that share a
    bucket. Buckets are never truncated: those larger than ``tile_texts`` are split into tiles, and
    each tile pair is verified separately. A document pair is assigned to the first band in which
    it collides, so it is counted once. See ``CandidateBuckets`` for how oversized buckets are first
    pruned and merged without losing pairs.

    Texts are lowercased, split on ASCII whitespace and never truncated. A text with too few words
    forms a single n-gram, so it only matches its exact duplicates. Null and empty texts are
    duplicates of each other. Rows with a null id are dropped, and a repeated row is a duplicate
    that is returned once per occurrence. Other columns are ignored, and empty input returns no
    rows.
    """

    def __init__(
        self,
        docs: DataFrame,
        threshold: float = 0.8,
        gram_words: int = 5,
        *,
        recall: float = 0.9999,
        max_hashes: int = 192,
        tile_texts: int = 256,
        seed: int = 0,
        id_column: str = "doc_id",
        text_column: str = "text",
    ):
        require_positive(gram_words=gram_words, tile_texts=tile_texts)
        limit_arrow_batch_size(docs.sparkSession)
        self.banding = banding = Banding.for_recall(threshold, recall, max_hashes)
        self._id_column = id_column
        self._verify = partial(
            _verify_candidate_pairs, gram_words=gram_words, threshold=threshold
        )
        self._texts = texts = docs.filter(F.col(id_column).isNotNull()).select(
            document_key(id_column, text_column).alias("doc"),
            valid_utf8_or_empty(text_column).alias("text"),
        )

        def compute_sketches(batches: Batches) -> Iterator[pa.RecordBatch]:
            for chunk in chunks(batches, "text"):
                shingles = Shingles(chunk["text"], gram_words)
                fingerprints, bands = shingles.sketch(banding, seed)
                yield pa.record_batch(
                    [
                        chunk["doc"],
                        fingerprints,
                        np.diff(shingles.bounds),
                        to_lists(bands),
                    ],
                    ["doc", "fingerprint", "grams", "bands"],
                )

        doc_ddl = texts.select("doc").schema.toDDL()
        self._sketches = materialize(
            texts.mapInArrow(
                compute_sketches,
                f"{doc_ddl}, fingerprint binary, grams long, bands array<long>",
            )
        )
        self._classes = materialize(
            self._sketches.groupBy("fingerprint")
            .agg(
                F.min("doc").alias("doc"),
                F.count("*").alias("copies"),
                *(F.first(name).alias(name) for name in ("grams", "bands")),
            )
            .withColumn("member", F.monotonically_increasing_id())
        )
        buckets = CandidateBuckets(
            self._classes, texts, gram_words, threshold, tile_texts
        )
        self._small = buckets.small
        self._tiled = buckets.tiled
        self._crowds = buckets.crowds

    def copies(self) -> DataFrame:
        """Return ``(id, representative)``, mapping each row to the smallest id with its words."""
        representatives = self._classes.withColumn("representative", F.col("doc.id"))
        return self._per_document(representatives, "representative")

    def pairs(self) -> DataFrame:
        """Return ``(left, right, jaccard)`` for similar representatives, with ``left < right``."""
        verify = self._verify

        def emit_pairs(batches: Batches) -> Iterator[pa.RecordBatch]:
            for tile_pair, left_idx, right_idx, jaccard in verify(batches):
                ids = [tile_pair["id"].take(left_idx), tile_pair["id"].take(right_idx)]
                yield pa.record_batch([*ids, jaccard], ["one", "other", "jaccard"])

        tile_pairs = self._units(self._every_seat())
        id_type = tile_pairs.schema["id"].dataType.simpleString()
        return tile_pairs.mapInArrow(
            lambda batches: _coalesce_result_batches(emit_pairs(batches)),
            f"one {id_type}, other {id_type}, jaccard double",
        ).selectExpr(
            "least(one, other) AS left", "greatest(one, other) AS right", "jaccard"
        )

    def classes_with_links(self) -> DataFrame:
        """Return the result of ``classes`` plus ``links``, the number of other similar documents.

        Exact duplicates count as links. Each task reduces its pairs to counts and a spanning
        forest, so pairs are never shuffled.
        """
        edges = self._linked(self._every_seat())
        link_counts = edges.groupBy("member").agg(F.sum("links").alias("links"))
        groups_with_links = self._classes.join(
            link_counts, "member", "left"
        ).withColumn("links", F.expr("coalesce(links, 0) + copies - 1"))
        return self._named(groups_with_links, _label_components(edges), "links")

    def classes(self) -> DataFrame:
        """Return the similarity graph's connected components as ``(id, class_id, class_size)``.

        ``class_id`` is the component's smallest document id. Pairs within a known component need
        no verification, so a large bucket is first compared with just one of its tiles. Only the
        members outside its largest component are then compared with the whole bucket. This keeps
        the work linear for very large groups of near-duplicates.
        """
        first_pass_tiles = F.expr("if(tile = 0, tiles, 1)")
        edges = self._linked(self._every_seat().withColumn("tiles", first_pass_tiles))
        labels = _label_components(edges)
        if not self._tiled.isEmpty():
            labels = _label_components(
                edges.union(self._linked(self._outsiders_first(labels)))
            )
        return self._named(self._classes, labels)

    def _every_seat(self) -> DataFrame:
        """Return tile assignments that cover every candidate pair."""
        tiled = assign_tiles(self._tiled, F.col("core"), F.col("core_share"))
        return self._small.withColumn("tile", F.lit(0)).unionByName(tiled)

    def _outsiders_first(self, labels: DataFrame) -> DataFrame:
        """Assign tiles to compare members outside a large bucket's largest component with all others.

        If the bucket has fewer core texts than such members, the core texts are used instead.
        """
        labeled = self._tiled.join(labels, "member", "left")
        labeled = materialize(
            labeled.withColumn("label", F.coalesce("label", "member"))
        )
        disconnected_buckets = materialize(
            labeled.groupBy(*BUCKET_KEY, "label")
            .count()
            .groupBy(*BUCKET_KEY)
            .agg(
                F.sum("count").alias("size"),
                F.max(F.struct("count", "label")).alias("largest"),
            )
            .filter("largest.count < size")
            .withColumn("outer_share", F.expr("(size - largest.count) / size"))
        )
        is_probe = F.expr("if(core_share < outer_share, core, label != largest.label)")
        probe_share = F.least("core_share", "outer_share")
        return assign_tiles(
            salted_join_groups(labeled, disconnected_buckets, BUCKET_KEY, "size"),
            is_probe,
            probe_share,
        )

    def _units(self, assignments: DataFrame) -> DataFrame:
        """Return the assigned members' texts, replicated per tile pair and sorted by tile pair."""
        assignment = F.struct(*BUCKET_KEY, "tile", "tiles")
        members = assignments.groupBy("member").agg(
            F.collect_list(assignment).alias("seats")
        )
        members = materialize(
            self._classes.drop("fingerprint")
            .join(members, "member")
            .join(self._crowds, "member", "left")
            .withColumn(
                "bands", F.array_prepend("bands", F.coalesce("crowd", "member"))
            )
        )
        doc_lookup = SkewAwareLookup(members.select("doc"), "doc")
        # A bucket's tile pairs are few and expensive, so distribute them round-robin.
        num_partitions = get_shuffle_partitions(assignments.sparkSession)
        partition_key = F.hash(*BUCKET_KEY) + F.expr(
            "high_tile * (high_tile + 1) DIV 2 + low_tile"
        )
        return (
            doc_lookup.join(self._texts, "left_semi")
            .join(members.hint("merge"), "doc")
            .dropDuplicates(["doc"])
            .select("member", "doc.id", "copies", "bands", "text", F.inline("seats"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
            .withColumn("low_tile", F.least("tile", "other"))
            .withColumn("high_tile", F.greatest("tile", "other"))
            .withColumn("is_high", F.col("tile") > F.col("other"))
            .drop("tile", "tiles", "other")
            .repartitionById(
                num_partitions, F.pmod(partition_key, num_partitions).cast("int")
            )
            .sortWithinPartitions(*TILE_PAIR_KEY, "is_high")
        )

    def _linked(self, assignments: DataFrame) -> DataFrame:
        """Verify the pairs covered by ``assignments`` and materialize ``(member, root, links)``."""
        verify = self._verify
        summaries = self._units(assignments).mapInArrow(
            lambda batches: _coalesce_result_batches(
                _summary(*matches[:3]) for matches in verify(batches)
            ),
            "member long, root long, links long",
        )
        return materialize(
            summaries.groupBy("member", "root").agg(F.sum("links").alias("links"))
        )

    def _named(
        self, groups: DataFrame, labels: DataFrame, *extra_columns: str
    ) -> DataFrame:
        labeled = materialize(
            groups.join(labels, "member", "left").selectExpr(
                "fingerprint",
                "doc.id",
                "copies",
                "coalesce(label, member) AS label",
                *extra_columns,
            )
        )
        aggregations = F.min("id").alias("class_id"), F.sum("copies").alias(
            "class_size"
        )
        components = materialize(labeled.groupBy("label").agg(*aggregations))
        joined = materialize(
            salted_join_groups(labeled, components, ["label"], "class_size")
        )
        return self._per_document(joined, "class_id", "class_size", *extra_columns)

    def _per_document(self, groups: DataFrame, *values: str) -> DataFrame:
        """Join the ``values`` columns of each exact-duplicate group back to its rows."""
        rows = self._sketches.select("doc.id", "fingerprint")
        groups = groups.select("fingerprint", "copies", *values)
        joined = salted_join_groups(rows, groups, ["fingerprint"], "copies")
        return joined.select(F.col("id").alias(self._id_column), *values)


def _label_components(edges: DataFrame) -> DataFrame:
    forest = edges.selectExpr("member AS src", "root AS dst").filter("src != dst")
    return label_connected_components(forest).toDF("member", "label")


def _verify_candidate_pairs(
    batches: Batches, gram_words: int, threshold: float
) -> Iterator[tuple]:
    """Yield each tile pair's rows, the left and right indices of its matches, and their similarity.

    Pairs that already collided in an earlier band are skipped.
    """
    for slices in iter_sorted_groups(batches, *TILE_PAIR_KEY):
        tile_pair = pa.concat_batches(list(slices))
        band, _, low_tile, high_tile = (
            tile_pair[name][0].as_py() for name in TILE_PAIR_KEY
        )
        low = slice(0, tile_pair["is_high"].false_count)
        high = low if low_tile == high_tile else slice(low.stop, len(tile_pair))
        row_idx = np.arange(len(tile_pair))
        candidate_mask = row_idx[low, None] < row_idx[high]
        for hashes in to_matrix(tile_pair["bands"], len(tile_pair["bands"][0])).T[
            :band
        ]:
            candidate_mask &= hashes[low, None] != hashes[high]
        if candidate_mask.any():
            jaccard = Shingles(tile_pair["text"], gram_words).similarities(low, high)
            left_idx, right_idx = np.nonzero(candidate_mask & (jaccard >= threshold))
            yield tile_pair, left_idx, right_idx + high.start, jaccard[
                left_idx, right_idx
            ]


def _summary(
    tile_pair: pa.RecordBatch, left_idx: np.ndarray, right_idx: np.ndarray
) -> pa.RecordBatch:
    """Return each matched member with its component root and its number of similar documents."""
    member = tile_pair["member"].to_numpy()
    copies = tile_pair["copies"].to_numpy()
    edges = np.array([left_idx, right_idx])
    links = np.zeros(len(tile_pair), np.int64)
    np.add.at(links, edges.ravel(), copies[edges[::-1].ravel()])
    root = member[component_roots(edges, len(tile_pair))]
    return pa.record_batch({"member": member, "root": root, "links": links}).filter(
        links > 0
    )


def _coalesce_result_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
    buffer, buffer_size = [], 0
    for batch in batches:
        buffer.append(batch)
        if (buffer_size := buffer_size + len(batch) + 1) >= RESULT_BATCH_ROWS:
            yield pa.concat_batches(buffer)
            buffer, buffer_size = [], 0
    if buffer:
        yield pa.concat_batches(buffer)
