"""Candidate buckets for a MinHash similarity join, with skew handling for hot buckets."""

from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tritally.llm.batches import Batches, chunks
from tritally.llm.frames import salted_join_groups
from tritally.llm.minhash import Shingles
from tritally.operators.aggregation import union_by_name
from tritally.operators.components import label_connected_components
from tritally.operators.joins import SkewAwareLookup
from tritally.sources.scratch import materialize

BUCKET_KEY = ["band", "bucket"]

# Approximate limit on n-grams per tile, regardless of the number of texts.
NGRAMS_PER_TILE = 250_000

# Each text is shuffled once per tile of its bucket. Buckets with at least this many tiles are hot.
HOT_BUCKET_TILES = 4


class CandidateBuckets:
    """LSH buckets that contain more than one text, each split into ``tiles``.

    Hot buckets have two causes, and both are handled without losing any similar pair.

    * Dissimilar texts that share boilerplate. N-grams unique to a text lower the similarity of
      every pair it is in, so a text with too many is pruned from the bucket. A text that could not
      match another with as many unique n-grams is not ``core``, and is compared only to core texts.
    * A large group of near-duplicates that collides in almost every band. Overlapping hot buckets
      are merged into one ``crowd`` when that reduces comparisons. Merged buckets use band 0, so
      they take precedence over all real bands when a pair is assigned to a bucket.

    Attributes:
        small: ``(member, band, bucket, tiles)`` for single-tile buckets.
        tiled: the same for multi-tile buckets, plus ``core`` and the bucket's ``core_share``.
        crowds: ``(member, crowd)`` for band 0, where ``crowd`` is the id of one of its members.
    """

    def __init__(
        self,
        signatures: DataFrame,
        texts: DataFrame,
        gram_words: int,
        threshold: float,
        tile_texts: int,
    ):
        """Build from materialized ``(member, doc, grams, bands)`` and each ``doc``'s ``text``."""
        self._tile_texts = tile_texts
        bands = signatures.selectExpr(
            "member", "grams", "posexplode(bands) AS (band, bucket)"
        )
        entries = self._shared(
            bands.withColumns({"band": F.col("band") + 1, "core": F.lit(True)})
        )
        is_hot = F.col("tiles") >= HOT_BUCKET_TILES
        if not (hot_entries := entries.filter(is_hot)).isEmpty():
            members = signatures.join(hot_entries, "member", "left_semi").select(
                "doc", "member"
            )
            unique_counts = _count_unique_ngrams(
                SkewAwareLookup(materialize(members), "doc").join(texts), gram_words
            )
            candidates = self._shared(
                _prune_entries(hot_entries, unique_counts, threshold)
            )
            merged = self._shared(
                _merge_overlapping_buckets(candidates.filter("tiles > 1"))
            )
            entries = (
                entries.filter(~is_hot)
                .union(candidates.filter("tiles = 1"))
                .union(merged)
            )
        entries = entries.drop("grams")
        self.tiled = entries.filter("tiles > 1")
        self.crowds = entries.filter("band = 0").selectExpr("member", "bucket AS crowd")
        # Deduplicate small buckets with identical members, keeping the first.
        self.small = (
            entries.filter("tiles = 1")
            .groupBy(F.struct(*BUCKET_KEY, "tiles").alias("place"))
            .agg(F.sort_array(F.collect_list("member")).alias("members"))
            .groupBy("members")
            .agg(F.min("place").alias("place"))
            .select(F.explode("members").alias("member"), "place.*")
        )

    def _shared(self, entries: DataFrame) -> DataFrame:
        """Drop singleton buckets, add ``tiles`` and ``core_share``, and materialize the result."""
        entries = entries.select("member", "grams", "core", *BUCKET_KEY)
        num_tiles = F.ceil(
            F.greatest(
                F.col("size") / self._tile_texts, F.col("grams") / NGRAMS_PER_TILE
            )
        )
        bucket_stats = materialize(
            entries.groupBy(*BUCKET_KEY)
            .agg(
                *map(
                    F.expr,
                    ("count(*) size", "sum(grams) grams", "avg(int(core)) core_share"),
                )
            )
            .filter("size > 1")
            .select(
                *BUCKET_KEY,
                "size",
                "core_share",
                F.least(num_tiles, "size").alias("tiles"),
            )
        )
        return materialize(
            salted_join_groups(entries, bucket_stats, BUCKET_KEY, "size").drop("size")
        )


def assign_tiles(
    entries: DataFrame, is_primary: Column, primary_fraction: Column
) -> DataFrame:
    """Assign each ``member`` a ``tile`` of its bucket, to compare with the first ``tiles`` tiles.

    Primary members make up ``primary_fraction`` of the bucket and are compared with all members.
    The rest are compared only with primary members.
    """
    primary_tiles, secondary_tiles = (
        F.ceil(F.col("tiles") * fraction)
        for fraction in (primary_fraction, 1 - primary_fraction)
    )
    member_hash = F.xxhash64("member", "band")
    tile = F.when(is_primary, F.pmod(member_hash, primary_tiles)).otherwise(
        primary_tiles + F.pmod(member_hash, secondary_tiles)
    )
    num_tiles = F.when(is_primary, primary_tiles + secondary_tiles).otherwise(
        primary_tiles
    )
    return entries.select(
        "member", *BUCKET_KEY, tile.alias("tile"), num_tiles.alias("tiles")
    ).filter("tiles > 0")


def _count_unique_ngrams(texts: DataFrame, gram_words: int) -> DataFrame:
    """Count the n-grams unique to each of these texts as ``(member, own)``, omitting zeros."""
    return (
        texts.select("member", "text")
        .mapInArrow(
            partial(_find_unique_ngram_owners, gram_words=gram_words),
            "gram long, member long",
        )
        .groupBy("gram")
        .agg(F.min("member").alias("member"), F.max("member").alias("last"))
        .filter("member >= 0 AND member = last")
        .groupBy("member")
        .agg(F.count("*").alias("own"))
    )


def _find_unique_ngram_owners(batches: Batches, gram_words: int) -> Batches:
    for chunk in chunks(batches, "text"):
        ngrams, owner_rows = Shingles(chunk["text"], gram_words).sole_holders()
        members = chunk["member"].to_numpy()[owner_rows]
        members[owner_rows < 0] = -1
        yield pa.record_batch({"gram": ngrams, "member": members})


def _prune_entries(
    entries: DataFrame, unique_counts: DataFrame, threshold: float
) -> DataFrame:
    """Keep entries that could match the text with the fewest unique n-grams in their bucket.

    A pair's intersection is at most either text's non-unique n-grams, while its union includes the
    unique n-grams of both. In a similar pair, the text with fewer of them is therefore ``core``.
    """
    with_counts = materialize(
        entries.join(unique_counts, "member", "left").fillna({"own": 0})
    )
    bucket_stats = with_counts.groupBy(*BUCKET_KEY).agg(
        F.min("own").alias("fewest"), F.count("*").alias("size")
    )
    return (
        salted_join_groups(with_counts, materialize(bucket_stats), BUCKET_KEY, "size")
        .filter(F.expr("(grams - own) / (grams + fewest)") >= threshold)
        .withColumn("core", F.expr("(grams - own) / (grams + own)") >= threshold)
    )


def _merge_overlapping_buckets(entries: DataFrame) -> DataFrame:
    """Merge overlapping buckets into one band 0 bucket where that reduces comparisons."""
    size = F.count("*").alias("size")
    buckets = materialize(
        entries.groupBy(*BUCKET_KEY).agg(F.min("member").alias("dst"), size)
    )
    edges = salted_join_groups(entries, buckets, BUCKET_KEY, "size").selectExpr(
        "member AS src", "dst"
    )
    labels = label_connected_components(
        materialize(edges.filter("src != dst").distinct())
    )
    labeled_buckets = buckets.join(labels.toDF("dst", "crowd"), "dst")
    labels = labels.toDF("member", "crowd")
    components_to_merge = materialize(
        union_by_name(
            [labels, labeled_buckets.selectExpr("crowd", "pow(size, 2) AS pairs")]
        )
        .groupBy("crowd")
        .agg(F.count("member").alias("size"), F.sum("pairs").alias("pairs"))
        .filter("pow(size, 2) < pairs")
    )
    assignments = salted_join_groups(
        labels, components_to_merge, ["crowd"], "size"
    ).select("member", "crowd")
    new_key = {
        "band": F.expr("if(crowd IS NULL, band, 0)"),
        "bucket": F.coalesce("crowd", "bucket"),
    }
    reassigned = entries.join(assignments, "member", "left").withColumns(new_key)
    return materialize(
        reassigned.select("member", "grams", "core", *BUCKET_KEY).distinct()
    )
