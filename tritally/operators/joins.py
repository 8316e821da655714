"""Skew-aware joins that stay balanced when a single key holds a large share of the rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from tritally.settings import (
    BROADCAST_BYTES,
    BROADCAST_ROWS,
    HOT_KEY_ROWS,
    TILE_ROWS,
    get_shuffle_partitions,
)
from tritally.sources.scratch import checkpoint, materialize

# Salt only this many of the most frequent keys to bound the size of their broadcast table. Any
# other key accounts for less than 1 / MAX_HOT_KEYS of the rows.
MAX_HOT_KEYS = 100_000
MAX_SALT_BUCKETS = 65_536

# Expected number of sampled rows for a key at the hot-key threshold.
SAMPLES_PER_HOT_KEY = 50


class HotKeys:
    """Tracks keys with too many rows for one task and spreads them out with a salted join."""

    def __init__(self, weights: DataFrame, key_hash: Column, rows: Column):
        """Build from one row per key; ``key_hash`` is its ``xxhash64`` and ``rows`` its weight."""
        num_buckets = F.least(
            F.ceil(rows / HOT_KEY_ROWS.of(weights.sparkSession)),
            F.lit(MAX_SALT_BUCKETS),
        )
        self._pieces = checkpoint(
            weights.select(
                key_hash.alias("_token"), num_buckets.cast("int").alias("_pieces")
            )
            .filter("_pieces > 1")
            .orderBy(F.desc("_pieces"))
            .limit(MAX_HOT_KEYS)
            .dropDuplicates(["_token"])
        )

    @classmethod
    def among(cls, rows: DataFrame, *key_sets: Sequence[str]) -> "HotKeys":
        """Detect hot keys by sampling ``rows``. A missed key affects balance, not correctness."""
        fraction = min(1.0, SAMPLES_PER_HOT_KEY / HOT_KEY_ROWS.of(rows.sparkSession))
        key_hashes = F.explode(
            F.array(*(F.xxhash64(*keys) for keys in key_sets))
        ).alias("token")
        sample_counts = (
            rows.sample(fraction, seed=0).select(key_hashes).groupBy("token").count()
        )
        return cls(sample_counts, F.col("token"), F.col("count") / fraction)

    def separate(self, rows: DataFrame, *columns: str) -> tuple[DataFrame, DataFrame]:
        """Split ``rows`` into those with a hot key in every given column and the rest."""
        flagged = rows.withColumn("_all_hot", F.lit(True))
        for column in columns:
            flagged = (
                flagged.withColumn("_token", F.xxhash64(column))
                .join(F.broadcast(self._pieces), "_token", "left")
                .select(
                    *rows.columns,
                    F.expr("_all_hot AND _pieces IS NOT NULL AS _all_hot"),
                )
            )
        hot_rows = flagged.filter("_all_hot")
        other_rows = flagged.filter("NOT _all_hot")
        return hot_rows.drop("_all_hot"), other_rows.drop("_all_hot")

    def join(
        self,
        rows: DataFrame,
        table: DataFrame,
        keys: Sequence[str],
        how: str = "inner",
        hot_on: Sequence[str] | None = None,
    ) -> DataFrame:
        """Join by salting the hot keys in ``rows`` and replicating their ``table`` rows per salt.

        ``hot_on`` names the columns used to detect the hot keys, and defaults to ``keys``.
        """
        # Hashing the partition id spreads even identical rows. Unlike a random number, it gives a
        # row the same salt when a task is retried.
        bucket = F.pmod(
            F.xxhash64(F.spark_partition_id(), *rows.columns), F.col("_pieces")
        )
        salt = F.when(F.col("_pieces") > 1, bucket.cast("int")).otherwise(0)
        all_salts = F.explode(
            F.sequence(F.lit(0), F.coalesce(F.col("_pieces") - 1, F.lit(0)))
        )
        # Cast the keys, since equal numbers have equal hashes only if their types match.
        schema = rows.schema.toNullable()
        key_hash = F.xxhash64(
            *(F.col(c).try_cast(schema[c].dataType) for c in hot_on or keys)
        )

        def add_salt(df: DataFrame, salt_expr: Column) -> DataFrame:
            return (
                df.withColumn("_token", key_hash)
                .join(F.broadcast(self._pieces), "_token", "left")
                .select(*df.columns, salt_expr.alias("_salt"))
            )

        replicated = add_salt(table, all_salts).hint("merge")
        return (
            add_salt(rows, salt).join(replicated, [*keys, "_salt"], how).drop("_salt")
        )


def _variable_size_terms(value: Column, data_type: DataType) -> list[Column]:
    """Return expressions that sum to the byte size of a value's strings and collections."""
    match data_type:
        case StringType() | BinaryType():
            return [F.zeroifnull(F.octet_length(value)).cast("long")]
        case StructType():
            return [
                term
                for f in data_type
                for term in _variable_size_terms(value[f.name], f.dataType)
            ]
        case MapType():
            entry_type = (
                StructType()
                .add("key", data_type.keyType)
                .add("value", data_type.valueType)
            )
            return _variable_size_terms(F.map_entries(value), ArrayType(entry_type))
        case ArrayType():

            def add_element_size(acc: Column, element: Column) -> Column:
                return sum(
                    _variable_size_terms(element, data_type.elementType), acc + 8
                )

            return [
                F.zeroifnull(
                    F.aggregate(value, F.lit(0).cast("long"), add_element_size)
                )
            ]
    return []


class SkewAwareLookup:
    """A narrow lookup table for joining onto rows whose keys may be skewed.

    The table's size is measured first, so it should be materialized or cheap to compute. Within
    ``BROADCAST_ROWS`` and ``BROADCAST_BYTES`` it is broadcast, which avoids shuffling the rows.
    Above either threshold, both sides are shuffled and the hot keys are salted.
    """

    def __init__(self, table: DataFrame, *keys: str, size: int | None = None):
        """Choose the join strategy. A row count or upper bound in ``size`` can save a count."""
        self.table = table
        self.keys = list(keys)
        spark, estimated_bytes = table.sparkSession, 0
        size_terms = _variable_size_terms(F.col("row"), table.schema)
        if size_terms and (size or 0) <= BROADCAST_ROWS.of(spark):
            rows = table.select(F.struct("*").alias("row"))
            size, estimated_bytes = rows.agg(
                F.count("*"), F.zeroifnull(F.sum(sum(size_terms)))
            ).first()
        self.size = table.count() if size is None else size
        estimated_bytes += 8 * len(table.columns) * self.size
        self.is_broadcast = self.size <= BROADCAST_ROWS.of(
            spark
        ) and estimated_bytes <= BROADCAST_BYTES.of(spark)

    def join(self, rows: DataFrame, how: str = "inner") -> DataFrame:
        """Join ``rows`` (the left side) with the lookup table on its key columns."""
        return self._join(rows, [(self.table, self.keys)], how)

    def attach(
        self, rows: DataFrame, **keys_by_prefix: str | Sequence[str]
    ) -> DataFrame:
        """Left join once per ``prefix=columns``, adding value columns as ``<prefix>_<name>``."""
        value_cols = [name for name in self.table.columns if name not in self.keys]
        reordered = self.table.select(*self.keys, *value_cols)
        join_specs = []
        for prefix, columns in keys_by_prefix.items():
            keys = [columns] if isinstance(columns, str) else list(columns)
            join_specs.append(
                (
                    reordered.toDF(*keys, *(f"{prefix}_{name}" for name in value_cols)),
                    keys,
                )
            )
        return self._join(rows, join_specs, "left")

    def absent_from(self, existing: DataFrame) -> DataFrame:
        """Anti join the table against ``existing``, whose keys must be unique.

        A small table is broadcast to filter ``existing`` during its scan, so a large history is
        never shuffled.
        """
        existing = existing.select(*self.keys)
        if self.is_broadcast:
            lookup_keys = F.broadcast(self.table.select(*self.keys))
            existing = F.broadcast(existing.join(lookup_keys, self.keys, "left_semi"))
        return self.table.join(existing, self.keys, "left_anti")

    def _join(
        self, rows: DataFrame, join_specs: list[tuple[DataFrame, list[str]]], how: str
    ) -> DataFrame:
        hot_keys = (
            None
            if self.is_broadcast
            else HotKeys.among(rows, *(keys for _, keys in join_specs))
        )
        for table, keys in join_specs:
            if hot_keys is None:
                rows = rows.join(F.broadcast(table), keys, how)
            else:
                rows = hot_keys.join(rows, table, keys, how)
        return rows


def explode_with_tails(
    df: DataFrame, members: str, head_col: str, tail_col: str, *keep_cols: str
) -> DataFrame:
    """Explode all but the last array element into ``head_col``, with later ones in ``tail_col``."""
    explode_expr = f"posexplode(slice({members}, 1, greatest(size({members}) - 1, 0))) AS (_index, _head)"
    return df.selectExpr("*", explode_expr).select(
        *keep_cols,
        F.col("_head").alias(head_col),
        F.expr(f"slice({members}, _index + 2, size({members}))").alias(tail_col),
    )


def _count_tiles(rows: DataFrame, group_col: str) -> DataFrame:
    num_tiles = F.ceil(F.count("*") / TILE_ROWS.of(rows.sparkSession))
    return rows.groupBy(group_col).agg(num_tiles.alias("tiles"))


def find_large_groups(rows: DataFrame, group_col: str) -> SkewAwareLookup:
    """Return a lookup of the groups with more than ``TILE_ROWS`` rows."""
    return SkewAwareLookup(
        checkpoint(_count_tiles(rows, group_col).filter("tiles > 1").select(group_col)),
        group_col,
    )


def generate_member_pairs(
    rows: DataFrame, member_col: str, large_groups: SkewAwareLookup
) -> DataFrame:
    """Generate one row ``(src, dst)``, with ``src < dst``, per pair of members in each group.

    ``rows`` holds a group key and a non-null member, and ``large_groups`` is the result of
    ``find_large_groups`` on it. Large groups are split into tiles of about ``TILE_ROWS`` members
    and each pair of tiles is processed separately, so no row holds an entire large group and no
    single task expands one.
    """
    (group_col,) = large_groups.keys
    members = F.sort_array(F.collect_set(member_col)).alias("members")

    def explode_pairs(member_lists: DataFrame) -> DataFrame:
        return explode_with_tails(member_lists, "members", "src", "later").selectExpr(
            "src", "explode(later) AS dst"
        )

    if not large_groups.size:
        return explode_pairs(
            rows.repartition(group_col).groupBy(group_col).agg(members)
        )

    small_groups = (
        large_groups.join(rows, "left_anti")
        .repartition(group_col)
        .groupBy(group_col)
        .agg(members)
    )
    large_group_rows = materialize(large_groups.join(rows, "left_semi").distinct())
    tiles = materialize(
        SkewAwareLookup(
            _count_tiles(large_group_rows, group_col), group_col, size=large_groups.size
        )
        .join(large_group_rows)
        .groupBy(
            group_col, "tiles", F.pmod(F.xxhash64(member_col), "tiles").alias("tile")
        )
        .agg(members)
    )
    replicated_tiles = tiles.filter("tile < tiles - 1").select(
        group_col,
        F.col("members").alias("others"),
        F.expr("explode(sequence(tile + 1, tiles - 1)) AS tile"),
    )
    # An explicit partition count stops AQE from coalescing these few rows, which explode into many.
    num_partitions = get_shuffle_partitions(rows.sparkSession)
    cross_tile_pairs = (
        replicated_tiles.join(tiles.hint("merge"), [group_col, "tile"])
        .repartition(num_partitions, group_col, "tile", F.expr("others[0]"))
        .selectExpr("explode(members) AS one", "others")
        .selectExpr("one", "explode(others) AS other")
        .selectExpr("least(one, other) AS src", "greatest(one, other) AS dst")
    )
    return (
        explode_pairs(small_groups).union(explode_pairs(tiles)).union(cross_tile_pairs)
    )
