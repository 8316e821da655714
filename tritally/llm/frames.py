"""DataFrame helpers shared by the corpus operators."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tritally.operators.joins import HotKeys, SkewAwareLookup
from tritally.sources.scratch import materialize


def text_or_empty(column: str) -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return F.coalesce(column, F.lit(""))


def valid_utf8_or_empty(column: str) -> Column:
    """Replace nulls with empty strings and invalid UTF-8 with the replacement character."""
    return F.make_valid_utf8(text_or_empty(column))


def document_key(id_column: str, text_column: str) -> Column:
    """Build a null-safe join key that distinguishes different texts with the same id."""
    return F.struct(
        F.col(id_column).alias("id"),
        F.xxhash64(text_or_empty(text_column)).alias("version"),
    )


def scatter_to_array(
    items: Column, place: Callable[[Column], Column], value: Callable[[Column], Column]
) -> Column:
    """Build an array with ``value(item)`` at index ``place(item)``, filling gaps with nulls.

    Indices must be ascending.
    """

    def pad_with_nulls(item: Column, index: Column) -> Column:
        gap = place(item) - F.zeroifnull(place(F.get(items, index - 1)) + 1)
        return F.concat(F.array_repeat(F.lit(None), gap), F.array(value(item)))

    return F.flatten(F.transform(items, pad_with_nulls))


def salted_join_groups(
    df: DataFrame, groups: DataFrame, keys: Sequence[str], size: str, how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a materialized table of its groups, salting groups with a large ``size``."""
    return HotKeys(groups, F.xxhash64(*keys), F.col(size)).join(df, groups, keys, how)


def bounded_sample(df: DataFrame, key: str, max_rows: int, seed: int = 0) -> DataFrame:
    """Sample at most ``max_rows`` rows by hashing ``key``. Triggers a count of ``df``."""
    key_hash = F.pmod(F.xxhash64(F.lit(seed), key), 2**62)
    fraction = (max_rows + 6 * math.sqrt(max_rows)) / max(df.count(), 1)
    return (
        df.filter(key_hash <= min(fraction, 1.0) * 2**62)
        .orderBy(key_hash, key)
        .limit(max_rows)
    )


def filter_documents_by_id(
    docs: DataFrame, ids: DataFrame, id_column: str = "doc_id"
) -> DataFrame:
    """Return the rows of ``docs`` whose ``id_column`` value is in ``ids``, with all columns.

    Rows with a null id are dropped. Rows that share an id are deduplicated deterministically.

    Excluded and duplicate ids are computed separately from the texts. If they are few enough to
    broadcast, the remaining rows are not shuffled; otherwise, hot ids are salted.
    """
    rows = docs.select(F.col(id_column).alias("id"), F.struct("*").alias("row"))
    rows = rows.filter("id IS NOT NULL")
    requested_ids = ids.select(
        F.col(id_column).alias("id"), F.lit(True).alias("wanted")
    )
    excluded_or_duplicate_ids = materialize(
        requested_ids.union(rows.select("id", F.lit(False)))
        .groupBy("id")
        .agg(
            F.bool_or("wanted").alias("stays"),
            F.count_if(~F.col("wanted")).alias("rows"),
        )
        .filter("NOT stays OR rows > 1")
    )
    result = SkewAwareLookup(excluded_or_duplicate_ids.select("id"), "id").join(
        rows, "left_anti"
    )
    duplicate_lookup = SkewAwareLookup(
        excluded_or_duplicate_ids.filter("stays").select("id"), "id"
    )
    if duplicate_lookup.size:
        # Spark also applies the window group limit before the shuffle, so tasks send one row per id.
        id_window = Window.partitionBy("id").orderBy(
            F.xxhash64(F.col("row").cast("string"))
        )
        ranked = duplicate_lookup.join(rows, "left_semi").withColumn(
            "n", F.row_number().over(id_window)
        )
        result = result.union(ranked.filter("n = 1").drop("n"))
    return result.select("row.*")
