"""Exact deduplication by a tree merge of sorted digest runs, using only built-in functions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tritally.llm.frames import document_key, salted_join_groups, text_or_empty
from tritally.operators.joins import SkewAwareLookup
from tritally.settings import require_positive
from tritally.sources.scratch import materialize, result_only

# Matches any run of ASCII whitespace that is not already a single space.
UNEVEN_SPACE = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"

# To guard against collisions, the length and an independent second hash must also match.
IDENTITY = ["digest", "length", "witness"]


def find_exact_duplicates(
    docs: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    fan_in: int = 8,
    run_entries: int = 1024,
    compare_texts: bool = True,
) -> DataFrame:
    """Find documents whose texts are identical after collapsing whitespace to single spaces.

    Returns ``(id, keep_id, group_size, kept, text_sha256)`` for every row, where ``keep_id`` is
    the smallest id with that text. Only digests are merged; see ``merge_digest_runs`` for
    ``fan_in`` and ``run_entries``. With ``compare_texts``, a second scan verifies each duplicate
    group against the actual texts and fails the job on a hash collision.

    Null text is treated as empty, and all empty texts are duplicates. Texts are hashed in full
    regardless of length. Rows with a null id are dropped. Each occurrence of a repeated row counts
    toward ``group_size`` and is returned with the same result. Other columns are ignored, and
    empty input returns no rows.
    """
    texts = docs.filter(F.col(id_column).isNotNull()).select(
        document_key(id_column, text_column).alias("doc"),
        text_or_empty(text_column).alias("text"),
    )
    with result_only(docs.sparkSession) as materialize_result:
        digests = materialize(_compute_digests(texts))
        duplicate_groups = materialize(
            merge_digest_runs(digests, fan_in, run_entries).filter("copies > 1")
        )
        results = materialize_result(
            salted_join_groups(digests, duplicate_groups, IDENTITY, "copies", "left")
        )
    if compare_texts:
        _require_equal_texts(texts, results.filter("copies > 1"))
    keep_id = F.coalesce("keep_id", "id")
    return results.select(
        F.col("id").alias(id_column),
        keep_id.alias("keep_id"),
        F.coalesce("copies", F.lit(1)).alias("group_size"),
        (keep_id == F.col("id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def _normalize_whitespace(texts: DataFrame) -> DataFrame:
    return texts.withColumn("text", F.regexp_replace("text", UNEVEN_SPACE, " "))


def _digest(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def _compute_digests(texts: DataFrame) -> DataFrame:
    return _normalize_whitespace(texts).select(
        "doc.*",
        _digest(F.col("text")).alias("digest"),
        F.octet_length("text").alias("length"),
        F.xxhash64("text").alias("witness"),
        F.spark_partition_id().alias("node"),
    )


def _require_equal_texts(texts: DataFrame, duplicates: DataFrame) -> None:
    """Raise on a hash collision. Tasks only need to shuffle each group's min and max text."""
    group_lookup = SkewAwareLookup(
        duplicates.select(F.struct("id", "version").alias("doc"), *IDENTITY), "doc"
    )
    group_checks = (
        _normalize_whitespace(group_lookup.join(texts))
        .groupBy(*IDENTITY)
        .agg(F.expr("min(text) != max(text) AS differ"), F.min("doc.id").alias("id"))
    )
    if collision := group_checks.filter("differ").select("id").first():
        raise RuntimeError(
            f"document {collision.id} shares its digests with a different text"
        )


def merge_digest_runs(digests: DataFrame, fan_in: int, run_entries: int) -> DataFrame:
    """Return one ``(digest, length, witness, keep_id, copies)`` row per distinct text.

    ``digests`` must be materialized. Each input partition is a ``node`` holding its distinct
    digests as a sorted run. In each round of a binomial tree of radix ``fan_in``, nodes that differ
    only in their lowest digit exchange and merge their runs, keeping the smallest id per text.
    Each node therefore shuffles one entry per text, regardless of the number of duplicates.

    A fully merged run would not fit in one task, so runs are partitioned into digest ranges that
    narrow as the node count drops. Digests are uniformly distributed, which keeps each range near
    ``run_entries`` entries and gives the root the same parallelism as the leaves.
    """
    require_positive(run_entries=run_entries)
    if fan_in < 2:
        raise ValueError(f"fan_in must be at least 2, got {fan_in!r}")
    node_sizes = digests.groupBy("node").count()
    max_node_id, max_node_rows, total_rows = (
        value or 0
        for value in node_sizes.agg(
            F.max("node"), F.max("count"), F.sum("count")
        ).first()
    )
    bits = (max_node_rows // run_entries).bit_length()
    runs = (
        digests.groupBy("node", *IDENTITY)
        .agg(F.min("id").alias("keep_id"), F.count("*").alias("copies"))
        .groupBy("node", _digest_prefix(F.col("digest"), bits).alias("range"))
        .agg(
            F.sort_array(
                F.collect_list(F.struct(*IDENTITY, "keep_id", "copies"))
            ).alias("run")
        )
    )
    while max_node_id:
        max_node_id //= fan_in
        max_node_rows = min(max_node_rows * fan_in, total_rows)
        next_bits = (max_node_rows // run_entries).bit_length()
        runs = _merge_siblings(_split_ranges(runs, bits, next_bits), fan_in)
        bits = next_bits
    return runs.select(F.inline("run"))


def _digest_prefix(digest: Column, bits: int) -> Column:
    """Return the first ``bits`` bits of a digest."""
    return F.shiftright(
        F.conv(F.hex(F.substring(digest, 1, 7)), 16, 10).cast("long"), 56 - bits
    )


def _split_ranges(runs: DataFrame, bits: int, next_bits: int) -> DataFrame:
    start = F.shiftleft("range", next_bits - bits)
    subranges = F.explode(F.sequence(start, start + 2 ** (next_bits - bits) - 1)).alias(
        "range"
    )
    range_entries = F.filter(
        "run",
        lambda entry: _digest_prefix(entry["digest"], next_bits) == F.col("range"),
    )
    return runs.select("node", "run", subranges).withColumn("run", range_entries)


def _merge_siblings(runs: DataFrame, fan_in: int) -> DataFrame:
    """Merge the runs of sibling nodes, keeping the first entry per text and summing its counts."""
    run = F.col("run")

    def is_same_text(left: Column, right: Column) -> Column:
        return F.equal_null(
            *(F.struct(*(e[c].alias(c) for c in IDENTITY)) for e in (left, right))
        )

    def merge_duplicates(entry: Column, index: Column) -> Column:
        # A text appears at most once per sibling, so a slice of fan_in covers all its entries.
        total_copies = F.aggregate(
            F.slice(run, index + 1, fan_in),
            F.lit(0).cast("long"),
            lambda acc, e: acc
            + F.when(is_same_text(entry, e), e["copies"]).otherwise(0),
        )
        return F.when(
            ~is_same_text(entry, F.get(run, index - 1)),
            entry.withField("copies", total_copies),
        )

    # Spark sorts structs with a natural merge sort, which detects and merges the presorted runs.
    return (
        runs.groupBy(F.expr(f"node DIV {fan_in} AS node"), "range")
        .agg(F.sort_array(F.flatten(F.collect_list(run))).alias("run"))
        .withColumn("run", F.array_compact(F.transform(run, merge_duplicates)))
    )
