"""Tests for skew-handling operators and physical query plans."""

from collections import Counter
from itertools import accumulate, combinations

import pytest
from pyspark.sql import functions as F

from tests.support import assert_rows, executed_plan
from tritally import settings
from tritally.operators.aggregation import compute_running_totals, get_top_n_per_group
from tritally.operators.joins import (
    SkewAwareLookup,
    generate_member_pairs,
    find_large_groups,
)
from tritally.operators.triangles import triangle_count
from tritally.plans.catalog import JOBS
from tritally.sources.scratch import write_table
from tritally.sources.tables import read_graph


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, cluster_plans, how):
    df = spark.range(300).selectExpr(
        "if(id % 3 = 0, 1, nullif(id % 20, 5)) AS key", "id % 7 x"
    )
    lookup_df = spark.range(14).selectExpr("id % 10 AS key", "id AS y")
    assert_rows(
        SkewAwareLookup(lookup_df, "key").join(df, how),
        df.join(lookup_df, "key", how).collect(),
    )


def test_hot_key_is_distributed_across_tasks(spark, configure):
    configure(
        {
            settings.BROADCAST_ROWS.key: 10,
            settings.HOT_KEY_ROWS.key: 500,
            "spark.sql.adaptive.enabled": "false",
        }
    )
    skewed_df = spark.range(90_000).selectExpr(
        "if(id % 2 = 0, 0, id % 1000) AS key", "id"
    )
    joined_df = SkewAwareLookup(spark.range(1000).toDF("key"), "key").join(skewed_df)
    rows_per_task = [
        row[1] for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(rows_per_task) == 90_000 and max(rows_per_task) < 90_000 / 4


def test_lookup_is_broadcast_only_within_row_limit(spark, configure):
    configure({settings.BROADCAST_ROWS.key: 10})
    df = spark.range(100)
    assert "SortMergeJoin" not in executed_plan(
        SkewAwareLookup(spark.range(10), "id").join(df)
    )
    assert "SortMergeJoin" in executed_plan(
        SkewAwareLookup(spark.range(11), "id").join(df)
    )


@pytest.mark.parametrize(
    "value",
    [
        "repeat('x', 80)",
        "array_repeat(id, 10)",
        "struct(map(id, array(repeat('x', 64), NULL)))",
    ],
)
def test_lookup_with_wide_rows_is_not_broadcast_above_byte_limit(
    spark, configure, value
):
    configure({settings.BROADCAST_BYTES.key: 600})
    df = spark.range(100)
    lookup_df = spark.range(10).selectExpr("id", f"{value} AS value")
    assert "SortMergeJoin" not in executed_plan(
        SkewAwareLookup(lookup_df.filter("id < 5"), "id").join(df)
    )
    assert "SortMergeJoin" in executed_plan(
        SkewAwareLookup(lookup_df, "id", size=10).join(df)
    )


def test_generates_each_member_pair_once_per_group(spark, both_plans):
    groups = {1: [*range(30), *range(10)], 2: [3, 4, 5], 3: [9], 4: [6] * 20 + [7]}
    df = spark.createDataFrame(
        [(g, m) for g in groups for m in groups[g]], "g int, m bigint"
    )
    expected = Counter(
        pair
        for members in groups.values()
        for pair in combinations(sorted(set(members)), 2)
    )
    assert_rows(
        generate_member_pairs(df, "m", find_large_groups(df, "g")), expected.elements()
    )


def test_running_totals_carry_across_block_boundaries(spark):
    keys = [None, -(2**40), -1, 0, 65535, 65536, 65537, 2**50]
    amounts = [5, 1, 2, 3, 4, 5, 6, 7]
    peaks = [None, None, 4, 2, 9, None, 3, 11]
    df = spark.createDataFrame(
        list(zip(keys, amounts, peaks)), "k long, n long, peak long"
    )
    expected = zip(keys, accumulate(amounts), [None, None, 4, 4, 9, 9, 9, 11])
    assert_rows(
        compute_running_totals(df.repartition(3), "k", ["n"], ["peak"]), expected
    )


@pytest.mark.parametrize("count", [3, 1500])
def test_top_n_per_group(spark, count):
    df = spark.range(6000).selectExpr("id % 2 AS g", "id")
    expected = [(n % 2, n, n // 2 + 1) for n in range(2 * count)]
    assert_rows(get_top_n_per_group(df, ["g"], [F.asc("id")], count), expected)


def test_small_top_n_prunes_rows_before_shuffle(spark):
    df = spark.range(100).selectExpr("id % 2 AS g", "id")
    assert "Partial" in executed_plan(get_top_n_per_group(df, ["g"], [F.asc("id")], 20))


def test_range_filter_is_pushed_down_to_scan(spark, configure, small_dir):
    configure({"spark.sql.maxMetadataStringLength": 1000})
    plan = executed_plan(JOBS["exact_f2"](spark, small_dir))
    assert "GreaterThanOrEqual(item,10), LessThanOrEqual(item,100000000)" in plan
    assert "ReadSchema: struct<port:bigint,item:bigint>" in plan


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("filter_range", 0),
        ("monochrome_edges", 0),
        ("replicate_edges", 0),
        ("canonical_edges", 1),
        ("item_frequencies", 1),
        ("sketch_coordinates", 1),
        ("squared_frequency_estimates", 1),
        ("signed_frequency_estimates", 1),
        ("count_sketch", 2),
    ],
)
def test_plans_avoid_python_udfs_and_extra_shuffles(spark, small_dir, name, shuffles):
    plan = executed_plan(JOBS[name](spark, small_dir))
    assert plan.count("- Exchange ") <= shuffles
    assert not any(
        node in plan for node in ("Python", "Arrow", "Cartesian", "NestedLoop")
    )


def test_triangle_count_shuffles_edges_and_adjacency_lists_once_each(
    spark, configure, small_dir, monkeypatch
):
    configure({settings.PIECE_EDGES.key: 2000})
    write_plans = []

    def record_plan_and_write(df, path):
        write_plans.append(executed_plan(df))
        return write_table(df, path)

    monkeypatch.setattr("tritally.sources.scratch.write_table", record_plan_and_write)
    plan = executed_plan(triangle_count(read_graph(spark, small_dir)))
    # The other two exchanges compute the sampled degrees and the final sum.
    assert [plan_text.count("- Exchange ") for plan_text in (*write_plans, plan)] == [
        1,
        3,
    ]
    assert not any(node in plan for node in ("EvalPython", "Cartesian", "NestedLoop"))
