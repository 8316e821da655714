"""Test that filtering by id returns one full row per id and avoids unnecessary text shuffles."""

from pyspark.sql import functions as F

from tests.llm.corpus import table
from tests.support import assert_rows, executed_plan, collect_sorted_rows
from tritally.llm.frames import filter_documents_by_id


def make_id_df(spark, ids):
    return table(spark, [(doc_id,) for doc_id in ids], "doc_id bigint")


def test_keeps_one_row_per_requested_id(spark, both_plans):
    rows = [
        (1, None),
        (2, "goes"),
        (None, "goes"),
        *[(3, "hot")] * 60,
        *[(4, "goes")] * 60,
    ]
    rows += [(5, "one version"), (5, "another")]
    docs = table(spark, rows)
    ids = make_id_df(spark, [1, 1, 3, 5, 6, None])
    filtered_df = filter_documents_by_id(docs, ids)
    assert filtered_df.columns == docs.columns
    actual = collect_sorted_rows(filtered_df.select("doc_id", "text"))
    assert actual[:2] == [(1, None), (3, "hot")] and actual[2:] in (
        [rows[-2]],
        [rows[-1]],
    )
    assert_rows(
        filter_documents_by_id(table(spark, rows[::-1]), ids).select("doc_id", "text"),
        actual,
    )


def test_dropping_few_documents_does_not_shuffle_text(spark):
    filtered_df = filter_documents_by_id(
        table(spark, enumerate("abcd")), make_id_df(spark, [0, 2, 3])
    )
    assert "hashpartitioning" not in executed_plan(filtered_df)
    assert_rows(filtered_df.select("text"), ["a", "c", "d"])


def test_skewed_id_is_partially_deduplicated_before_shuffle(spark):
    docs = spark.range(3_000).select(F.least("id", F.lit(2_000)).alias("doc_id"), "id")
    filtered_df = filter_documents_by_id(docs, docs)
    pre_shuffle_plan = executed_plan(filtered_df).partition("hashpartitioning")[2]
    assert "WindowGroupLimit" in pre_shuffle_plan
    assert filtered_df.count() == 2_001


def test_empty_inputs(spark):
    assert_rows(filter_documents_by_id(table(spark, []), make_id_df(spark, [1])), [])
    assert_rows(
        filter_documents_by_id(table(spark, [(1, "goes")]), make_id_df(spark, [])), []
    )
