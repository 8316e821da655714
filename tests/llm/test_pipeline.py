"""Tests that each stage filters the expected rows and the pipeline packs the remaining ones."""

import pytest

import corpus_pipeline
from tests.llm.corpus import DOCUMENT_COLUMNS, generate_text, table
from tests.support import assert_rows
from tritally.sources.scratch import materialize

CLEAN_ROWS = [
    (n, generate_text(60, n), "en", "hot" if n % 5 else None) for n in range(100)
]
EDGE_CASE_ROWS = [
    (100, generate_text(5_000, 100, "de"), "de", "hot"),
    (101, generate_text(60, 101, "de"), None, "hot"),
]
UNKNOWN_LANGUAGE_ROWS = [
    (200, None, "en", "hot"),
    (201, "", None, None),
    (202, generate_text(60, 1, "ru"), None, "x"),
]
EXACT_DUPLICATE_ROWS = [(300, generate_text(60, 1).replace(" ", "\n"), "en", "hot")]
NEAR_DUPLICATE_ROWS = [
    (400, generate_text(62, 2), "en", "hot"),
    (401, generate_text(58, 2), "en", None),
]
NULL_ID_ROW = (None, generate_text(60, 500), "en", "")
ROWS = [
    *CLEAN_ROWS,
    *EDGE_CASE_ROWS,
    *UNKNOWN_LANGUAGE_ROWS,
    *EXACT_DUPLICATE_ROWS,
    *NEAR_DUPLICATE_ROWS,
    CLEAN_ROWS[3],
    NULL_ID_ROW,
]
STAGES = dict(corpus_pipeline.STAGES)


def ids(rows) -> list[int]:
    return sorted(row[0] for row in rows)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    table(spark, ROWS, DOCUMENT_COLUMNS).write.parquet(str(path / "documents.parquet"))
    return str(path)


def test_each_stage_drops_expected_rows(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    stage_outputs = []
    schema = docs.schema
    input_rows = set(docs.collect())
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, folder))
        stage_outputs.append(docs.collect())
        assert docs.schema == schema and set(stage_outputs[-1]) <= input_rows
    assert ids(stage_outputs[0]) == ids(
        CLEAN_ROWS + EDGE_CASE_ROWS + EXACT_DUPLICATE_ROWS + NEAR_DUPLICATE_ROWS
    )
    assert ids(stage_outputs[1]) == ids(
        CLEAN_ROWS + EDGE_CASE_ROWS + NEAR_DUPLICATE_ROWS
    )
    assert ids(stage_outputs[2]) == ids(CLEAN_ROWS + EDGE_CASE_ROWS)
    assert {row.source for row in set(stage_outputs[2]) - set(stage_outputs[3])} == {
        "hot"
    }

    pieces = corpus_pipeline.run(spark, folder)
    assert ids(pieces.filter("piece = 0").collect()) == ids(stage_outputs[3])


def check_empty_table(spark, folder: str, name: str) -> None:
    assert_rows(STAGES[name](spark, table(spark, [], DOCUMENT_COLUMNS), folder), [])


@pytest.mark.parametrize("name", STAGES)
def test_each_stage_handles_empty_input(concurrently, spark, folder, name):
    concurrently(check_empty_table, spark, folder)


@pytest.mark.parametrize("size", [1, 1000])
def test_mixing_keeps_all_rows_for_balanced_sources(spark, folder, size):
    rows = [(n, generate_text(20, n), "en", f"s{n % 2}") for n in range(size)]
    docs = table(spark, rows, DOCUMENT_COLUMNS)
    assert STAGES["source_mixing"](spark, docs, folder).count() == size


UNFILTERED_ROWS = [
    (1, None, None, None),
    (2, "", "en", None),
    *[(3, generate_text(60, 3), "en", None)] * 2,
]
UNFILTERED_ROWS += [(4, generate_text(150_000, 4), "en", None), NULL_ID_ROW]
EXPECTED_IDS_BY_STAGE = {
    "language_id": [3, 4],
    "exact_dedup": [1, 3, 4],
    "ngram_jaccard_join": [1, 3, 4],
    "source_mixing": [1, 2, 3, 4],
    "best_fit_packing": [1, 2, 3, 3, 4],
}


def check_odd_rows(spark, folder: str, name: str) -> None:
    result = STAGES[name](
        spark, table(spark, UNFILTERED_ROWS, DOCUMENT_COLUMNS), folder
    )
    docs = result.filter("piece = 0") if name == "best_fit_packing" else result
    assert ids(docs.collect()) == EXPECTED_IDS_BY_STAGE[name]


@pytest.mark.parametrize("name", STAGES)
def test_each_stage_handles_edge_case_rows_in_isolation(
    concurrently, spark, folder, name
):
    concurrently(check_odd_rows, spark, folder)
