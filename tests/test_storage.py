"""Tests for scratch storage, atomic commits and incrementally updated tables."""

import re
from itertools import combinations
from pathlib import Path
from types import SimpleNamespace
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest

from tests import brute_force
from tests.made_up_tables import make_adversarial_graph, wheel
from tests.support import assert_matches_sql, assert_rows, make_edge_df, executed_plan
from tritally.operators.neighbor_index import NeighborIndex
from tritally.operators.stored import EdgeTable, PurgeableGraph, VertexTriangleTable
from tritally.plans.structure_sql import EDGE_TABLE_MERGE, FAKE_VERTEX_PURGE
from tritally.settings import PIECE_EDGES
from tritally.sources import store as store_module
from tritally.sources.files import FileSystemPath, ManagedPaths
from tritally.sources.scratch import (
    IterationStateTable,
    materialize,
    scratch_scope,
    get_checkpoint_dir,
)
from tritally.sources.store import TableStore, TableSpec
from tritally.sources.tables import read_graph, read_table

TOTALS_TABLE = TableSpec(
    "totals",
    "key bigint, n bigint",
    lambda df: df.groupBy("key").sum("n").toDF("key", "n"),
)


def make_increment_df(spark, key: int):
    return spark.sql(f"SELECT {key}L AS key, 1L AS n")


def test_failed_transaction_is_rolled_back(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    with store.transaction():
        store.append(TOTALS_TABLE, make_increment_df(spark, 1))
    with pytest.raises(InterruptedError), store.transaction():
        store.replace(TOTALS_TABLE, make_increment_df(spark, 2))
        store.marks["progress"] = 1
        raise InterruptedError
    for reader in (store, TableStore(spark, str(tmp_path))):
        assert (reader.version, reader.marks) == (1, {})
        assert_rows(reader.read(TOTALS_TABLE), [(1, 1)])


def test_rejects_conflicting_commit_from_second_writer(spark, tmp_path):
    first_writer = TableStore(spark, str(tmp_path))
    second_writer = TableStore(spark, str(tmp_path))
    with first_writer.transaction():
        first_writer.append(TOTALS_TABLE, make_increment_df(spark, 1))
    with pytest.raises(FileExistsError), second_writer.transaction():
        second_writer.append(TOTALS_TABLE, make_increment_df(spark, 2))
    assert_rows(TableStore(spark, str(tmp_path)).read(TOTALS_TABLE), [(1, 1)])


def test_compaction_limits_part_count_and_deletes_only_owned_parts(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(store_module, "PARTS_PER_GENERATION", 3)
    monkeypatch.setattr(store_module, "RETAINED_VERSIONS", 1)
    previous_store = TableStore(spark, str(tmp_path))
    with previous_store.transaction():
        previous_store.append(TOTALS_TABLE, make_increment_df(spark, 0))
    (existing_part,) = (tmp_path / "totals").iterdir()
    store = TableStore(spark, str(tmp_path))
    for i in range(1, 10):
        with store.transaction():
            store.append(TOTALS_TABLE, make_increment_df(spark, i % 2))
    assert_rows(TableStore(spark, str(tmp_path)).read(TOTALS_TABLE), [(0, 5), (1, 5)])
    assert existing_part.exists() and len(list((tmp_path / "totals").iterdir())) == 3

    first_manifest = tmp_path / "versions" / f"{1:012d}.json"
    assert set(TableStore(spark, str(tmp_path)).expired_paths()) == {
        str(existing_part),
        str(first_manifest),
    }
    first_manifest.unlink()
    assert TableStore(spark, str(tmp_path)).expired_paths() == [str(existing_part)]


def test_large_parts_are_not_rewritten(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(store_module, "PARTS_PER_GENERATION", 2)
    monkeypatch.setattr(store_module, "LARGE_PART_BYTES", 1)
    store = TableStore(spark, str(tmp_path))
    table = TableSpec("log", TOTALS_TABLE.schema)
    with store.transaction():
        for key in range(2):
            store.append(table, make_increment_df(spark, key))
    assert len(list((tmp_path / "log").iterdir())) == 2
    assert_rows(store.read(table), [(0, 1), (1, 1)])


def test_unmanaged_paths_are_never_deleted(spark, tmp_path):
    ManagedPaths(spark).discard(str(tmp_path))
    assert tmp_path.exists()


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    with scratch_scope(spark):
        (file,) = materialize(make_increment_df(spark, 1)).inputFiles()
        assert get_checkpoint_dir(spark).removeprefix("file:") in file
        state = IterationStateTable(spark)
        initial_df = state.advance(make_increment_df(spark, 1))
        assert_rows(state.advance(initial_df.selectExpr("key + 1 AS key")), [(2,)])
        assert not FileSystemPath(spark, initial_df.inputFiles()[0]).exists()
    assert not FileSystemPath(spark, file).exists()


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))


def test_only_auto_created_checkpoint_dir_is_deleted_at_exit(tmp_path, monkeypatch):
    monkeypatch.setattr("atexit.register", register := Mock())
    context = Mock(master="local[2]", getCheckpointDir=lambda: None)
    configured_dir, temp_dir = (
        Path(get_checkpoint_dir(SimpleNamespace(conf=conf, sparkContext=context)))
        for conf in ({"spark.checkpoint.dir": str(tmp_path)}, {})
    )
    assert temp_dir.exists()
    for (cleanup, *args), kwargs in register.call_args_list:
        cleanup(*args, **kwargs)
    assert configured_dir.exists() and not temp_dir.exists()


def test_batch_merge_is_order_independent_and_idempotent(spark, hostile_dir, tmp_path):
    arrivals_df = read_table(spark, hostile_dir, "edge_arrivals")
    for batch_filter in ("batch_id > 1", "batch_id >= 0", "true", "true"):
        table = EdgeTable(spark, str(tmp_path))
        table.start(read_graph(spark, hostile_dir))
        table.merge(arrivals_df.filter(batch_filter))
    assert_matches_sql(table.read(), hostile_dir, EDGE_TABLE_MERGE)


def test_interrupted_merge_leaves_table_unchanged(spark, tmp_path, monkeypatch):
    def interrupt(*_):
        raise InterruptedError

    table = EdgeTable(spark, str(tmp_path))
    table.start(make_edge_df(spark, [(2, 1)]))
    arrivals_df = spark.sql("SELECT 7L AS batch_id, 1L AS src, 2L AS dst")
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(TableStore, "append", interrupt)
        table.merge(arrivals_df)
    assert_rows(EdgeTable(spark, str(tmp_path)).read(), [(1, 2, 1, False, None)])
    table.merge(arrivals_df)
    assert_rows(table.read(), [(1, 2, 2, False, 7)])


def test_triangle_with_multiple_new_edges_is_counted_once(spark, tmp_path):
    table = VertexTriangleTable(spark, str(tmp_path))
    table.start(make_edge_df(spark, combinations((1, 2, 3), 2)))
    arrivals_df = make_edge_df(
        spark, [*combinations((4, 3, 2, 1), 2), *combinations((7, 8, 9), 2)]
    )
    for _ in range(2):
        table.add(arrivals_df)
        assert_rows(
            table.read(),
            [
                (1, 1, 3),
                (2, 1, 3),
                (3, 1, 3),
                (4, 0, 3),
                (7, 0, 1),
                (8, 0, 1),
                (9, 0, 1),
            ],
        )


def row_counts_by_file(directory) -> dict:
    return {
        file: pq.read_metadata(file).num_rows for file in directory.rglob("*.parquet")
    }


@pytest.mark.parametrize(
    ("kind", "update"), [(EdgeTable, "merge"), (VertexTriangleTable, "add")]
)
def test_small_batch_appends_few_rows_without_rewriting_files(
    spark, tmp_path, kind, update
):
    table = kind(spark, str(tmp_path))
    table.start(make_edge_df(spark, wheel(2000)))
    before = row_counts_by_file(tmp_path)
    for _ in range(2):
        getattr(table, update)(spark.sql("SELECT 1L AS batch_id, 5L AS src, 7L AS dst"))
    after = row_counts_by_file(tmp_path)
    assert (
        before.items() < after.items()
        and sum(after.values()) - sum(before.values()) <= 8
    )


def test_new_edge_at_hub_does_not_enumerate_existing_triangles(
    spark, both_plans, tmp_path
):
    store = TableStore(spark, str(tmp_path))
    index = NeighborIndex(store)
    new_edges_df = make_edge_df(spark, [(-1, 0)])
    with store.transaction():
        index.add(make_edge_df(spark, [*wheel(2000), (-1, 5), (-1, -2)]))
        index.add(new_edges_df)
    assert_rows(index.wedges(new_edges_df), [(-1, 5, 0), (-1, -2, 0)])
    assert_rows(index.triangles_through(new_edges_df), [(-1, 0, 5)])


def test_update_reads_only_files_containing_affected_vertices(
    spark, configure, tmp_path
):
    configure({PIECE_EDGES.key: 20_000})
    edges_df = spark.range(200_000).selectExpr(
        "id AS src", "explode(array(id + 1, id + 2)) AS dst"
    )
    store = TableStore(spark, str(tmp_path))
    with store.transaction():
        NeighborIndex(store).add(edges_df)
    # The 1,000 new edges fall in two vertex ranges. Corrupt all other files so reading one fails.
    new_edges = [
        (start + n, start + n + 3) for start in (30_100, 150_100) for n in range(500)
    ]
    files = list((tmp_path / "arcs").rglob("*.parquet"))
    intact_count = 0
    for file in files:
        vertices = set(pq.read_table(file)["vertex"].to_pylist())
        if vertices.isdisjoint(endpoint for edge in new_edges for endpoint in edge):
            file.write_bytes(bytes(file.stat().st_size))
        else:
            intact_count += 1
    assert intact_count <= len(files) / 10

    index = NeighborIndex(store)
    assert_rows(index.known(make_edge_df(spark, new_edges)), [])
    with store.transaction():
        index.add(make_edge_df(spark, new_edges))
    nearby_edges = [
        (v + n, v + n + step)
        for v, _ in new_edges
        for n in range(-3, 7)
        for step in (1, 2)
    ]
    expected = brute_force.triangles(nearby_edges + new_edges) - brute_force.triangles(
        nearby_edges
    )
    assert_rows(index.triangles_through(make_edge_df(spark, new_edges)), expected)


def test_large_lookup_shuffles_only_one_direction_of_queried_edges(
    spark, cluster_plans, tmp_path
):
    store = TableStore(spark, str(tmp_path))
    index = NeighborIndex(store)
    query_df = make_edge_df(spark, [(1, 2), (3, 2), (4, 3), (1, 4)])
    with store.transaction():
        index.add(make_edge_df(spark, [(1, 2), (2, 3)]))
        index.add_dated(
            make_edge_df(spark, [(3, 4)]).selectExpr("*", "7L AS since", "NULL AS was")
        )
    assert_rows(index.known(query_df), [(1, 2, None), (3, 2, None), (4, 3, 7)])
    assert re.search(r"vertex#\w+ <= neighbor#", executed_plan(index.known(query_df)))
    assert_rows(index.known(query_df, dated=True), [(4, 3, 7)])


def test_lookups_read_compacted_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(store_module, "PARTS_PER_GENERATION", 2)
    store = TableStore(spark, str(tmp_path))
    edges = sorted(brute_force.simple(make_adversarial_graph()))
    for offset in range(2):
        with store.transaction():
            NeighborIndex(store).add(make_edge_df(spark, edges[offset::2]))
    assert_rows(
        NeighborIndex(store).known(make_edge_df(spark, edges)).drop("since"), edges
    )


def test_purge_is_incremental_and_idempotent(spark, hostile_dir, tmp_path):
    fake_vertices_df = (
        read_table(spark, hostile_dir, "vertex_labels")
        .filter("is_fake")
        .toDF("vertex", "fake")
    )
    for vertex_filter in ("vertex % 2 = 0", "true", "true"):
        graph = PurgeableGraph(spark, str(tmp_path))
        graph.start(read_graph(spark, hostile_dir))
        graph.purge(fake_vertices_df.filter(vertex_filter))
    assert TableStore(spark, str(tmp_path)).version == 3
    assert_matches_sql(graph.vertices(), hostile_dir, FAKE_VERTEX_PURGE)
    purged_vertices = {row.vertex for row in fake_vertices_df.collect()}
    assert_rows(
        graph.edges(),
        filter(
            purged_vertices.isdisjoint, brute_force.simple(make_adversarial_graph())
        ),
    )
