"""Per-task Python memory usage stays bounded as the graph grows."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from tritally.functions import parcels
from tritally.functions.kernels import pick_in_pieces
from tritally.operators.routing import Routing
from tritally.operators.subgraphs import count_subgraph_triangles


@pytest.mark.parametrize("rows", [4 * 10**7, 24 * 10**7, 10**11])
def test_partition_size_is_capped_near_one_million_edges(spark, rows):
    assert 2 * rows / Routing.plan(spark, rows, rows).colors ** 2 < 1.1e6


def test_send_emits_complete_adjacency_lists_before_input_is_exhausted():
    row_ids = np.arange(7 * 200_000)
    batches = iter(
        pa.table({"vertex": row_ids // 7, "neighbor": -1 - row_ids % 7}).to_batches(
            10_000
        )
    )
    output_batches = parcels.send(batches, [], shades=1, listed=True)
    first_batch = next(output_batches)
    num_unread = batches.__length_hint__()
    assert num_unread > 100
    sizes = np.concatenate(
        [batch["left_sizes"].flatten() for batch in (first_batch, *output_batches)]
    )
    assert np.array_equal(sizes, np.full(200_000, 7))


def test_labeling_random_edges_has_bounded_peak_memory():
    partition_rows = 250_000
    src, dst = np.random.default_rng(0).integers(
        2 * partition_rows, size=(2, 3 * partition_rows)
    )
    edges = pa.table({"src": src, "dst": dst, "src_draw": -src, "dst_draw": -dst})
    tracemalloc.start()
    try:
        for batch in pick_in_pieces(edges.to_batches(10_000), partition_rows):
            assert np.all(batch["label"].to_numpy() >= batch["vertex"].to_numpy())
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes / partition_rows < 100


def test_labeling_releases_consumed_batches():
    batch_size = 1000
    baseline_bytes = pa.total_allocated_bytes()
    allocated_bytes = []

    def generate_edge_batches():
        for offset in range(0, 150 * batch_size, batch_size):
            src = pa.array(range(offset, offset + batch_size))
            dst = pc.add(src, 1)
            yield pa.record_batch(
                {"src": src, "dst": dst, "src_draw": src, "dst_draw": dst}
            )
            allocated_bytes.append(pa.total_allocated_bytes() - baseline_bytes)

    labels = [
        batch["label"].unique().to_pylist()
        for batch in pick_in_pieces(generate_edge_batches(), 50 * batch_size)
    ]
    assert labels == [[0], [50 * batch_size], [100 * batch_size]]
    assert max(allocated_bytes) < 5 * 16 * batch_size


def test_subgraph_over_one_million_edges_is_partitioned(spark, monkeypatch):
    # With one core, size is the only reason not to process the subgraph in a single task.
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 1)
    edges_df = spark.range(700_000).selectExpr(
        "0 g", "id src", "explode(array(id + 1, id + 2)) dst"
    )
    counts_df = count_subgraph_triangles(edges_df, ["g"])
    max_edges, *totals = counts_df.selectExpr(
        "max(edges)", "sum(edges)", "sum(triangles)"
    ).first()
    assert max_edges < 1.1e6 and totals == [1_400_000, 699_999]
