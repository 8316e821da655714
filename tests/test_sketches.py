"""Tests for Count Sketch results on known streams and the error bounds of all stream summaries."""

import math
from collections import Counter, defaultdict
from datetime import date
from itertools import combinations

import pytest

from tests.support import (
    HASHES,
    assert_rows,
    connect_duckdb,
    make_item_df,
    collect_sorted_rows,
)
from tritally.functions.hashing import (
    Coefficients,
    LinearHashes,
    MixedHashes,
    restore_family,
)
from tritally.operators import summaries
from tritally.operators.count_sketch import CountSketch, estimate_f2, sketch_coordinates
from tritally.operators.frequencies import filter_range, item_frequencies
from tritally.operators.reports import frequency_report
from tritally.operators.stored import load_sketches, save_sketches
from tritally.plans import frequencies as frequency_jobs
from tritally.plans import sketches as sketch_jobs

TINY_STREAM = [1, 2, 2, 3, 3, 3, 0, 9, 5, 5, 5, 5]


@pytest.fixture(params=["medium_dir", "hostile_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def histograms(folder) -> dict[int, Counter]:
    by_port = defaultdict(Counter)
    rows = connect_duckdb(folder).sql(
        "SELECT port, item FROM stream_items WHERE item IS NOT NULL"
    )
    for port, item in rows.fetchall():
        by_port[port][item] += 1
    return by_port


def join_size(left_freqs: Counter, right_freqs: Counter) -> int:
    return sum(freq * right_freqs[item] for item, freq in left_freqs.items())


def test_counters_for_tiny_stream(spark):
    sketch = CountSketch.of_items(
        filter_range(make_item_df(spark, TINY_STREAM), 1, 5), HASHES[:3], 4
    )
    assert_rows(
        sketch.counters(),
        [(0, 0, 3), (0, 2, -5), (0, 3, -2)]
        + [(1, 0, -1), (1, 1, -2), (1, 3, -3)]
        + [(2, 0, -5), (2, 1, 1), (2, 3, -4)],
    )


@pytest.mark.parametrize(
    ("depth", "squares", "ratio"),
    [(3, [1, 4, 9, 16], 0.3), (2, [13, 4, 9, 14.5], 0.405)],
)
def test_counters_are_squared_before_taking_median(spark, depth, squares, ratio):
    filtered_df = filter_range(make_item_df(spark, TINY_STREAM), 1, 5)
    sketch = CountSketch.of_items(filtered_df, HASHES[:depth], 4)
    assert_rows(
        sketch.squared_frequencies(filtered_df.distinct()), zip([1, 2, 3, 5], squares)
    )
    report_df = frequency_report(
        make_item_df(spark, TINY_STREAM), HASHES[:depth], 4, 1, 5
    )
    assert_rows(report_df, [(12, 10, 4, 5, 0.3, ratio)])


@pytest.mark.parametrize(("left", "right"), [(100, 200), (5, 1)])
def test_frequency_report_for_empty_range(spark, left, right):
    report_df = frequency_report(
        make_item_df(spark, TINY_STREAM), HASHES, 4, left, right
    )
    assert_rows(report_df, [(12, 0, 0, None, None, None)])


@pytest.mark.parametrize(
    ("hashes", "estimate"),
    [(HASHES, 50), (LinearHashes.draw(5), 13), (MixedHashes.draw(5), 13)],
)
def test_congruent_items_collide_only_with_small_prime(spark, hashes, estimate):
    freqs_df = item_frequencies(make_item_df(spark, [1, 1, 1, 8192, 8192]))
    assert_rows(
        estimate_f2(freqs_df, hashes, 8191).select("f2", "f2_estimate"),
        [(13, estimate)],
    )


def test_hashing_with_large_prime_does_not_overflow(spark):
    prime = 2**31 - 1
    items = [-(2**63), 2**63 - 1, -1]
    hashes = LinearHashes((Coefficients(7, *[prime - 1] * 4),), prime)
    hash_codes = [(prime - 1) * (item + 1) % prime for item in items]
    expected = [
        (item, 7, code % 1000, 2 * (code % 2) - 1)
        for item, code in zip(items, hash_codes)
    ]
    assert_rows(sketch_coordinates(make_item_df(spark, items), hashes, 1000), expected)


def test_unseen_item_has_zero_estimated_frequency(spark):
    sketch = CountSketch.of_items(
        make_item_df(spark, TINY_STREAM), MixedHashes.draw(5), 4096
    )
    assert_rows(sketch.frequencies(make_item_df(spark, [5, 404])), [(5, 4), (404, 0)])


def test_merged_sketches_match_sketch_of_combined_items(spark):
    sketches = [
        CountSketch.of_items(make_item_df(spark, items), HASHES, 4)
        for items in (TINY_STREAM, [3, 7])
    ]
    expected = CountSketch.of_items(
        make_item_df(spark, [*TINY_STREAM, 3, 7]), HASHES, 4
    )
    assert_rows(sketches[0].merge(sketches[1]).cells, expected.cells.collect())


@pytest.mark.parametrize(
    ("hashes", "width"), [(HASHES, 8), (HASHES[:4], 4), (MixedHashes.draw(5), 4)]
)
def test_merge_and_save_reject_incompatible_sketches(spark, tmp_path, hashes, width):
    items_df = make_item_df(spark, TINY_STREAM)
    path = str(tmp_path)
    save_sketches(CountSketch.of_items(items_df, HASHES, 4), path)
    incompatible_sketch = CountSketch.of_items(items_df, hashes, width)
    with pytest.raises(ValueError, match="width or coefficients differ"):
        load_sketches(spark, path).merge(incompatible_sketch)
    with pytest.raises(ValueError, match="different parameters"):
        save_sketches(incompatible_sketch, path)


def test_saving_existing_date_overwrites_all_its_sketches(spark, tmp_path):
    monday = date(2025, 3, 3)
    tuesday = date(2025, 3, 4)

    def build_sketch(*rows: tuple) -> CountSketch:
        items_df = spark.createDataFrame(
            list(rows), "port bigint, day date, item bigint"
        )
        return CountSketch.of_items(items_df, HASHES, 16, ["port", "day"])

    initial_sketch = build_sketch((1, monday, 5), (1, tuesday, 6), (2, tuesday, 7))
    for sketch in (initial_sketch, build_sketch((1, tuesday, 8))):
        save_sketches(sketch, str(tmp_path), replace_by=["day"])
    expected = build_sketch((1, monday, 5), (1, tuesday, 8)).cells.collect()
    assert_rows(load_sketches(spark, str(tmp_path)).cells, expected)


@pytest.mark.parametrize("family", [LinearHashes, MixedHashes])
def test_hash_families_are_reproducible_and_restorable(family):
    assert (
        family.draw(6, seed=1)[:3] == family.draw(3, seed=1) != family.draw(3, seed=2)
    )
    assert restore_family(family.draw(3).describe()) == family.draw(3)


def test_rejects_invalid_sketch_parameters(spark, small_dir):
    for options in ({"depth": 0}, {"width": 0}, {"width": -4}, {"depth": 33}):
        with pytest.raises(ValueError):
            sketch_jobs.frequency_report(spark, small_dir, **options)
    with pytest.raises(ValueError, match="does not fit"):
        LinearHashes((Coefficients(0, 8191, 0, 1, 0),))


def test_f2_estimate_is_within_error_bound(spark, folder, histograms):
    rows = collect_sorted_rows(sketch_jobs.bounded_f2_estimate(spark, folder))
    assert [row[:2] for row in rows] == sorted(
        (p, h.total()) for p, h in histograms.items()
    )
    for port, _, estimate in rows:
        assert estimate == pytest.approx(
            join_size(histograms[port], histograms[port]), rel=0.05
        )


def test_join_size_estimates_are_within_error_bound(spark, folder, histograms):
    rows = collect_sorted_rows(sketch_jobs.stream_join_size(spark, folder))
    assert [row[:2] for row in rows] == list(combinations(sorted(histograms), 2))
    for port_a, port_b, estimate in rows:
        a, b = histograms[port_a], histograms[port_b]
        assert estimate >= 0
        assert abs(estimate - join_size(a, b)) <= 0.03 * math.sqrt(
            join_size(a, a) * join_size(b, b)
        )


def test_distinct_count_estimates_are_within_error_bound(spark, folder):
    daily_items = connect_duckdb(folder).sql(
        """SELECT port, make_timestamp(epoch_us(received_at))::DATE, list(DISTINCT item)
        FROM stream_items WHERE item IS NOT NULL GROUP BY ALL ORDER BY 1, 2"""
    )
    cumulative_items = defaultdict(set)
    rows = collect_sorted_rows(frequency_jobs.approx_distinct_items(spark, folder))
    for row, (port, day, items) in zip(rows, daily_items.fetchall(), strict=True):
        cumulative_items[port].update(items)
        assert row[:2] == (port, day)
        assert row[2:] == pytest.approx(
            (len(items), len(cumulative_items[port])), rel=0.05, abs=2
        )


def assert_heavy_hitters(rows: list[tuple], histograms: dict[int, Counter]) -> None:
    for port, item, estimate, stream_length in rows:
        freq = histograms[port][item]
        assert stream_length == histograms[port].total()
        assert (
            freq >= stream_length / 400 and abs(estimate - freq) <= stream_length / 400
        )
    for port, freqs in histograms.items():
        required_items = {
            item for item, freq in freqs.most_common(200) if freq >= freqs.total() / 200
        }
        assert required_items <= {row[1] for row in rows if row[0] == port}


def test_heavy_hitters(spark, folder, histograms):
    assert_heavy_hitters(
        collect_sorted_rows(frequency_jobs.heavy_hitters(spark, folder)), histograms
    )


def test_finds_heavy_hitter_at_threshold_among_unique_items(spark):
    item_expr = (
        "CASE WHEN id % 200 = 0 THEN -1 WHEN id % 402 = 1 THEN -2 ELSE id END AS item"
    )
    items_df = spark.range(0, 400_000, 1, 300).selectExpr("1 AS port", item_expr)
    rows = collect_sorted_rows(summaries.find_heavy_hitters(items_df, 0.005, ["port"]))
    assert [(row[1], row[3]) for row in rows] == [(-1, 400_000)]
    assert abs(rows[0][2] - 2000) <= 500


def test_quantiles_are_within_rank_error_bound(spark, folder, histograms):
    rows = collect_sorted_rows(frequency_jobs.item_quantiles(spark, folder))
    assert len(rows) == 7 * len(histograms)
    assert rows == sorted(rows, key=lambda row: (row[0], row[2]))
    for port, percent, item in rows:
        freqs, stream_length = histograms[port], histograms[port].total()
        min_rank = 1 + sum(freq for other, freq in freqs.items() if other < item)
        tolerance = stream_length / 1000 + 1
        assert freqs[item]
        assert (
            min_rank - tolerance
            <= stream_length * percent / 100
            <= min_rank + freqs[item] - 1 + tolerance
        )


def test_quantiles_distinguish_items_beyond_double_precision(spark):
    items_df = spark.range(2**62, 2**62 + 200_000, 1, 16).toDF("item")
    for percent, item in summaries.estimate_item_quantiles(
        items_df, [1, 33, 99]
    ).collect():
        assert abs(item - 2**62 - 2000 * percent) <= 201
