"""DuckDB reference queries for the final results of the streaming jobs."""

from tritally.plans.common_sql import (
    IN_RANGE_PREDICATE,
    coefficients,
    graph,
    try_cast_bigint,
    is_monochromatic,
    sketch,
)
from tritally.plans.structure_sql import DATED_TRIANGLES, DELIVERED_EDGES

_LINES = f"""
    parsed AS (SELECT line_id, batch_id, {try_cast_bigint("raw_line")} AS item FROM stream_lines),
    batches AS (
        SELECT batch_id, count(*) AS batch_size,
            (sum(count(*)) OVER (ORDER BY batch_id))::BIGINT AS items_seen
        FROM stream_lines GROUP BY batch_id)"""

_GROWING_GRAPH = f"""{DELIVERED_EDGES}, {graph("delivered")}, {DATED_TRIANGLES},
    batches AS (SELECT DISTINCT batch_id FROM edge_arrivals)"""

STREAM_FREQUENCY_REPORT = f"""
    WITH {_LINES}, {coefficients(5)},
    admitted AS (
        SELECT item FROM parsed JOIN batches USING (batch_id)
        WHERE items_seen - batch_size < 10000000),
    freqs AS (SELECT item, count(*) AS freq FROM admitted WHERE {IN_RANGE_PREDICATE} GROUP BY item),
    {sketch("", 1024)}
    SELECT (SELECT count(*) FROM admitted) AS items_seen,
        coalesce(sum(freq), 0)::BIGINT AS items_in_range,
        count(item) AS distinct_items, max(item) AS largest_item,
        sum(pow(freq, 2)) / pow(sum(freq), 2) AS f2_normalized,
        sum(freq_sq_estimate) / pow(sum(freq), 2) AS f2_estimate_normalized
    FROM estimates"""

STREAM_BATCH_ADMISSION = f"""
    WITH {_LINES}
    SELECT * FROM batches
    WHERE items_seen - batch_size < (SELECT (count(*) + 1) // 2 FROM stream_lines)"""

STREAM_REPLAY_DELIVERIES = f"""
    WITH admitted AS ({STREAM_BATCH_ADMISSION}),
    quarter AS (SELECT ((count(*) + 1) // 2 + 3) // 4 AS size FROM stream_lines)
    SELECT row_number() OVER (ORDER BY min(batch_id)) - 1 AS delivery,
        min(batch_id) AS first_batch, max(batch_id) AS last_batch, count(*) AS batches,
        sum(batch_size)::BIGINT AS lines, max(items_seen) AS items_seen
    FROM admitted, quarter GROUP BY (items_seen - batch_size) // size"""

ITEM_STREAM_INGEST = (
    f"WITH {_LINES} SELECT DISTINCT * FROM parsed WHERE item IS NOT NULL"
)

RUNNING_FREQUENCIES = f"""
    WITH {_LINES} SELECT item, count(*) AS freq FROM parsed WHERE {IN_RANGE_PREDICATE} GROUP BY item"""

RUNNING_COUNT_SKETCH = f"""
    WITH {coefficients(5)}, freqs AS ({RUNNING_FREQUENCIES}), {sketch("", 1024)}
    SELECT row_id, col_id, counter FROM cells"""

RUNNING_MOMENTS = f"""
    WITH {_LINES},
    so_far AS (
        SELECT batches.batch_id, item, count(*) AS freq
        FROM batches JOIN parsed ON parsed.batch_id <= batches.batch_id
        WHERE {IN_RANGE_PREDICATE} GROUP BY ALL)
    SELECT batch_id, items_seen, coalesce(sum(freq), 0)::BIGINT AS items_in_range,
        count(item) AS distinct_items, max(item) AS largest_item,
        sum(pow(freq, 2)) / pow(sum(freq), 2) AS f2_normalized
    FROM batches LEFT JOIN so_far USING (batch_id) GROUP BY batch_id, items_seen"""

HISTOGRAM_UPSERT_RESTART = f"""
    WITH {_LINES},
    counted AS (
        SELECT DISTINCT record_id, item FROM stream_items
        UNION ALL BY NAME SELECT DISTINCT * FROM parsed)
    SELECT item, count(*) AS freq, max(batch_id) AS last_batch
    FROM counted WHERE item IS NOT NULL GROUP BY item"""

STREAM_TOP_ITEMS = """
    WITH freqs AS (
        SELECT port, item, count(*) AS freq FROM stream_items WHERE item IS NOT NULL GROUP BY ALL)
    SELECT port, (row_number() OVER (PARTITION BY port ORDER BY freq DESC, item))::INT AS place,
        item, freq, freq / sum(freq) OVER (PARTITION BY port) AS share
    FROM freqs QUALIFY place <= 20"""

HOURLY_STREAM_MOMENTS = """
    WITH records AS (
        SELECT DISTINCT record_id, port, item,
            date_trunc('hour', make_timestamp(epoch_us(sent_at))) AS hour_start
        FROM stream_items WHERE item IS NOT NULL AND received_at <= sent_at + INTERVAL 1 HOUR),
    freqs AS (SELECT port, hour_start, item, count(*) AS freq FROM records GROUP BY ALL)
    SELECT port, hour_start, sum(freq)::BIGINT AS item_count, count(*) AS distinct_items,
        sum(pow(freq, 2)) / pow(sum(freq), 2) AS f2_normalized
    FROM freqs GROUP BY port, hour_start"""

SLIDING_SKETCH_F2 = f"""
    WITH {coefficients(5)},
    freqs AS (
        SELECT time_bucket(INTERVAL 3 HOUR, make_timestamp(epoch_us(received_at))) - to_hours(back)
            AS window_start, item, count(*) AS freq
        FROM stream_items, (VALUES (0), (3)) shifts(back) WHERE item IS NOT NULL GROUP BY ALL),
    {sketch("window_start,", 256)},
    lengths AS (SELECT window_start, sum(freq)::BIGINT AS item_count FROM freqs GROUP BY ALL),
    squares AS (SELECT window_start, row_id, sum(pow(counter, 2)) AS total FROM cells GROUP BY ALL)
    SELECT window_start, item_count, median(total) / pow(item_count, 2) AS f2_estimate_normalized
    FROM lengths JOIN squares USING (window_start) GROUP BY window_start, item_count"""

STREAM_TRIANGLE_COUNT = f"""
    WITH {_GROWING_GRAPH}
    SELECT batch_id,
        (SELECT count(*) FROM dated WHERE since IS NULL OR since <= batch_id) AS edges,
        count(v1) FILTER (since IS NULL OR since <= batch_id) AS triangles,
        count(v1) FILTER (since = batch_id) AS new_triangles
    FROM batches LEFT JOIN dated_triangles ON true GROUP BY batch_id"""

STREAM_TRIANGLE_ESTIMATE = f"""
    WITH {_GROWING_GRAPH}, {coefficients(3)},
    found AS (SELECT j, v1, since FROM dated_triangles, hashes WHERE {is_monochromatic(8)}),
    runs AS (
        SELECT batch_id, 64 * count(v1) FILTER (since IS NULL OR since <= batch_id) AS estimate
        FROM batches JOIN hashes ON true LEFT JOIN found USING (j) GROUP BY batch_id, j)
    SELECT batch_id, median(estimate)::BIGINT AS estimate FROM runs GROUP BY batch_id"""
