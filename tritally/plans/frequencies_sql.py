"""DuckDB reference queries for the exact frequency jobs."""

from tritally.plans.common_sql import IN_RANGE_PREDICATE

_FROM_ITEMS_IN_RANGE = f"FROM stream_items WHERE {IN_RANGE_PREDICATE}"

FILTER_RANGE = f"SELECT record_id, port, item {_FROM_ITEMS_IN_RANGE}"

ITEM_FREQUENCIES = """
    SELECT item, count(*) AS freq FROM stream_items WHERE item IS NOT NULL GROUP BY item"""

STREAM_LENGTH = "SELECT port, count(*) AS items_seen FROM stream_items GROUP BY port"

ITEMS_IN_RANGE = (
    f"SELECT port, count(*) AS items_in_range {_FROM_ITEMS_IN_RANGE} GROUP BY port"
)

DISTINCT_ITEMS = f"SELECT port, count(DISTINCT item) AS distinct_items {_FROM_ITEMS_IN_RANGE} GROUP BY port"

LARGEST_ITEM = (
    f"SELECT port, max(item) AS largest_item {_FROM_ITEMS_IN_RANGE} GROUP BY port"
)

EXACT_F2 = f"""
    SELECT port, sum(freq::DOUBLE * freq) AS f2, f2 / pow(sum(freq), 2) AS f2_normalized
    FROM (SELECT port, count(*) AS freq {_FROM_ITEMS_IN_RANGE} GROUP BY port, item) GROUP BY port"""

FREQUENCY_MOMENTS_BY_RANGE = """
    WITH freqs AS (SELECT port, item, count(*) AS freq FROM stream_items GROUP BY ALL),
    matched AS (
        SELECT *, item BETWEEN range_left AND range_right AS kept
        FROM sketch_settings LEFT JOIN freqs USING (port))
    SELECT setting_id, coalesce(sum(freq), 0)::BIGINT AS items_seen,
        coalesce(sum(freq) FILTER (kept), 0)::BIGINT AS items_in_range,
        count(*) FILTER (kept) AS distinct_items, max(item) FILTER (kept) AS largest_item,
        coalesce(sum(freq::DOUBLE * freq) FILTER (kept), 0) AS f2,
        f2 / pow(nullif(items_in_range, 0), 2) AS f2_normalized
    FROM matched GROUP BY setting_id"""

FREQUENCY_SPECTRUM = """
    WITH freqs AS (
        SELECT port, count(*) AS freq FROM stream_items WHERE item IS NOT NULL GROUP BY port, item)
    SELECT port, freq, count(*) AS distinct_items,
        sum(pow(freq, 2)) / sum(sum(pow(freq, 2))) OVER (PARTITION BY port) AS f2_share
    FROM freqs GROUP BY port, freq"""

HEAVY_CHANGERS = """
    WITH daily AS (
        SELECT make_timestamp(epoch_us(received_at))::DATE AS received_date, item, count(*) AS freq
        FROM stream_items WHERE item IS NOT NULL GROUP BY ALL),
    before AS (SELECT received_date + 1 AS received_date, item, freq AS earlier FROM daily),
    changes AS (
        SELECT received_date, item, coalesce(freq, 0) - coalesce(earlier, 0) AS change_estimate
        FROM daily FULL JOIN before USING (received_date, item)
        WHERE received_date IN (
            SELECT received_date FROM daily INTERSECT SELECT received_date FROM before))
    SELECT * FROM changes WHERE change_estimate <> 0
    QUALIFY 100 * pow(change_estimate, 2)
        >= sum(pow(change_estimate, 2)) OVER (PARTITION BY received_date)"""

STREAM_DELIVERY_AUDIT = """
    WITH dated AS (
        SELECT *, make_timestamp(epoch_us(received_at))::DATE AS received_date FROM stream_items),
    counts AS (
        SELECT port, received_date, count(DISTINCT record_id) AS records,
            count(*) - records AS redeliveries,
            count(DISTINCT record_id) FILTER (item IS NULL) AS unreadable_records,
            count(DISTINCT record_id) FILTER (sent_at IS NULL) AS undated_records,
            count(DISTINCT record_id) FILTER (received_at > sent_at + INTERVAL 1 HOUR)
                AS late_records
        FROM dated GROUP BY port, received_date),
    gaps AS (
        SELECT port, received_date, max(gap) / 1e6 AS longest_gap_seconds
        FROM (
            SELECT *, moment - lag(moment) OVER (PARTITION BY port ORDER BY moment) AS gap
            FROM (SELECT DISTINCT port, received_date, epoch_us(received_at) AS moment FROM dated))
        GROUP BY ALL),
    inflation AS (
        SELECT port, received_date, sum(every * every) / sum(once * once) AS f2_inflation
        FROM (
            SELECT port, received_date, item, count(*) AS every, count(DISTINCT record_id) AS once
            FROM dated WHERE item IS NOT NULL GROUP BY ALL)
        GROUP BY ALL)
    SELECT * FROM counts
    JOIN gaps USING (port, received_date) LEFT JOIN inflation USING (port, received_date)"""
