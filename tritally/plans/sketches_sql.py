"""DuckDB reference queries for the Count Sketch jobs."""

from tritally.plans.common_sql import IN_RANGE_PREDICATE, coefficients, sketch


def _build_sketch_ctes(
    depth: int, keys: str = "", condition: str = "item IS NOT NULL"
) -> str:
    return f"""{coefficients(depth)},
    freqs AS (
        SELECT {keys} item, count(*) AS freq FROM stream_items WHERE {condition} GROUP BY ALL),
    {sketch(keys, 1024)}"""


_EXPERIMENT_CTES = f"""{coefficients()},
    usable AS (
        SELECT * FROM sketch_settings
        WHERE sketch_width >= 1 AND sketch_depth BETWEEN 1 AND (SELECT count(*) FROM hashes)),
    freqs AS (
        SELECT setting_id, sketch_depth, sketch_width, item, count(*) AS freq
        FROM usable JOIN stream_items USING (port)
        WHERE item BETWEEN range_left AND range_right GROUP BY ALL),
    {sketch("setting_id,", "sketch_width", rows="nth <= sketch_depth")}"""

FREQUENCY_REPORT = f"""
    WITH {_build_sketch_ctes(4, "port,", IN_RANGE_PREDICATE)},
    seen AS (SELECT port, count(*) AS items_seen FROM stream_items GROUP BY port)
    SELECT port, items_seen, coalesce(sum(freq), 0)::BIGINT AS items_in_range,
        count(item) AS distinct_items, max(item) AS largest_item,
        sum(pow(freq, 2)) / pow(sum(freq), 2) AS f2_normalized,
        sum(freq_sq_estimate) / pow(sum(freq), 2) AS f2_estimate_normalized
    FROM seen LEFT JOIN estimates USING (port) GROUP BY port, items_seen"""

SKETCH_COORDINATES = (
    f"WITH {_build_sketch_ctes(5)} SELECT item, row_id, col_id, sign FROM readings"
)

COUNT_SKETCH = f"WITH {_build_sketch_ctes(5)} SELECT row_id, col_id, counter FROM cells"

SQUARED_FREQUENCY_ESTIMATES = (
    f"WITH {_build_sketch_ctes(4)} SELECT item, freq_sq_estimate FROM estimates"
)

APPROX_F2 = f"""
    WITH {_build_sketch_ctes(5, condition=IN_RANGE_PREDICATE)}
    SELECT coalesce(sum(freq_sq_estimate), 0) AS f2_estimate,
        f2_estimate / pow(sum(freq), 2) AS f2_estimate_normalized
    FROM estimates"""

SIGNED_FREQUENCY_ESTIMATES = f"""
    WITH {_build_sketch_ctes(5, "port,")}
    SELECT port, item, freq, freq_estimate::BIGINT AS freq_estimate FROM estimates"""

SKETCH_ONLY_F2 = f"""
    WITH {_build_sketch_ctes(5, "port,")},
    lengths AS (SELECT port, sum(freq)::BIGINT AS item_count FROM freqs GROUP BY port),
    squares AS (SELECT port, sum(pow(counter, 2)) AS total FROM cells GROUP BY port, row_id)
    SELECT port, item_count, median(total) AS f2_estimate,
        f2_estimate / pow(item_count, 2) AS f2_estimate_normalized
    FROM lengths JOIN squares USING (port) GROUP BY port, item_count"""

DAILY_SKETCH_MERGE = f"""
    WITH {coefficients(5)},
    dated AS (
        SELECT make_timestamp(epoch_us(received_at))::DATE AS received_date, item
        FROM stream_items WHERE item IS NOT NULL),
    freqs AS (
        SELECT end_date, item, count(*) AS freq
        FROM (SELECT DISTINCT received_date AS end_date FROM dated)
        JOIN dated ON received_date BETWEEN end_date - 2 AND end_date GROUP BY ALL),
    {sketch("end_date,", 1024)}
    SELECT end_date, row_id, col_id, counter FROM cells"""

SKETCH_ACCURACY_GRID = f"""
    WITH {_EXPERIMENT_CTES}
    SELECT setting_id, coalesce(sum(freq), 0)::BIGINT AS items_in_range,
        sum(pow(freq, 2)) / pow(sum(freq), 2) AS f2_normalized,
        coalesce(sum(freq_sq_estimate), 0) AS f2_estimate,
        f2_estimate / pow(sum(freq), 2) AS f2_estimate_normalized
    FROM usable LEFT JOIN estimates USING (setting_id) GROUP BY setting_id"""

TOP_K_SKETCH_ERROR = f"""
    WITH {_EXPERIMENT_CTES}
    SELECT setting_id, item, freq, freq_estimate, abs(freq_estimate - freq) / freq AS relative_error
    FROM estimates JOIN usable USING (setting_id)
    QUALIFY row_number() OVER (PARTITION BY setting_id ORDER BY freq DESC, item) <= top_k"""

SKETCH_PRIME_COMPARISON = f"""
    WITH {coefficients(5)},
    freqs AS (
        SELECT port, prime, item, count(*) AS freq
        FROM stream_items, (VALUES (8191), (22091)) primes(prime)
        WHERE item IS NOT NULL GROUP BY ALL),
    {sketch("port, prime,", 1024, "prime")},
    flagged AS (
        SELECT *, count(*) OVER (PARTITION BY port, prime, (item % prime + prime) % prime) AS alike
        FROM estimates)
    SELECT port, prime, count(*) AS distinct_items, count(*) FILTER (alike > 1) AS aliased_items,
        sum(pow(freq, 2)) AS f2, sum(freq_sq_estimate) AS f2_estimate
    FROM flagged GROUP BY port, prime"""

SKETCH_WIDTH_SEARCH = f"""
    WITH {coefficients(5)},
    freqs AS (
        SELECT port, (1 << power)::INT AS sketch_width, item, freq
        FROM (SELECT port, item, count(*) AS freq FROM stream_items GROUP BY ALL),
            range(4, 14) powers(power)
        WHERE item IS NOT NULL),
    {sketch("port, sketch_width,", "sketch_width")},
    outcomes AS (
        SELECT port, sketch_width, sum(pow(freq, 2)) AS f2, sum(freq_sq_estimate) AS f2_estimate,
            10 * abs(f2_estimate - f2) <= f2 AS target_met
        FROM estimates GROUP BY port, sketch_width)
    SELECT port, sketch_width, target_met, f2, f2_estimate FROM outcomes
    WHERE target_met OR sketch_width = 8192
    QUALIFY sketch_width = min(sketch_width) OVER (PARTITION BY port)"""
