"""DuckDB reference queries for the edge file jobs."""

from tritally.plans.common_sql import (
    coefficients,
    try_cast_bigint,
    is_integer,
    is_monochromatic,
)

_PARSED_LINES_CTES = f"""
    fields AS (
        SELECT *, split_part(raw_line, ',', 1) AS field1, split_part(raw_line, ',', 2) AS field2
        FROM edge_lines),
    parsed AS (
        SELECT *, {try_cast_bigint("field1")} AS src, {try_cast_bigint("field2")} AS dst,
            src IS NOT NULL AND dst IS NOT NULL AS valid
        FROM fields)"""

_GRAPH_CTES = f"""{_PARSED_LINES_CTES},
    sizes AS (
        SELECT dataset, count(*) FILTER (valid) AS edges, count(*) FILTER (NOT valid) AS bad_lines
        FROM parsed GROUP BY dataset),
    simple AS (
        SELECT DISTINCT dataset, least(src, dst) AS src, greatest(src, dst) AS dst
        FROM parsed WHERE src <> dst),
    listed AS (
        SELECT x.dataset, x.src AS v1, x.dst AS v2, y.dst AS v3
        FROM simple x
        JOIN simple y ON y.dataset = x.dataset AND y.src = x.dst
        SEMI JOIN simple z ON z.dataset = x.dataset AND z.src = x.src AND z.dst = y.dst)"""

TRIANGLE_COUNT_REPORT_APPROX = f"""
    WITH {_GRAPH_CTES}, {coefficients(6)},
    trials AS (
        SELECT dataset, edges, bad_lines, 49 * count(*) FILTER ({is_monochromatic(7)}) AS estimate
        FROM sizes JOIN hashes ON true LEFT JOIN listed USING (dataset)
        GROUP BY dataset, edges, bad_lines, j)
    SELECT dataset, edges, bad_lines, 7 AS colors, 6 AS runs, 'approx' AS method,
        floor(median(estimate))::BIGINT AS triangles
    FROM trials GROUP BY dataset, edges, bad_lines"""

TRIANGLE_COUNT_REPORT_EXACT = f"""
    WITH {_GRAPH_CTES}
    SELECT dataset, edges, bad_lines, 4 AS colors, 3 AS runs, 'exact' AS method,
        count(v1) AS triangles
    FROM sizes LEFT JOIN listed USING (dataset) GROUP BY dataset, edges, bad_lines"""

EDGE_FILE_LOAD = (
    f"WITH {_PARSED_LINES_CTES} SELECT dataset, src, dst FROM parsed WHERE valid"
)

EDGE_FILE_VALIDATION = f"""
    WITH {_PARSED_LINES_CTES},
    verdicts AS (
        SELECT dataset, CASE
            WHEN raw_line IS NULL OR trim(raw_line, ' ' || chr(9)) = '' THEN 'blank'
            WHEN NOT contains(raw_line, ',') THEN 'one_field'
            WHEN NOT ({is_integer("field1")} AND {is_integer("field2")}) THEN 'not_integer'
            WHEN NOT valid THEN 'overflow'
            WHEN src = dst THEN 'loop'
            WHEN 1 = row_number() OVER (PARTITION BY dataset, least(src, dst), greatest(src, dst))
                THEN 'ok'
            ELSE 'repeat' END AS verdict
        FROM parsed)
    SELECT dataset, verdict, count(*) AS line_count FROM verdicts GROUP BY ALL"""
