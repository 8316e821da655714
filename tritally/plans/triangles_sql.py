"""DuckDB reference queries for the triangle counting jobs."""

from tritally.plans.common_sql import (
    coefficients,
    graph,
    is_monochromatic,
    slot,
    trials,
)

_NON_NULL_EDGES = (
    "(SELECT * FROM graph_edges WHERE src IS NOT NULL AND dst IS NOT NULL)"
)

EDGE_COUNT = f"SELECT count(*) AS edges FROM {_NON_NULL_EDGES}"

CANONICAL_EDGES = f"WITH {graph()} SELECT src, dst FROM simple"

ADJACENCY_LISTS = f"""
    WITH {graph()}
    SELECT vertex, count(*) AS degree, list(neighbor ORDER BY neighbor) AS neighbors
    FROM arcs GROUP BY vertex"""

COMPACT_EDGE_EXPORT = f"""
    WITH {graph()},
    numbered AS (SELECT vertex, (row_number() OVER (ORDER BY vertex) - 1)::INT AS id FROM degrees)
    SELECT src, dst, x.id AS new_src, y.id AS new_dst
    FROM simple JOIN numbered x ON x.vertex = src JOIN numbered y ON y.vertex = dst"""

COLOR_VERTICES = f"""
    WITH {coefficients(1)}
    SELECT DISTINCT vertex, {slot("vertex", 4)} AS color
    FROM (SELECT unnest([src, dst]) AS vertex FROM {_NON_NULL_EDGES}), hashes"""

MONOCHROME_EDGES = f"""
    WITH {coefficients(1)}
    SELECT {slot("src", 4)} AS color, src, dst
    FROM graph_edges, hashes WHERE color = {slot("dst", 4)}"""

REPLICATE_EDGES = f"""
    WITH {coefficients(1)},
    copies AS (
        SELECT list_sort([{slot("src", 4)}, {slot("dst", 4)}, i::INT]) AS triple, src, dst
        FROM {_NON_NULL_EDGES}, hashes, range(4) third(i))
    SELECT triple[1] AS c1, triple[2] AS c2, triple[3] AS c3, src, dst FROM copies"""

TRIANGLE_COUNT = f"WITH {graph()} SELECT count(*) AS triangles FROM listed"

EXACT_TRIANGLES_BY_COLOR = TRIANGLE_COUNT

TRIANGLE_LISTING = f"WITH {graph()} SELECT v1, v2, v3 FROM listed"

TRIANGLES_PER_COLOR = f"""
    WITH {graph()}, {coefficients(1)},
    found AS (SELECT {slot("v1", 4)} AS color FROM listed, hashes WHERE {is_monochromatic(4)})
    SELECT i::INT AS color, count(found.color) AS triangles
    FROM range(4) palette(i) LEFT JOIN found ON found.color = i GROUP BY i"""

TRIANGLES_PER_COLOR_CLASS = f"""
    WITH {graph()}, {coefficients(5)},
    found AS (
        SELECT j, {slot("src", 4)} AS color, 1 AS edges, 0 AS triangles
        FROM simple, hashes WHERE color = {slot("dst", 4)}
        UNION ALL SELECT j, {slot("v1", 4)}, 0, 1 FROM listed, hashes WHERE {is_monochromatic(4)}
        UNION ALL SELECT j, i::INT, 0, 0 FROM hashes, range(4) palette(i))
    SELECT j AS run, color, sum(edges)::BIGINT AS edges, sum(triangles)::BIGINT AS triangles
    FROM found GROUP BY ALL"""

TRIANGLES_PER_COLOR_TRIPLE = f"""
    WITH {graph()}, {coefficients(1)},
    found AS (
        SELECT list_sort([{slot("v1", 4)}, {slot("v2", 4)}, {slot("v3", 4)}]) AS triple
        FROM listed, hashes),
    triples AS (
        SELECT c1::INT AS c1, c2::INT AS c2, c3::INT AS c3
        FROM range(4) x(c1), range(4) y(c2), range(4) z(c3) WHERE c1 <= c2 AND c2 <= c3)
    SELECT c1, c2, c3, count(triple) AS triangles
    FROM triples LEFT JOIN found ON triple = [c1, c2, c3] GROUP BY ALL"""

APPROX_TRIANGLES_BY_COLOR = f"""
    WITH {graph()}, {coefficients(1)}, {trials(4)} SELECT estimate FROM trials"""

TRIANGLE_TRIALS = (
    f"WITH {graph()}, {coefficients(9)}, {trials(4)} SELECT run, estimate FROM trials"
)

SUMMARIZE_TRIALS = f"""
    WITH {graph()}, {coefficients(8)}, {trials(8)}
    SELECT median(estimate) AS median, avg(estimate) AS mean FROM trials"""

APPROX_VERTEX_TRIANGLES = f"""
    WITH {graph()}, {coefficients(5)},
    found AS (SELECT unnest([v1, v2, v3]) AS corner FROM listed, hashes WHERE {is_monochromatic(4)})
    SELECT vertex, 16 * count(corner) / 5 AS estimate
    FROM degrees LEFT JOIN found ON corner = vertex GROUP BY vertex"""

ADAPTIVE_TRIANGLE_TRIALS = f"""
    WITH {graph()}, {coefficients()}, {trials(8)},
    progress AS (
        SELECT nth::INT AS runs,
            floor(median(estimate) OVER so_far)::BIGINT AS median_estimate,
            avg(estimate) OVER so_far AS mean_estimate,
            stddev_samp(estimate) OVER so_far / sqrt(nth) AS standard_error,
            standard_error <= mean_estimate / 100 AS converged
        FROM trials WINDOW so_far AS (ORDER BY nth))
    SELECT * FROM progress
    WHERE runs >= 5 AND (converged OR runs = (SELECT count(*) FROM hashes))
    ORDER BY runs LIMIT 1"""

TRIANGLE_ACCURACY_GRID = f"""
    WITH {graph()}, {coefficients()},
    usable AS (
        SELECT * FROM triangle_settings
        WHERE colors BETWEEN 1 AND 8191 AND exact_flag IN (0, 1)
            AND runs BETWEEN 1 AND (SELECT count(*) FROM hashes)),
    outcomes AS (
        SELECT setting_id, count(v1) AS exact_triangles,
            if(exact_flag = 1, count(v1),
                count(*) FILTER ({is_monochromatic("colors")}) * colors * colors) AS estimate
        FROM usable JOIN hashes ON nth <= runs LEFT JOIN listed ON true
        GROUP BY setting_id, colors, exact_flag, j)
    SELECT setting_id, exact_triangles, floor(median(estimate))::BIGINT AS median_estimate,
        avg(estimate) AS mean_estimate,
        abs(median_estimate - exact_triangles) / nullif(exact_triangles, 0) AS relative_error
    FROM outcomes GROUP BY setting_id, exact_triangles"""

COLOR_GROUP_SIZES = f"""
    WITH {graph()}, {coefficients(1)},
    choices AS (SELECT DISTINCT colors FROM triangle_settings WHERE colors BETWEEN 1 AND 8191),
    pairs AS (
        SELECT colors, {slot("src", "colors")} AS x, {slot("dst", "colors")} AS y, count(*) AS size
        FROM simple, hashes, choices GROUP BY ALL),
    within AS (
        SELECT colors, sum(size) AS sampled, max(size) AS largest_color
        FROM pairs WHERE x = y GROUP BY colors),
    triples AS (
        SELECT colors, sum(size) AS size FROM (SELECT *, unnest(range(colors)) AS z FROM pairs)
        GROUP BY colors, list_sort([x, y, z]))
    SELECT colors, coalesce(sampled, 0)::BIGINT AS sampled_edges,
        coalesce(largest_color, 0) AS largest_color_edges,
        coalesce(max(size), 0)::BIGINT AS largest_triple_edges
    FROM choices LEFT JOIN within USING (colors) LEFT JOIN triples USING (colors) GROUP BY ALL"""

COPURCHASE_TRIANGLES = f"""
    WITH together AS (
        SELECT x.l_partkey AS src, y.l_partkey AS dst
        FROM lineitem x JOIN lineitem y USING (l_orderkey)),
    {graph("together")}, {coefficients(5)}, {trials(4)}
    SELECT (SELECT count(*) FROM simple) AS edges, (SELECT count(*) FROM listed) AS triangles,
        median(estimate)::BIGINT AS color_estimate
    FROM trials"""
