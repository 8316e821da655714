"""DuckDB reference queries for the graph structure jobs."""

from tritally.plans.common_sql import coefficients, graph, sketch, trials

GRAPH_PROFILE = f"""
    WITH {graph()},
    dirt AS (
        SELECT count(*) AS input_rows, count(*) FILTER (src IS NULL OR dst IS NULL) AS null_rows,
            count(*) FILTER (src = dst) AS loop_rows,
            count(*) FILTER (src <> dst) - (SELECT count(*) FROM simple) AS repeat_rows,
            (SELECT count(*) FROM simple) AS simple_edges
        FROM graph_edges),
    shape AS (
        SELECT count(*) AS vertices, coalesce(max(degree), 0) AS max_degree,
            coalesce(sum(degree * (degree - 1) // 2), 0)::BIGINT AS wedges,
            (SELECT count(*) FROM listed) AS triangles
        FROM degrees)
    SELECT *, 3 * triangles / nullif(wedges, 0) AS transitivity FROM dirt, shape"""

VERTEX_CLUSTERING = f"WITH {graph()} SELECT * FROM per_vertex"

EDGE_TRIANGLE_SUPPORT = f"""
    WITH {graph()},
    sides AS (SELECT unnest([v1, v1, v2]) AS low, unnest([v2, v3, v3]) AS high FROM listed),
    supported AS (
        SELECT src, dst, count(low) AS support
        FROM simple LEFT JOIN sides ON low = src AND high = dst GROUP BY ALL)
    SELECT src, dst, support,
        coalesce(support / nullif(x.degree + y.degree - 2 - support, 0), 0) AS overlap
    FROM supported JOIN degrees x ON x.vertex = src JOIN degrees y ON y.vertex = dst"""

CLUSTERING_BY_DEGREE = f"""
    WITH {graph()}
    SELECT degree, count(*) AS vertices, sum(triangles)::BIGINT AS triangle_corners,
        avg(clustering) AS mean_clustering
    FROM per_vertex GROUP BY degree"""

SKETCHED_TRANSITIVITY = f"""
    WITH {graph()}, {coefficients(5)}, {trials(4)},
    freqs AS (SELECT vertex AS item, degree AS freq FROM degrees), {sketch("", 1024)},
    squares AS (SELECT sum(counter::DOUBLE * counter) AS total FROM cells GROUP BY row_id),
    parts AS (
        SELECT (SELECT count(*) FROM simple) AS edges,
            (SELECT coalesce(median(total), 0) FROM squares) AS moment,
            (SELECT median(estimate)::BIGINT FROM trials) AS triangle_estimate)
    SELECT edges, moment / 2 - edges AS wedge_estimate, triangle_estimate,
        if(wedge_estimate > 0, 3 * triangle_estimate / wedge_estimate, NULL)
            AS transitivity_estimate
    FROM parts"""

DEGREE_TRIANGLE_OUTLIERS = f"""
    WITH {graph()},
    line AS (
        SELECT if(min(degree) < max(degree), regr_slope(ln(triangles + 1), ln(degree)), 0) AS slope,
            avg(ln(triangles + 1)) - slope * avg(ln(degree)) AS intercept
        FROM per_vertex)
    SELECT vertex, degree, triangles, exp(intercept) * pow(degree, slope) AS expected,
        (triangles + 1) / expected AS ratio
    FROM per_vertex, line"""

PAIR_COMMON_NEIGHBORS = f"""
    WITH {graph()},
    lists AS (SELECT vertex, list(neighbor) AS neighbors FROM arcs GROUP BY vertex)
    SELECT pair_id, coalesce(len(list_intersect(x.neighbors, y.neighbors)), 0) AS common_neighbors,
        coalesce(list_contains(x.neighbors, dst), false) AS is_edge
    FROM link_labels LEFT JOIN lists x ON x.vertex = src LEFT JOIN lists y ON y.vertex = dst
    WHERE src <> dst"""

TRIANGLE_CLOSING_SUGGESTIONS = f"""
    WITH {graph()},
    shared AS (
        SELECT x.neighbor AS src, y.neighbor AS dst, count(*) AS common_neighbors
        FROM arcs x JOIN arcs y ON x.vertex = y.vertex AND x.neighbor < y.neighbor
        GROUP BY ALL HAVING count(*) >= 10)
    SELECT * FROM shared ANTI JOIN simple USING (src, dst)"""

# All ingested edge records, including duplicates. The initial graph has a null batch_id.
DELIVERED_EDGES = """
    delivered AS (
        SELECT batch_id, least(src, dst) AS src, greatest(src, dst) AS dst
        FROM (SELECT * FROM graph_edges UNION ALL BY NAME SELECT * FROM edge_arrivals)
        WHERE src <> dst)"""

# The triangles of the final graph, each with the batch that completed it.
DATED_TRIANGLES = """
    dated AS (
        SELECT src, dst, if(bool_or(batch_id IS NULL), NULL, min(batch_id)) AS since
        FROM delivered GROUP BY ALL),
    dated_triangles AS (
        SELECT v1, v2, v3, greatest(x.since, y.since, z.since) AS since
        FROM listed
        JOIN dated x ON x.src = v1 AND x.dst = v2
        JOIN dated y ON y.src = v1 AND y.dst = v3
        JOIN dated z ON z.src = v2 AND z.dst = v3)"""

EDGE_TABLE_MERGE = f"""
    WITH {DELIVERED_EDGES}
    SELECT src, dst, count(*) AS copies, bool_and(batch_id IS NOT NULL) AS is_new,
        max(batch_id) AS last_batch
    FROM delivered GROUP BY src, dst"""

VERTEX_TRIANGLES_UPSERT = f"""
    WITH {DELIVERED_EDGES}, {graph("delivered")}, {DATED_TRIANGLES},
    corners AS (SELECT unnest([v1, v2, v3]) AS corner, since FROM dated_triangles)
    SELECT vertex, count(corner) FILTER (since IS NULL) AS triangles_before,
        count(corner) AS triangles_after
    FROM degrees LEFT JOIN corners ON corner = vertex GROUP BY vertex"""

FAKE_VERTEX_PURGE = f"""
    WITH fakes AS (SELECT vertex_id FROM vertex_labels WHERE is_fake),
    honest AS (FROM graph_edges WHERE src NOT IN (FROM fakes) AND dst NOT IN (FROM fakes)),
    earlier AS (WITH {graph()} FROM per_vertex),
    later AS (WITH {graph("honest")} FROM per_vertex)
    SELECT vertex, coalesce(later.degree, 0) AS degree, coalesce(later.triangles, 0) AS triangles,
        earlier.degree - coalesce(later.degree, 0) AS lost_edges,
        earlier.triangles - coalesce(later.triangles, 0) AS lost_triangles
    FROM earlier LEFT JOIN later USING (vertex) WHERE vertex NOT IN (FROM fakes)"""
