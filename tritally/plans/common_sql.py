"""Shared SQL fragments for the jobs' DuckDB reference queries.

The queries favor clarity over speed, and share no logic with the operators.
"""

from tritally.plans.defaults import RANGE_MIN, RANGE_MAX

IN_RANGE_PREDICATE = f"item BETWEEN {RANGE_MIN} AND {RANGE_MAX}"


def coefficients(limit: int | str = "ALL") -> str:
    """Build the ``hashes`` CTE: the first coefficient rows by ``j``, numbered from 1 in ``nth``."""
    return f"""hashes AS (
        SELECT *, row_number() OVER (ORDER BY j) AS nth
        FROM hash_coefficients ORDER BY j LIMIT {limit})"""


def slot(value: str, num_slots: int | str, prime: int | str = 8191) -> str:
    """Build SQL that hashes a value to a color or sketch column, using the coefficients in scope."""
    return f"(((a * {value}::HUGEINT + b) % {prime} + {prime}) % {prime} % {num_slots})::INT"


def sign(value: str, prime: int | str = 8191) -> str:
    """Build SQL that hashes a value to +1 or -1, using the coefficients in scope."""
    return f"(2 * (((c * {value}::HUGEINT + d) % {prime} + {prime}) % {prime} % 2) - 1)::INT"


def is_monochromatic(colors: int | str) -> str:
    """Build a predicate that checks whether ``v1``, ``v2`` and ``v3`` have the same color."""
    color1, color2, color3 = (slot(vertex, colors) for vertex in ("v1", "v2", "v3"))
    return f"({color1} = {color2} AND {color1} = {color3})"


def is_integer(text: str) -> str:
    """Build a predicate that checks whether a string is an integer literal of any size."""
    return f"regexp_full_match(trim({text}, ' ' || chr(9)), '[+-]?[0-9]+')"


def try_cast_bigint(text: str) -> str:
    """Build SQL that parses a string as a 64-bit integer, or yields null if it is invalid."""
    return f"CASE WHEN {is_integer(text)} THEN try_cast(trim({text}, ' ' || chr(9)) AS BIGINT) END"


def graph(source: str = "graph_edges") -> str:
    """Build a graph's ``simple``, ``arcs``, ``degrees``, ``listed`` and ``per_vertex`` CTEs."""
    return f"""
    simple AS (
        SELECT DISTINCT least(src, dst) AS src, greatest(src, dst) AS dst
        FROM {source} WHERE src <> dst),
    arcs AS (
        SELECT src AS vertex, dst AS neighbor FROM simple UNION ALL SELECT dst, src FROM simple),
    degrees AS (SELECT vertex, count(*) AS degree FROM arcs GROUP BY vertex),
    listed AS (
        SELECT x.src AS v1, x.dst AS v2, y.dst AS v3
        FROM simple x
        JOIN simple y ON y.src = x.dst
        SEMI JOIN simple z ON z.src = x.src AND z.dst = y.dst),
    per_vertex AS (
        SELECT vertex, degree, count(corner) AS triangles,
            if(degree > 1, 2 * count(corner) / (degree * (degree - 1)), 0) AS clustering
        FROM degrees
        LEFT JOIN (SELECT unnest([v1, v2, v3]) AS corner FROM listed) ON corner = vertex
        GROUP BY vertex, degree)"""


def trials(colors: int) -> str:
    """Build the ``trials`` CTE: one coloring estimate per row of ``hashes``."""
    return f"""trials AS (
        SELECT j AS run, nth, {colors**2} * count(*) FILTER ({is_monochromatic(colors)}) AS estimate
        FROM hashes LEFT JOIN listed ON true GROUP BY j, nth)"""


def sketch(
    keys: str, width: int | str, prime: int | str = 8191, rows: str = "true"
) -> str:
    """Build the ``readings``, ``cells`` and ``estimates`` CTEs from the histogram ``freqs``.

    ``keys`` lists the grouping columns that identify a sketch, each followed by a comma.
    """
    return f"""
    readings AS (
        SELECT {keys} item, freq, j AS row_id, {slot("item", width, prime)} AS col_id,
            {sign("item", prime)} AS sign,
            (sum(sign * freq) OVER (PARTITION BY {keys} row_id, col_id))::BIGINT AS counter
        FROM freqs JOIN hashes ON {rows}),
    cells AS (SELECT DISTINCT {keys} row_id, col_id, counter FROM readings),
    estimates AS (
        SELECT {keys} item, freq, median(sign * counter) AS freq_estimate,
            median(counter::DOUBLE * counter) AS freq_sq_estimate
        FROM readings GROUP BY ALL)"""
