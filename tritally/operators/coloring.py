"""Approximate triangle counts by vertex coloring, and exact counts per color triple.

With ``C`` random colors a triangle is monochromatic with probability ``1 / C^2``, and only one
edge in ``C`` has to be kept to find those triangles. Operators that need one coloring use the
first member of the hash family; the others perform one run per member.

See Pagh and Tsourakakis, "Colorful triangle counting and a MapReduce implementation" (2012).
"""

from collections.abc import Callable, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tritally.functions.hashing import HashFamily
from tritally.functions.numeric import sort_three, total
from tritally.operators.aggregation import (
    get_distinct_groups,
    join_summaries,
    union_by_name,
)
from tritally.operators.graph import (
    drop_incomplete_edges,
    explode_endpoints,
    canonicalize_edges,
)
from tritally.operators.ranked_graph import RankedGraph
from tritally.operators.subgraphs import count_subgraph_triangles
from tritally.operators.triangles import (
    TRIANGLE_VERTEX_COLUMNS,
    list_triangles,
    triangle_count,
)
from tritally.settings import require_positive

METHODS = ("approx", "exact")
COLOR_TRIPLE_COLUMNS = ("c1", "c2", "c3")

# Maximum runs unrolled in a filter. More would make the generated code too large to JIT-compile.
MAX_CODEGEN_RUNS = 12


def _color(vertex_col: str, colors: int, hashes: HashFamily) -> Column:
    require_positive(colors=colors)
    return hashes.slot(hashes.first(), F.col(vertex_col), colors)


def explode_runs(hashes: HashFamily) -> Column:
    """Return a generator column that yields one ``run`` row per hash family member."""
    return F.explode(hashes.members()["j"]).alias("run")


def color_vertices(edges: DataFrame, colors: int, hashes: HashFamily) -> DataFrame:
    """Return ``(vertex, color)`` for every endpoint of a complete edge, including self-loops."""
    vertices = explode_endpoints(drop_incomplete_edges(edges)).distinct()
    return vertices.withColumn("color", _color("vertex", colors, hashes))


def monochrome_edges(edges: DataFrame, colors: int, hashes: HashFamily) -> DataFrame:
    """Return the edges whose endpoints share a color, unchanged, as ``(color, src, dst)``."""
    color = _color("src", colors, hashes)
    monochromatic = drop_incomplete_edges(edges).filter(
        color == _color("dst", colors, hashes)
    )
    return monochromatic.select(color.alias("color"), "src", "dst")


def filter_monochromatic_edges(
    edges: DataFrame, colors: int, hashes: HashFamily
) -> DataFrame:
    """Keep the edges whose endpoints share a color in at least one run.

    The resulting graph contains the monochromatic triangles of every run. It has fewer edges than
    the per-run samples combined, and never more than the input graph.
    """
    require_positive(colors=colors)

    def is_monochromatic(member: Column) -> Column:
        src_color, dst_color = (
            hashes.slot(member, F.col(endpoint), colors) for endpoint in ("src", "dst")
        )
        return src_color == dst_color

    predicates = [
        is_monochromatic(hashes[run:].first())
        for run in range(len(hashes[:MAX_CODEGEN_RUNS]))
    ]
    if len(hashes) > MAX_CODEGEN_RUNS:
        predicates.append(
            F.exists(hashes[MAX_CODEGEN_RUNS:].members(), is_monochromatic)
        )
    return edges.filter(reduce(or_, predicates))


def replicate_edges(edges: DataFrame, colors: int, hashes: HashFamily) -> DataFrame:
    """Replicate each edge to every sorted triple containing its colors: ``(c1, c2, c3, src, dst)``.

    The subgraphs overlap so that all edges of a triangle appear under its own color triple.
    """
    colored = drop_incomplete_edges(edges).withColumns(
        {
            f"{endpoint}_color": _color(endpoint, colors, hashes)
            for endpoint in ("src", "dst")
        }
    )
    replicated = colored.withColumn(
        "third", F.explode(F.sequence(F.lit(0), F.lit(colors - 1)))
    )
    return replicated.select(
        *sort_three(["src_color", "dst_color", "third"], COLOR_TRIPLE_COLUMNS),
        "src",
        "dst",
    )


def explode_color_classes(
    colors: int, hashes: HashFamily
) -> Callable[[DataFrame], DataFrame]:
    """Return a transformation that emits each edge once per run in which it is monochromatic.

    The added ``class`` column is ``colors`` times the run's zero-based position, plus the color.
    """
    member = F.col("_member")
    members = F.explode(hashes.members())
    src_color, dst_color = (
        hashes.slot(member, F.col(endpoint), colors) for endpoint in ("src", "dst")
    )
    class_id = (member["position"].cast("long") * colors + src_color).alias("class")
    return lambda edges: (
        edges.withColumn("_member", members)
        .filter(src_color == dst_color)
        .select(*edges.columns, class_id)
    )


def _compute_partial_class_counts(
    edges: DataFrame, colors: int, hashes: HashFamily, by: Sequence[str] = ()
) -> DataFrame:
    """Return partial counts ``(by..., run, color, edges, triangles)`` for classes with edges."""
    require_positive(colors=colors)
    assign_classes = explode_color_classes(colors, hashes)
    partition_key = F.col("class") + F.hash(F.lit(0), *by)
    return count_subgraph_triangles(
        edges, [*by, "class"], assign_classes, partition_key
    ).select(
        *by,
        hashes.members()["j"][F.expr(f"int(class DIV {colors})")].alias("run"),
        F.expr(f"int(class % {colors}) AS color"),
        "edges",
        "triangles",
    )


def count_triangles_per_class(
    edges: DataFrame, colors: int, hashes: HashFamily
) -> DataFrame:
    """Count distinct edges and triangles per color class: ``(run, color, edges, triangles)``."""
    partial_counts = _compute_partial_class_counts(edges, colors, hashes)
    all_classes = edges.sparkSession.range(colors).select(
        explode_runs(hashes), F.expr("int(id) AS color")
    )
    sums = (total(name).alias(name) for name in ("edges", "triangles"))
    return (
        union_by_name([all_classes, partial_counts]).groupBy("run", "color").agg(*sums)
    )


def count_triangles_per_color(
    edges: DataFrame, colors: int, hashes: HashFamily
) -> DataFrame:
    """Count monochromatic triangles per color, including zero counts: ``(color, triangles)``."""
    return count_triangles_per_class(edges, colors, hashes[:1]).select(
        "color", "triangles"
    )


def _count_observed_triples(
    edges: DataFrame, colors: int, hashes: HashFamily
) -> DataFrame:
    require_positive(colors=colors)
    return aggregate_by_color_triple(
        RankedGraph(edges, min_colors=colors).corners(), colors, hashes
    )


def aggregate_by_color_triple(
    triangles: DataFrame, colors: int, hashes: HashFamily
) -> DataFrame:
    """Return ``(c1, c2, c3, triangles)`` for each sorted color triple that has a triangle.

    Triangles ``(low, one, other)`` are aggregated map-side, so only partial counts are shuffled.
    """
    vertex_cols = ("low", "one", "other")
    colored = triangles.withColumns(
        {name: _color(name, colors, hashes) for name in vertex_cols}
    )
    triples = colored.groupBy(*sort_three(vertex_cols, COLOR_TRIPLE_COLUMNS))
    return triples.agg(F.count("*").alias("triangles"))


def count_triangles_per_color_triple(
    edges: DataFrame, colors: int, hashes: HashFamily
) -> DataFrame:
    """Count triangles per sorted color triple, including zero counts: ``(c1, c2, c3, triangles)``.

    Triangles are aggregated by color map-side. This gives the counts for the subgraphs of
    ``replicate_edges`` without shuffling ``colors`` copies of the graph.
    """
    observed_counts = _count_observed_triples(edges, colors, hashes)
    all_triples = (
        edges.sparkSession.range(colors)
        .selectExpr("int(id) AS c1")
        .selectExpr("*", f"explode(sequence(c1, {colors - 1})) AS c2")
        .selectExpr("*", f"explode(sequence(c2, {colors - 1})) AS c3")
    )
    return join_summaries([all_triples, observed_counts], COLOR_TRIPLE_COLUMNS).fillna(
        {"triangles": 0}
    )


def count_exact_triangles_by_color(
    edges: DataFrame, colors: int, hashes: HashFamily
) -> DataFrame:
    """Sum the counts of all color triples, which is exact for any coloring: ``(triangles)``."""
    return _count_observed_triples(edges, colors, hashes).agg(
        total("triangles").alias("triangles")
    )


def triangle_trials(
    edges: DataFrame,
    colors: int,
    hashes: HashFamily,
    by: Sequence[str] = (),
    method: str = "approx",
) -> DataFrame:
    """Return one triangle count estimate per run, including zeros: ``(by..., run, estimate)``.

    All runs share one scan and one shuffle, each sampling one edge in ``colors``. Exact runs all
    give the same result, so the count is computed once.
    """
    require_positive(colors=colors)
    if method not in METHODS:
        raise ValueError(f"method must be one of {METHODS}, got {method!r}")
    if method == "exact":
        exact_counts = triangle_count(edges, by, min_colors=colors)
        return exact_counts.select(
            *by, explode_runs(hashes), F.col("triangles").alias("estimate")
        )
    partial_counts = _compute_partial_class_counts(edges, colors, hashes, by)
    runs = get_distinct_groups(edges, by).select(*by, explode_runs(hashes))
    estimate = (total("triangles") * colors**2).alias("estimate")
    return union_by_name([runs, partial_counts]).groupBy(*by, "run").agg(estimate)


def approx_triangles_by_color(
    edges: DataFrame, colors: int, hashes: HashFamily, by: Sequence[str] = ()
) -> DataFrame:
    """Return the median estimate across runs, rounded down: ``(by..., estimate)``."""
    summary = summarize_trials(
        triangle_trials(edges, colors, hashes, by), "estimate", by
    )
    return summary.select(*by, F.floor("median").alias("estimate"))


def summarize_trials(
    trials: DataFrame, column: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the exact median and the mean of a column across runs: ``(by..., median, mean)``."""
    return trials.groupBy(*by).agg(
        F.median(column).alias("median"), F.avg(column).alias("mean")
    )


def explode_monochromatic_colorings(
    df: DataFrame,
    vertex_cols: Sequence[str],
    hashes: HashFamily,
    runs_by_colors: dict[int, int],
) -> DataFrame:
    """Emit each row once per coloring that assigns the same ``color`` to all ``vertex_cols``.

    ``runs_by_colors`` maps each number of colors to how many leading hash family members to use.
    The added columns ``colors`` and ``position`` (zero-based) identify the coloring.
    """
    max_runs = max(runs_by_colors.values())
    color_count_lists = (
        ", ".join(
            str(colors) for colors, runs in runs_by_colors.items() if position < runs
        )
        for position in range(max_runs)
    )
    arrays_sql = ", ".join(
        f"array({color_counts})" for color_counts in color_count_lists
    )
    member = F.col("_member")
    hash_codes = {
        f"_{name}_code": hashes.code(member, F.col(name)) for name in vertex_cols
    }
    first_color, *other_colors = (F.pmod(code_col, "colors") for code_col in hash_codes)
    colored = (
        df.withColumn("_member", F.explode(hashes[:max_runs].members()))
        .withColumns(hash_codes | {"position": member["position"]})
        .withColumn("colors", F.expr(f"explode(array({arrays_sql})[position])"))
    )
    for other_color in other_colors:
        colored = colored.filter(first_color == other_color)
    return colored.select(*df.columns, "colors", "position", first_color.alias("color"))


def explode_monochromatic_runs(
    triangles: DataFrame, colors: int, hashes: HashFamily
) -> DataFrame:
    """Emit each triangle ``(v1, v2, v3)`` once per ``run`` in which it is monochromatic."""
    monochromatic = explode_monochromatic_colorings(
        triangles, TRIANGLE_VERTEX_COLUMNS, hashes, {colors: len(hashes)}
    )
    return monochromatic.select(
        *triangles.columns, hashes.members()["j"][F.col("position")].alias("run")
    )


def count_monochromatic_triangles(
    triangles: DataFrame, hashes: HashFamily, runs_by_colors: dict[int, int]
) -> DataFrame:
    """Count monochromatic triangles per coloring in one pass: ``(colors, position, triangles)``.

    When the exact count is needed anyway, this is much cheaper than sampling edges. Colorings
    with no monochromatic triangles are omitted.
    """
    monochromatic = explode_monochromatic_colorings(
        triangles, TRIANGLE_VERTEX_COLUMNS, hashes, runs_by_colors
    )
    return monochromatic.groupBy("colors", "position").agg(
        F.count("*").alias("triangles")
    )


def estimate_vertex_triangles(
    edges: DataFrame, colors: int, hashes: HashFamily
) -> DataFrame:
    """Estimate each vertex's triangle count as the mean across runs: ``(vertex, estimate)``."""
    canonical = canonicalize_edges(edges)
    monochromatic = explode_monochromatic_runs(
        list_triangles(filter_monochromatic_edges(canonical, colors, hashes)),
        colors,
        hashes,
    )
    triangle_vertices = monochromatic.selectExpr(
        "explode(array(v1, v2, v3)) AS vertex", "1 AS found"
    )
    estimate = total("found") * colors**2 / len(hashes)
    return (
        union_by_name([explode_endpoints(canonical), triangle_vertices])
        .groupBy("vertex")
        .agg(estimate.alias("estimate"))
    )
