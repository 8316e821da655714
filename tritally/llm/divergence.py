"""Audit how term distributions differ between the sources of a corpus.

The audit identifies near-identical and outlier sources, and the terms that drive the differences.
It uses the chi-squared divergence of smoothed term frequencies, computed in integer arithmetic so
that results do not depend on summation order.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tritally.functions.numeric import total
from tritally.llm.frames import valid_utf8_or_empty
from tritally.llm.term_counts import count_terms
from tritally.operators.aggregation import union_by_name, get_top_n_per_group
from tritally.operators.joins import SkewAwareLookup
from tritally.settings import require_positive
from tritally.sources.scratch import materialize

# Fixed-point scale: shares are stored in billionths, so a squared share still fits in 64 bits.
SCALE = 1_000_000_000

# Approximate tile and slice sizes. Each cell compares two tiles of sources over one slice of terms.
TILE_SOURCES = 32
SLICE_TERMS = 2048

CELL = ("language", "low_tile", "high_tile", "slice")


def audit_sources(
    docs: DataFrame,
    *,
    min_documents: int = 3,
    top_terms: int = 200,
    language_column: str = "lang",
    source_column: str = "source",
    text_column: str = "text",
) -> DataFrame:
    """Compare each source with every other source in its language, and with the language overall.

    A term is a run of ASCII letters and non-ASCII characters, with A to Z lowercased. A language's
    vocabulary is the ``V`` terms that occur in at least ``min_documents`` of its documents. In a
    source or language with ``N`` occurrences of those terms, a term that occurs ``n`` times has the
    smoothed share ``1 + SCALE * (n + 1) // (N + V)``. The divergence of a share ``p`` from ``q`` is
    ``(p - q)**2 // q``.

    Returns ``(language, source, part, item, value, rank)``. When ``part`` is ``pair``, the item is
    another source and the value is the total divergence from its shares. When ``part`` is ``term``,
    the items are the source's ``top_terms`` most overrepresented terms relative to the language.
    Ranks start at 1 in descending order of value, with ties broken by the item's UTF-8 bytes.

    A null text, language or source is treated as empty, invalid UTF-8 is replaced, and texts are
    processed in full at any length. Every row counts as a document, including duplicates. A source
    with no terms is still compared, and a language with an empty vocabulary has pairs of value 0.
    Other columns are ignored, and empty input returns no rows.
    """
    require_positive(min_documents=min_documents, top_terms=top_terms)
    columns = {"lang": language_column, "source": source_column, "text": text_column}
    texts = docs.select(
        *(valid_utf8_or_empty(column).alias(name) for name, column in columns.items())
    )
    language_window = Window.partitionBy("lang")
    groups = materialize(
        texts.groupBy("lang", "source")
        .agg(F.sum(F.octet_length("text")).alias("bytes"))
        .withColumn("group", F.monotonically_increasing_id())
    )
    group_ids = groups.drop("bytes").withColumn(
        "language", F.min("group").over(language_window)
    )
    # Assign document ids in the scan stage so that they stay stable when a lost task is recomputed.
    texts = texts.withColumn("document", F.monotonically_increasing_id())
    keyed_texts = (
        SkewAwareLookup(group_ids, "lang", "source").join(texts).drop("lang", "source")
    )
    counts = materialize(
        count_terms(keyed_texts, groups.agg(total("bytes")).first()[0], min_documents)
    )

    sources = materialize(_with_totals(group_ids, counts))
    term_shares = (
        SkewAwareLookup(sources, "group")
        .join(counts)
        .withColumn("p", _smoothed_share("occurrences", "mass"))
    )
    order = [F.desc("value"), F.asc("item")]
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(*order))
    pairs = _pair_divergences(term_shares, sources).withColumn("place", rank)
    terms = get_top_n_per_group(
        _overrepresented_terms(term_shares), ["lang", "source"], order, top_terms
    )
    return pairs.unionByName(terms).toDF(
        language_column, source_column, "part", "item", "value", "rank"
    )


def _with_totals(groups: DataFrame, counts: DataFrame) -> DataFrame:
    """Add ``V`` as ``terms``, and ``N + V`` per group (``mass``) and language (``language_mass``)."""
    group_totals = counts.groupBy("group").agg(
        F.sum("occurrences").alias("occurrences"), F.count_if("leads").alias("led")
    )
    language_window = Window.partitionBy("language")
    return (
        groups.join(group_totals, "group", "left")
        .fillna(0, ["occurrences", "led"])
        .withColumn("terms", F.sum("led").over(language_window))
        .select(
            *groups.columns,
            "terms",
            (F.col("occurrences") + F.col("terms")).alias("mass"),
            (F.sum("occurrences").over(language_window) + F.col("terms")).alias(
                "language_mass"
            ),
            F.ceil(F.count("*").over(language_window) / TILE_SOURCES).alias("tiles"),
        )
    )


def _smoothed_share(occurrences: str, denominator: str) -> Column:
    """Compute the add-one smoothed share, falling back to decimals on 64-bit overflow."""
    long_expr = (
        f"try_multiply({occurrences} + 1L, {SCALE}L) DIV greatest({denominator}, 1)"
    )
    decimal_expr = f"cast({occurrences} + 1 AS decimal(19)) * {SCALE} DIV {denominator}"
    return F.expr(f"1 + coalesce({long_expr}, {decimal_expr})")


def _overrepresented_terms(term_shares: DataFrame) -> DataFrame:
    return (
        term_shares.withColumn("q", _smoothed_share("in_language", "language_mass"))
        .filter("p > q")
        .selectExpr(
            "lang",
            "source",
            "'term' part",
            "term item",
            "(p - q) * (p - q) DIV q value",
        )
    )


def _pair_divergences(term_shares: DataFrame, sources: DataFrame) -> DataFrame:
    """Sum the divergence of each source pair in bounded cells, avoiding a row per pair and term.

    A row with a null term holds its source's default share for missing terms. Terms missing from
    an entire cell are added afterwards, as their count times the divergence of the default shares.
    """
    num_slices = F.greatest(F.ceil(F.col("terms") / SLICE_TERMS), F.lit(1))
    default_shares = sources.withColumns(
        {
            "p": _smoothed_share("0", "mass"),
            "slice": F.explode(F.sequence(F.lit(0), num_slices - 1)),
        }
    )
    cells = (
        union_by_name(
            [
                default_shares,
                term_shares.withColumn("slice", F.pmod(F.xxhash64("term"), num_slices)),
            ]
        )
        .withColumn("tile", F.pmod(F.xxhash64("source"), "tiles"))
        .withColumn("other_tile", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
        .withColumn("low_tile", F.least("tile", "other_tile"))
        .withColumn("high_tile", F.greatest("tile", "other_tile"))
        .select(*CELL, "tile", "group", "term", "p")
    )
    pair_totals = (
        cells.groupBy(*CELL)
        .applyInArrow(
            _compare_source_pairs,
            "group long, other long, summed long, seen long, unseen long",
        )
        .groupBy("group", "other")
        .agg(
            F.expr("sum(summed) summed"),
            F.expr("sum(seen) seen"),
            F.expr("max(unseen) unseen"),
        )
    )
    source_lookup = SkewAwareLookup(
        sources.select("group", "lang", "source", "terms"), "group"
    )
    return source_lookup.attach(pair_totals, own="group", other="other").selectExpr(
        "own_lang AS lang",
        "own_source AS source",
        "'pair' AS part",
        "other_source AS item",
        "summed + (own_terms - seen) * unseen AS value",
    )


def _compare_source_pairs(cell: pa.Table) -> pa.Table:
    """Compute each pair's divergence over the cell's ``seen`` terms, and per ``unseen`` term."""
    source_rows = cell.filter(cell["term"].is_null())
    term_rows = cell.drop_null()
    group_ids, tile_ids, default_shares = (
        source_rows[name].to_numpy() for name in ("group", "tile", "p")
    )
    terms = term_rows["term"].combine_chunks().dictionary_encode()
    shares = np.repeat(default_shares[:, None], len(terms.dictionary), axis=1)
    row_indices = pc.index_in(term_rows["group"], pa.array(group_ids)).to_numpy()
    shares[row_indices, terms.indices.to_numpy()] = term_rows["p"].to_numpy()
    is_same_tile = cell["low_tile"][0] == cell["high_tile"][0]
    pair_mask = (
        group_ids[:, None] != group_ids
        if is_same_tile
        else tile_ids[:, None] != tile_ids
    )
    divergences = [
        _chi_square_term(p, shares[mask]).sum(axis=1)
        for p, mask in zip(shares, pair_mask)
    ]
    left, right = np.nonzero(pair_mask)
    columns = {
        "group": group_ids[left],
        "other": group_ids[right],
        "summed": np.concatenate(divergences),
        "seen": np.full(len(left), shares.shape[1]),
        "unseen": _chi_square_term(default_shares[left], default_shares[right]),
    }
    return pa.table(columns)


def _chi_square_term(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // q
