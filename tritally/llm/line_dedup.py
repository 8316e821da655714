"""Line-level deduplication across documents, for boilerplate such as menus, notices and footers.

Most lines in a corpus are unique. Two Bloom filters, built from four bytes per line, rule out
nearly all of them map-side. Only the remaining candidates are shuffled and counted by their text.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tritally.functions.arrays import sizes_to_offsets, offsets_to_parent_indices
from tritally.functions.numeric import total
from tritally.llm.batches import Batches, chunks, limit_arrow_batch_size, hash_strings
from tritally.llm.bloom import INSERTS_COLUMNS, Layout, DuplicateBloomFilter
from tritally.llm.frames import (
    document_key,
    salted_join_groups,
    scatter_to_array,
    valid_utf8_or_empty,
)
from tritally.operators.joins import SkewAwareLookup
from tritally.settings import BROADCAST_BYTES
from tritally.sources.scratch import materialize, result_only

CANDIDATE_SCHEMA = "line int, key string, opens boolean"


def drop_repeated_lines(
    docs: DataFrame,
    *,
    min_documents: int = 2,
    min_chars: int = 1,
    keep_first: bool = True,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Drop lines whose deduplication key appears in at least ``min_documents`` documents.

    Lines are split on ``\\n``. The key is the line with ASCII whitespace trimmed and ASCII letters
    lowercased. Lines with keys shorter than ``min_chars`` characters are always kept. With
    ``keep_first``, each key's first occurrence in the document with the smallest id is kept too.
    The result is exact; the Bloom filters are only an optimization.

    Returns ``(id, text, n_lines, dropped)`` for every row: the remaining text, the original line
    count and the zero-based indices of the dropped lines.

    Null or empty text counts as one empty line, invalid UTF-8 is replaced, and text is never
    truncated. Every row is a document, including duplicates and rows with a null id. Null ids sort
    first, ties are broken by text hash, and rows with the same id and hash get the same result.
    Other columns are ignored, and empty input returns no rows.
    """
    if min_documents < 2 or min_chars < 0:
        raise ValueError("need min_documents >= 2 and min_chars >= 0")
    texts_df = docs.select(
        document_key(id_column, text_column).alias("doc"),
        valid_utf8_or_empty(text_column).alias("text"),
    )
    with result_only(docs.sparkSession) as store:
        candidates_df = materialize(find_candidate_lines(texts_df, min_chars))
        dropped_df = store(
            _per_document(
                _confirm_repeated_lines(candidates_df, min_documents, keep_first)
            )
        )
    text = F.col("text")
    dropped_lines = F.col("lines")
    return (
        SkewAwareLookup(dropped_df, "doc")
        .join(texts_df, "left")
        .select(
            F.col("doc.id").alias(id_column),
            F.when(dropped_lines.isNull(), text)
            .otherwise(_remove_lines(text, dropped_lines))
            .alias(text_column),
            _line_count(text).alias("n_lines"),
            F.coalesce(dropped_lines, F.array()).alias("dropped"),
        )
    )


def find_candidate_lines(texts_df: DataFrame, min_chars: int = 1) -> DataFrame:
    """Find the lines in ``(doc, text)`` rows whose key may appear in more than one document.

    Returns ``(doc, line, key, opens)``; ``opens`` marks a key's first occurrence in a document.
    A Bloom filter of up to ``BROADCAST_BYTES`` is broadcast and probed during the scan. A larger
    one is joined on each line's filter word, and keys are then fetched only for the candidates.
    """
    spark = texts_df.sparkSession
    limit_arrow_batch_size(spark)

    def map_batches(
        df: DataFrame, func, schema_ddl: str, **options: object
    ) -> DataFrame:
        schema = StructType([df.schema["doc"], *StructType.fromDDL(schema_ddl)])
        return df.mapInArrow(partial(func, min_chars=min_chars, **options), schema)

    layout = Layout.with_room_for(
        texts_df.agg(total(_line_count(F.col("text")))).first()[0], spark
    )
    build_inserts = partial(_build_bloom_inserts, min_chars=min_chars, layout=layout)
    bloom = DuplicateBloomFilter(
        texts_df.select("text").mapInArrow(build_inserts, INSERTS_COLUMNS), layout
    )
    if 8 * bloom.layout.words <= BROADCAST_BYTES.of(spark):
        words = spark.sparkContext.broadcast(bloom.to_array())
        return map_batches(
            texts_df,
            _probe_bloom_filter,
            CANDIDATE_SCHEMA,
            layout=bloom.layout,
            words=words,
        )
    probes_df = materialize(
        map_batches(
            texts_df, _cells, "line int, word long, mask long", layout=bloom.layout
        )
    )
    hits_df = (
        SkewAwareLookup(bloom.table, "word")
        .join(probes_df)
        .filter("bits & mask = mask")
    )
    candidate_lookup = SkewAwareLookup(materialize(_per_document(hits_df)), "doc")
    return map_batches(candidate_lookup.join(texts_df), _named, CANDIDATE_SCHEMA)


def _confirm_repeated_lines(
    candidates_df: DataFrame, min_documents: int, keep_first: bool
) -> DataFrame:
    """Return the candidates to drop. Counts are pre-aggregated map-side and hot keys are salted."""
    position = F.struct("doc", "line")
    aggs = [F.count_if("opens").alias("documents"), F.count("*").alias("uses")]
    if keep_first:
        aggs.append(F.min(position).alias("first"))
    keys_df = (
        candidates_df.groupBy("key")
        .agg(*aggs)
        .filter(F.col("documents") >= min_documents)
    )
    duplicates_df = salted_join_groups(
        candidates_df, materialize(keys_df), ["key"], "uses"
    )
    return (
        duplicates_df.filter(position != F.col("first"))
        if keep_first
        else duplicates_df
    )


def _per_document(lines_df: DataFrame) -> DataFrame:
    return lines_df.groupBy("doc").agg(
        F.sort_array(F.collect_set("line")).alias("lines")
    )


def _line_count(text: Column) -> Column:
    return (
        F.octet_length(text) - F.octet_length(F.replace(text, F.lit("\n"))) + 1
    ).cast("long")


def _remove_lines(text: Column, line_indices: Column) -> Column:
    """Remove the lines at the given ascending indices, in time linear in the text length."""
    drop_mask = scatter_to_array(
        line_indices, place=lambda index: index, value=F.isnotnull
    )
    remaining = F.zip_with(
        F.split(text, "\n"),
        drop_mask,
        lambda line, drop: F.when(drop, None).otherwise(line),
    )
    return F.array_join(remaining, "\n")


class _Lines(NamedTuple):
    """The lines in a batch of documents whose keys have at least ``min_chars`` characters."""

    docs: pa.RecordBatch
    keys: pa.DictionaryArray
    row: np.ndarray
    number: np.ndarray
    opens: np.ndarray

    @classmethod
    def of(cls, batches: Batches, min_chars: int) -> Iterator["_Lines"]:
        for docs in chunks(batches, "text"):
            doc_lines = pc.split_pattern(docs["text"], "\n")
            offsets = sizes_to_offsets(pc.list_value_length(doc_lines).to_numpy())
            keys = pc.ascii_lower(pc.ascii_trim_whitespace(doc_lines.flatten()))
            indices = np.flatnonzero(pc.utf8_length(keys).to_numpy() >= min_chars)
            keys = keys.dictionary_encode().take(indices)
            row = offsets_to_parent_indices(offsets)[indices]
            is_first = np.zeros(len(indices), bool)
            is_first[
                np.unique(row << 32 | keys.indices.to_numpy(), return_index=True)[1]
            ] = True
            yield cls(
                docs, keys, row, (indices - offsets[row]).astype(np.int32), is_first
            )

    def hashes(self) -> np.ndarray:
        return hash_strings(self.keys.dictionary)[self.keys.indices.to_numpy()]

    def suspects(self, mask: np.ndarray) -> pa.RecordBatch:
        doc = self.docs["doc"].take(self.row[mask])
        keys = self.keys.filter(mask)
        columns = [doc, self.number[mask], keys.dictionary_decode(), self.opens[mask]]
        return pa.record_batch(columns, ["doc", "line", "key", "opens"])


def _build_bloom_inserts(batches: Batches, min_chars: int, layout: Layout) -> Batches:
    return layout.inserts(
        lines.hashes()[lines.opens] for lines in _Lines.of(batches, min_chars)
    )


def _probe_bloom_filter(
    batches: Batches, min_chars: int, layout: Layout, words: Broadcast
) -> Batches:
    for lines in _Lines.of(batches, min_chars):
        word, mask = layout.cells(lines.hashes())
        yield lines.suspects(words.value[word] & mask == mask)


def _cells(batches: Batches, min_chars: int, layout: Layout) -> Batches:
    for lines in _Lines.of(batches, min_chars):
        columns = [
            lines.docs["doc"].take(lines.row),
            lines.number,
            *layout.cells(lines.hashes()),
        ]
        yield pa.record_batch(columns, ["doc", "line", "word", "mask"])


def _named(batches: Batches, min_chars: int) -> Batches:
    for lines in _Lines.of(batches, min_chars):
        candidates = lines.docs["lines"]
        candidate_ids = (
            pc.list_parent_indices(candidates).to_numpy() << 32
            | candidates.flatten().to_numpy()
        )
        yield lines.suspects(np.isin(lines.row << 32 | lines.number, candidate_ids))
