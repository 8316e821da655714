"""Count terms by aggregating whitespace-delimited chunks before tokenizing them.

A *chunk* is a run of non-whitespace characters. A corpus has far fewer distinct chunks than words,
so chunks are first counted per document. Each distinct chunk is then tokenized once in the whole
job, and its counts are propagated to its terms.

To check exactly whether a term occurs in at least ``n`` documents, it is enough to track ``n``
document ids per chunk. Occurrences in any further documents are summed before every shuffle.
"""

import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tritally.functions.arrays import (
    sizes_to_offsets,
    offsets_to_parent_indices,
    ranges,
    run_offsets,
)
from tritally.llm.batches import (
    Batches,
    Terms,
    chunks,
    gathered,
    iter_sorted_groups,
    limit_arrow_batch_size,
    hash_strings,
)
from tritally.settings import get_shuffle_partitions

# Terms are delimited by any non-letter ASCII character.
SEPARATORS = r"[\x00-\x40\x5B-\x60\x7B-\x7F]+"

# Bytes of text counted per batch. Each bucket receives roughly one batch's worth of counts.
COUNTED_BYTES = 8 << 20

# Bytes of a bucket's counts to buffer before merging them.
MERGED_BYTES = 24 << 20

ENTRY_FIELDS = ("language", "group", "document", "occurrences")
BUCKET_COLUMNS = "bucket int, words array<string>, sizes array<int>, " + ", ".join(
    f"{name} array<long>" for name in ENTRY_FIELDS
)


def count_terms(texts: DataFrame, text_bytes: int, min_documents: int) -> DataFrame:
    """Count the terms that occur in at least ``min_documents`` rows of their language.

    ``texts`` must have a non-null ``text`` column totaling ``text_bytes``, and zero-based integer
    ids in ``document``, ``language`` and ``group``. Each group belongs to a single language.

    Returns ``(group, term, occurrences, in_language, leads)`` for each such term in each group.
    ``in_language`` is the term's total count across the language's groups, and ``leads`` is true
    for exactly one row per term and language.
    """
    limit_arrow_batch_size(texts.sparkSession)
    num_partitions = get_shuffle_partitions(texts.sparkSession)
    num_buckets = num_partitions * math.ceil(
        max(text_bytes, 1) / COUNTED_BYTES / num_partitions
    )
    options = {"named": min_documents, "buckets": num_buckets}

    def partition_by_bucket(rows: DataFrame) -> DataFrame:
        return rows.repartitionById(num_partitions, "bucket").sortWithinPartitions(
            "bucket"
        )

    chunk_counts = partition_by_bucket(
        texts.mapInArrow(partial(_count_chunks, **options), BUCKET_COLUMNS)
    )
    term_counts = partition_by_bucket(
        chunk_counts.mapInArrow(partial(_count_terms, **options), BUCKET_COLUMNS)
    )
    return term_counts.mapInArrow(
        partial(_filter_by_document_frequency, named=min_documents),
        "group long, term string, occurrences long, in_language long, leads boolean",
    )


class Tally(NamedTuple):
    """Columnar word counts, with entries sorted by ``word``, an index into ``words``.

    An entry that aggregates documents whose ids are not tracked has ``~group`` as its ``document``.
    """

    words: pa.Array
    word: np.ndarray
    language: np.ndarray
    group: np.ndarray
    document: np.ndarray
    occurrences: np.ndarray

    @classmethod
    def of_chunks(cls, docs: pa.RecordBatch) -> "Tally":
        """Count the chunks in ``docs``, producing one entry per document and chunk."""
        tokens = Terms.words(docs["text"])
        keys = np.sort(
            tokens.codes.astype(np.int64) << 32
            | offsets_to_parent_indices(tokens.bounds)
        )
        bounds = run_offsets(keys)
        word_ids, row_indices = np.divmod(keys[bounds[:-1]], 1 << 32)
        doc_fields = (docs[name].to_numpy()[row_indices] for name in ENTRY_FIELDS[:-1])
        return cls(tokens.vocabulary, word_ids, *doc_fields, np.diff(bounds))

    @classmethod
    def unpacked(cls, rows: pa.RecordBatch) -> "Tally":
        """Deserialize packed rows into entries, without merging them."""
        words = rows["words"].flatten().dictionary_encode()
        word_ids = np.repeat(
            words.indices.to_numpy(), rows["sizes"].flatten().to_numpy()
        )
        return cls(
            words.dictionary,
            word_ids,
            *(rows[n].flatten().to_numpy() for n in ENTRY_FIELDS),
        )

    def packed(self, buckets: int) -> pa.RecordBatch:
        """Hash-partition the entries by word into one ``BUCKET_COLUMNS`` row per non-empty bucket."""
        bounds = run_offsets(self.word)
        words = self.words.take(self.word[bounds[:-1]])
        bucket_ids = (hash_strings(words) % np.uint64(buckets)).astype(np.int32)
        order = np.argsort(bucket_ids)
        sizes = np.diff(bounds)[order]
        word_offsets = run_offsets(bucket_ids[order])
        entries = self._take(ranges(bounds[order], sizes))
        entry_offsets = sizes_to_offsets(sizes)[word_offsets]
        word_columns = {"words": words.take(order), "sizes": sizes.astype(np.int32)}
        return pa.record_batch(
            {"bucket": bucket_ids[order[word_offsets[:-1]]]}
            | {
                name: pa.ListArray.from_arrays(word_offsets, values)
                for name, values in word_columns.items()
            }
            | {
                n: pa.ListArray.from_arrays(entry_offsets, getattr(entries, n))
                for n in ENTRY_FIELDS
            }
        )

    def merged(self, named: int) -> "Tally":
        """Aggregate the entries, keeping at most ``named`` document ids per word and language."""
        documents = pa.array(self.document).dictionary_encode()
        doc_codes = documents.indices.to_numpy()
        entry_by_doc = np.empty(len(documents.dictionary), np.int64)
        entry_by_doc[doc_codes] = np.arange(len(doc_codes))
        distinct_docs = self._take(entry_by_doc)
        rank = np.argsort(
            np.lexsort(
                (
                    distinct_docs.document < 0,
                    distinct_docs.group,
                    distinct_docs.language,
                )
            )
        )
        tally = self._take(
            np.argsort(self.word.astype(np.int64) << 32 | rank[doc_codes])
        )._summed()
        cumulative_docs = sizes_to_offsets(tally.document >= 0)
        bounds = run_offsets(tally.word, tally.language)
        num_prior_docs = cumulative_docs[:-1] - np.repeat(
            cumulative_docs[bounds[:-1]], np.diff(bounds)
        )
        doc_ids = np.where(num_prior_docs < named, tally.document, ~tally.group)
        return tally._replace(document=doc_ids)._summed()

    def tokenized(self) -> "Tally":
        """Split each word into terms and copy its entries to every term, without merging them."""
        terms = Terms.of_lists(
            pc.split_pattern_regex(pc.ascii_lower(self.words), SEPARATORS)
        )
        counts = np.diff(terms.bounds)[self.word]
        term_ids = terms.codes[ranges(terms.bounds[self.word], counts)]
        return Tally(
            terms.vocabulary,
            term_ids,
            *(np.repeat(field, counts) for field in self[2:]),
        )

    def _take(self, indices: np.ndarray) -> "Tally":
        return Tally(self.words, *(field.take(indices) for field in self[1:]))

    def _summed(self) -> "Tally":
        bounds = run_offsets(self.word, self.document)
        sums = np.diff(sizes_to_offsets(self.occurrences)[bounds])
        return self._take(bounds[:-1])._replace(occurrences=sums)


def _count_chunks(batches: Batches, named: int, buckets: int) -> Batches:
    for docs in gathered(chunks(batches, "text"), COUNTED_BYTES):
        yield Tally.of_chunks(docs).merged(named).packed(buckets)


def _merge_bucket_counts(batches: Batches, named: int) -> Iterator[Tally]:
    """Yield each bucket's counts, merged incrementally since every map task may emit a word."""
    for bucket in iter_sorted_groups(batches, "bucket"):
        tally = None
        for batch in gathered(bucket, MERGED_BYTES):
            if tally is not None:
                batch = pa.concat_batches([tally.packed(1).cast(batch.schema), batch])
            tally = Tally.unpacked(batch).merged(named)
        yield tally


def _count_terms(batches: Batches, named: int, buckets: int) -> Batches:
    for tally in _merge_bucket_counts(batches, named):
        yield tally.tokenized().merged(named).packed(buckets)


def _filter_by_document_frequency(batches: Batches, named: int) -> Batches:
    for tally in _merge_bucket_counts(batches, named):
        term_offsets = run_offsets(tally.word, tally.language)
        group_offsets = run_offsets(tally.word, tally.group)
        cumulative_counts = sizes_to_offsets(tally.occurrences)
        term_indices = offsets_to_parent_indices(term_offsets)[group_offsets[:-1]]
        is_frequent = (
            np.diff(sizes_to_offsets(tally.document >= 0)[term_offsets])[term_indices]
            >= named
        )
        columns = {
            "group": tally.group[group_offsets[:-1][is_frequent]],
            "term": tally.words.take(tally.word[group_offsets[:-1][is_frequent]]),
            "occurrences": np.diff(cumulative_counts[group_offsets])[is_frequent],
            "in_language": np.diff(cumulative_counts[term_offsets])[
                term_indices[is_frequent]
            ],
            "leads": (group_offsets[:-1] == term_offsets[term_indices])[is_frequent],
        }
        yield pa.record_batch(columns)
