"""Language identification using naive Bayes over hashed byte 4-grams."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tritally.llm.batches import (
    Batches,
    chunks,
    flatten_strings,
    limit_arrow_batch_size,
    to_lists,
)
from tritally.llm.frames import valid_utf8_or_empty
from tritally.llm.markup import extract_primary_language
from tritally.settings import require_positive

UNDETERMINED = "und"
GRAM_BYTES = 4
BUCKET_BITS = 17

# Weights take 0.5 MB per language, so this caps the data collected and broadcast.
MAX_LANGUAGES = 256

# Rare labels are dropped if their count is below both this minimum and this fraction of the
# most frequent label's count.
STRAY_TEXTS = 20
STRAY_SHARE = 0.001

SPACE = ord(" ")
# Lookup table that keeps lowercase ASCII letters and non-ASCII bytes and maps the rest to a space.
LETTERS = np.array(
    [b if b >= 128 or chr(b).islower() else SPACE for b in range(256)], np.uint8
)


def _hash_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram hash bucket at each byte of the normalized texts, and the text offsets.

    Normalized texts have a leading space and single spaces between words, so only a text with no
    letters has length 1. N-grams that cross a text boundary are assigned to bucket 0.
    """
    texts = pc.binary_join_element_wise(
        " ", pc.utf8_lower(texts.cast(pa.string())), " ", ""
    )
    data, offsets = flatten_strings(texts)
    data = LETTERS.take(data)
    is_extra_space = np.concatenate(
        [[False], (data[1:] == SPACE) & (data[:-1] == SPACE)]
    )
    is_extra_space[offsets[:-1]] = False
    offsets = offsets - np.searchsorted(np.flatnonzero(is_extra_space), offsets)
    data = np.pad(data[~is_extra_space], (0, GRAM_BYTES))
    ngrams = np.ndarray(offsets[-1], "<u4", data, strides=(1,))
    buckets = np.maximum(ngrams * np.uint32(0x9E3779B1) >> 32 - BUCKET_BITS, 1)
    buckets[np.maximum(offsets[1:, None] - np.arange(1, GRAM_BYTES), 0)] = 0
    return buckets.astype(np.intp), offsets


@dataclass(frozen=True)
class TextModel:
    """N-gram log-likelihood ratios against a uniform baseline, per language and hash bucket."""

    languages: tuple[str, ...]
    weights: np.ndarray

    @property
    def classes(self) -> tuple[str, ...]:
        """The languages, followed by ``UNDETERMINED`` for texts that match none of them."""
        return (*self.languages, UNDETERMINED)

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        examples_per_language: int = 5_000,
        *,
        text_column: str = "text",
        label_column: str = "lang",
    ) -> "TextModel":
        """Fit on the n-gram counts of about ``examples_per_language`` full texts per label.

        Texts are sampled by hash. Unlabeled rows, rare labels and labels outside the top
        ``MAX_LANGUAGES`` are excluded from training, but their texts are scored as usual.
        If no row has a label, the model has no languages and every text is undetermined.
        """
        require_positive(examples_per_language=examples_per_language)
        limit_arrow_batch_size(examples.sparkSession)
        labeled_df = examples.select(
            extract_primary_language(F.col(label_column)).alias("label"),
            valid_utf8_or_empty(text_column).alias("text"),
        ).filter(F.col("label") != UNDETERMINED)
        label_counts_df = (
            labeled_df.groupBy("label").count().orderBy(F.desc("count"), "label")
        )
        top_labels = dict(label_counts_df.take(MAX_LANGUAGES))
        min_size = min(STRAY_TEXTS, STRAY_SHARE * max(top_labels.values(), default=0))
        sizes = {
            label: size
            for label, size in sorted(top_labels.items())
            if size >= min_size
        }
        counts = np.zeros((len(sizes), 2**BUCKET_BITS))
        if sizes:
            label_idx = (F.array_position(F.lit(list(sizes)), F.col("label")) - 1).cast(
                "int"
            )
            sample_key = F.pmod(
                F.xxhash64("text"), F.get(F.lit(list(sizes.values())), label_idx)
            )
            ngram_counts = (
                labeled_df.filter(sample_key < examples_per_language)
                .select(label_idx.alias("language"), "text")
                .mapInArrow(_count_ngrams, "cell bigint, count bigint")
                .groupBy("cell")
                .agg(F.sum("count").alias("count"))
                .toArrow()
            )
            counts.flat[ngram_counts["cell"].to_numpy()] = ngram_counts[
                "count"
            ].to_numpy()
        return cls(tuple(sizes), _smoothed_weights(counts))

    def likelihoods(self, rows: DataFrame) -> DataFrame:
        """Replace the non-null ``text`` column with ``likelihood``, one probability per class."""
        limit_arrow_batch_size(rows.sparkSession)
        weights = rows.sparkSession.sparkContext.broadcast(self.weights)

        def score_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
            for chunk in chunks(batches, "text"):
                buckets, offsets = _hash_ngrams(chunk["text"])
                scores = np.zeros((len(chunk), len(weights.value) + 1))
                for language, weight in enumerate(weights.value):
                    scores[:, language] = np.add.reduceat(
                        weight.take(buckets), offsets[:-1]
                    )
                scores[np.diff(offsets) == 1, :-1] = -np.inf
                # Scale down the scores because overlapping n-grams count each byte several times.
                odds = np.exp((scores - scores.max(axis=1, keepdims=True)) / GRAM_BYTES)
                probs = to_lists(odds / odds.sum(axis=1, keepdims=True))
                yield chunk.drop_columns("text").append_column("likelihood", probs)

        schema = f"{rows.drop('text').schema.toDDL()}, likelihood array<double>"
        return rows.mapInArrow(score_batches, schema)


def _count_ngrams(batches: Batches) -> Iterator[pa.RecordBatch]:
    totals = np.zeros(0, np.int64)
    for chunk in chunks(batches, "text"):
        buckets, offsets = _hash_ngrams(chunk["text"])
        cells = (
            np.repeat(chunk["language"].to_numpy() << BUCKET_BITS, np.diff(offsets))
            | buckets
        )
        counts = np.bincount(cells[buckets > 0], minlength=len(totals))
        counts[: len(totals)] += totals
        totals = counts
    cells = np.flatnonzero(totals)
    yield pa.record_batch({"cell": cells, "count": totals[cells]})


def _smoothed_weights(counts: np.ndarray) -> np.ndarray:
    """Compute log-likelihood ratios, using Witten-Bell smoothing for unseen n-grams."""
    unseen_mass = np.count_nonzero(counts, axis=1, keepdims=True) + 1
    total = counts.sum(axis=1, keepdims=True)
    weights = np.log(
        (counts * counts.shape[1] + unseen_mass) / (total + unseen_mass)
    ).astype(np.float32)
    weights[:, 0] = 0
    return weights
