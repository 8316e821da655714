"""MinHash LSH banding and exact Jaccard similarity over word n-grams."""

import hashlib
import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from tritally.functions.arrays import (
    sizes_to_offsets,
    offsets_to_parent_indices,
    run_offsets,
    mix_bits,
)
from tritally.llm.batches import Terms, split_bytes

# Number of shared n-grams processed per block when computing intersection sizes.
NGRAM_BLOCK_SIZE = 8192


@dataclass(frozen=True)
class Banding:
    """LSH parameters. Two texts are a candidate pair if all ``rows`` hashes match in any band."""

    bands: int
    rows: int

    @classmethod
    def for_recall(cls, similarity: float, recall: float, max_hashes: int) -> "Banding":
        """Return the most selective banding that achieves ``recall`` at ``similarity``."""
        if not 0 < similarity <= 1 or not 0 < recall < 1:
            raise ValueError("need 0 < similarity <= 1 and 0 < recall < 1")
        for rows in range(max_hashes, 0, -1):
            for bands in range(1, max_hashes // rows + 1):
                if cls(bands, rows).recall(similarity) >= recall:
                    return cls(bands, rows)
        raise ValueError(
            f"{max_hashes} hashes cannot reach a recall of {recall} at {similarity}"
        )

    def recall(self, similarity: float) -> float:
        return 1 - math.pow(1 - similarity**self.rows, self.bands)


class Shingles:
    """Lowercase word n-grams of length ``size``. Shorter texts are padded to a single n-gram."""

    def __init__(self, texts: pa.Array, size: int):
        self._words = Terms.words(pc.utf8_lower(texts))
        self._size = size
        word_counts = np.diff(self._words.bounds)
        self._padding = np.repeat(
            self._words.bounds[1:], np.maximum(size - word_counts, 0)
        )
        self.bounds = sizes_to_offsets(np.maximum(word_counts - size + 1, 1))
        self._text = offsets_to_parent_indices(self.bounds)
        self._starts = np.arange(len(self._text)) + self._text * (size - 1)

    def sketch(self, banding: Banding, seed: int) -> tuple[list[bytes], np.ndarray]:
        """Return a 128-bit fingerprint of each text's words, and its hash for each LSH band."""
        word_hashes = self._words.hashes()
        fingerprints = [
            hashlib.sha256(word_hashes[start:stop]).digest()[:16]
            for start, stop in pairwise(self._words.bounds)
        ]
        ngram_hashes = self._hashed(word_hashes).astype(np.uint32)

        shape = (banding.bands, banding.rows, 2)
        hash_params = (
            np.random.default_rng(seed).integers(2**32, size=shape, dtype=np.uint32) | 1
        )
        band_hashes = np.zeros((banding.bands, len(fingerprints)), np.uint64)
        permuted = np.empty_like(ngram_hashes)
        for band, band_params in enumerate(hash_params):
            for multiplier, shift in band_params:
                np.multiply(ngram_hashes, multiplier, out=permuted)
                permuted += shift
                minhashes = np.minimum.reduceat(permuted, self.bounds[:-1])
                band_hashes[band] = mix_bits(band_hashes[band] + minhashes)
        return fingerprints, band_hashes.T.view(np.int64)

    def sole_holders(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each distinct n-gram hash and its text's index, or -1 if it is in several."""
        hashes = self._hashed(self._words.hashes()).view(np.int64)
        order = np.argsort(hashes)
        run_starts = run_offsets(hashes.take(order))[:-1]
        text_idx = self._text.take(order)
        first = np.minimum.reduceat(text_idx, run_starts)
        last = np.maximum.reduceat(text_idx, run_starts)
        return hashes[order[run_starts]], np.where(first == last, first, -1)

    def _hashed(self, word_hashes: np.ndarray) -> np.ndarray:
        ngram_hashes = np.zeros(len(self._starts), np.uint64)
        for word in sliding_window_view(
            np.insert(word_hashes, self._padding, 0), self._size
        ).T:
            ngram_hashes = mix_bits(ngram_hashes + word.take(self._starts))
        return ngram_hashes

    def similarities(self, left: slice, right: slice) -> np.ndarray:
        """Return the exact pairwise Jaccard similarities of the ``left`` and ``right`` texts."""
        codes = np.insert(self._words.codes, self._padding, -1)
        ngram_codes = sliding_window_view(codes, self._size)[self._starts].ravel()
        ngrams = split_bytes(
            ngram_codes, np.arange(0, len(ngram_codes) + 1, self._size)
        ).dictionary_encode()
        postings = np.sort(
            ngrams.indices.to_numpy().astype(np.int64) << 32 | self._text
        )
        postings = postings[run_offsets(postings)[:-1]]
        text_idx = postings & 0xFFFFFFFF
        doc_freq = np.diff(run_offsets(postings >> 32))
        sizes = np.bincount(text_idx)

        text_idx = text_idx[np.repeat(doc_freq > 1, doc_freq)]
        offsets = sizes_to_offsets(doc_freq[doc_freq > 1])
        intersection = np.zeros((len(sizes[left]), len(sizes[right])))
        for start in range(0, len(offsets) - 1, NGRAM_BLOCK_SIZE):
            block = offsets[start : start + NGRAM_BLOCK_SIZE + 1]
            incidence = np.zeros((len(sizes), len(block) - 1), np.float32)
            incidence[
                text_idx[block[0] : block[-1]], offsets_to_parent_indices(block)
            ] = 1
            intersection += incidence[left] @ incidence[right].T
        return intersection / (sizes[left, None] + sizes[right] - intersection)
