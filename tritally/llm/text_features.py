"""Extract character, repetition and vocabulary features from text."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tritally.functions.arrays import offsets_to_parent_indices, mix_bits
from tritally.llm.batches import Terms, flatten_strings

# Bytes outside these classes, mostly from other scripts, fall into class 0.
CHARACTER_CLASSES = [
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    " \t",
    "\r\n",
    *string.punctuation,
]
BYTE_TO_CLASS = np.zeros(256, np.intp)
for number, characters in enumerate(CHARACTER_CLASSES, start=1):
    BYTE_TO_CLASS[list(characters.encode())] = number

# Histogram sizes for word length in bytes (clipped to the last bin) and for word hashes.
WORD_LENGTH_BINS = 16
WORD_HASH_BUCKETS = 128
REPEATED_NGRAM_SIZES = (1, 2, 4, 8)


def extract_content_features(texts: pa.Array) -> np.ndarray:
    """Return one feature vector per text. Each value is the square root of a fraction, in [0, 1]."""
    data, bounds = flatten_strings(texts)
    words = Terms.words(texts)
    lines = Terms.of_lists(pc.split_pattern(texts, "\n"))
    word_hashes = words.hashes()
    is_duplicate_line = _flag_duplicates(
        mix_bits(lines.codes.astype(np.uint64)), lines.bounds
    )
    histograms = [
        _compute_histograms(
            BYTE_TO_CLASS.take(data), bounds, len(CHARACTER_CLASSES) + 1
        ),
        _compute_histograms(
            np.minimum(words.lengths(), WORD_LENGTH_BINS) - 1,
            words.bounds,
            WORD_LENGTH_BINS,
        ),
        _compute_histograms(
            (word_hashes % WORD_HASH_BUCKETS).astype(np.intp),
            words.bounds,
            WORD_HASH_BUCKETS,
        ),
        _compute_histograms(is_duplicate_line, lines.bounds, 2),
        _compute_histograms(is_duplicate_line, lines.bounds, 2, lines.lengths()),
    ]
    text_indices = offsets_to_parent_indices(words.bounds)
    ngram_hashes = word_hashes
    for size in REPEATED_NGRAM_SIZES:
        histograms.append(
            _compute_histograms(
                _flag_duplicates(ngram_hashes, words.bounds), words.bounds, 2
            )
        )
        next_hashes = np.zeros_like(ngram_hashes)
        next_hashes[:-size] = ngram_hashes[size:] * (
            text_indices[size:] == text_indices[:-size]
        )
        ngram_hashes = mix_bits(ngram_hashes) + next_hashes
    return np.sqrt(np.hstack(histograms), dtype=np.float32)


def _compute_histograms(
    bin_indices: np.ndarray,
    bounds: np.ndarray,
    num_bins: int,
    weights: np.ndarray | None = None,
) -> np.ndarray:
    """Return a normalized histogram of ``bin_indices`` for each text."""
    flat_indices = offsets_to_parent_indices(bounds) * num_bins + bin_indices
    counts = np.bincount(flat_indices, weights, (len(bounds) - 1) * num_bins).reshape(
        -1, num_bins
    )
    return counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)


def _flag_duplicates(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return a mask of the items that already occurred earlier in the same text."""
    keys = pa.array(hashes + offsets_to_parent_indices(bounds).astype(np.uint64))
    # Dictionary codes are assigned in order of first appearance.
    running_max = np.maximum.accumulate(keys.dictionary_encode().indices.to_numpy())
    return np.diff(running_max, prepend=-1) == 0
