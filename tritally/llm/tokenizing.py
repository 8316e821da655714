"""Text tokenization, with a fast path for tokenizers that encode each word independently."""

import string
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tritally.functions.arrays import sizes_to_offsets
from tritally.llm.batches import Terms, flatten_strings

# Each worker caches token ids for at most this many words, at about 40 bytes per word.
REMEMBERED_WORDS = 500_000
LONGEST_REMEMBERED_WORD = 32

# Lowercase, non-combining letters. A word made up only of these is called "plain".
PLAIN_LETTERS = f"{string.ascii_lowercase}ßàáâãäåæçèéêëìíîïñòóôõöøùúûüýÿœ"
PLAIN_LETTERS += "абвгдеёжзийклмнопрстуфхцчшщъыьэюя"

# The fast path is enabled only if it gives the same ids as full tokenization on these texts.
PROBES = [
    " The Cat's  hat,\tIsn't\nit? Yes!! A.B, x.,y 12.5 (No) 'S WELL. ",
    "Ça va, É\u0301 J\u030c\u00a0Straße. ΟΔΟΣ 語,語\r\n\r\nEnd\x0b\x0c<|endoftext|>.",
]


class Encoder:
    """Encodes texts without adding special tokens.

    Most words in a corpus are repeats. If the tokenizer ignores case and whitespace, it is called
    once per uncached word, and texts are assembled from cached token ids. Normalization and
    pre-tokenization dominate each call, so plain words are passed directly to the model.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._words = pa.array([], pa.large_string())
        self._word_ids = _to_token_id_array([], 0)
        self._letters = self._letter_spellings()
        probes = pa.array(PROBES)
        self.by_word = all(
            map(np.array_equal, self._by_word(probes), self._whole(probes))
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets delimiting each text."""
        return self._by_word(texts) if self.by_word else self._whole(texts)

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _letter_spellings(self) -> dict[int, str]:
        """Map each plain letter to its model input form; empty if that is context-dependent."""
        tokenizer, char_map = self._tokenizer, {}
        for letter in PLAIN_LETTERS:
            form = (
                tokenizer.normalizer.normalize_str(letter)
                if tokenizer.normalizer
                else letter
            )
            if tokenizer.pre_tokenizer:
                form = "".join(
                    part for part, _ in tokenizer.pre_tokenizer.pre_tokenize_str(form)
                )
            char_map[ord(letter)] = form
        # Added tokens are extracted before the model runs, even from the middle of a word.
        added = (
            token.content.lower()
            for token in tokenizer.get_added_tokens_decoder().values()
        )
        if any(token.isalpha() for token in added):
            return {}
        model_tokens = tokenizer.model.tokenize(PLAIN_LETTERS.translate(char_map))
        return (
            char_map
            if [token.id for token in model_tokens] == self._ids(PLAIN_LETTERS)
            else {}
        )

    def _tokenize_words(self, words: pa.Array) -> pa.Array:
        char_map = self._letters
        tokenize = self._tokenizer.model.tokenize
        plain_mask = pc.match_substring_regex(words, f"^[{PLAIN_LETTERS}]+$")
        ids = (
            (
                [token.id for token in tokenize(word.translate(char_map))]
                if char_map and is_plain
                else self._ids(word)
            )
            for word, is_plain in zip(words.to_numpy(False), plain_mask.to_numpy(False))
        )
        return _to_token_id_array(ids, len(words))

    def _whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids = _to_token_id_array(map(self._ids, texts.to_numpy(False)), len(texts))
        return ids.values.to_numpy(), ids.offsets.to_numpy()

    def _by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = Terms.words(_normalize_text(texts))
        # Build the hash table on the batch vocabulary, which is smaller than the cache.
        codes = pc.index_in(self._words, words.vocabulary)
        cached_ids = self._word_ids.filter(codes.is_valid())
        positions = np.full(len(words.vocabulary), -1)
        positions[codes.drop_null().to_numpy()] = np.arange(len(cached_ids))
        cache_misses = np.flatnonzero(positions < 0)
        positions[cache_misses] = len(cached_ids) + np.arange(len(cache_misses))
        new_words = words.vocabulary.take(cache_misses)
        new_ids = self._tokenize_words(new_words)

        # Frequent words appear early, so a full cache needs no eviction.
        if len(self._words) + len(cache_misses) <= REMEMBERED_WORDS:
            cacheable = pc.less_equal(
                pc.binary_length(new_words), LONGEST_REMEMBERED_WORD
            )
            self._words = pa.concat_arrays([self._words, new_words.filter(cacheable)])
            self._word_ids = pa.concat_arrays(
                [self._word_ids, new_ids.filter(cacheable)]
            )
        ids = pa.concat_arrays([cached_ids, new_ids]).take(positions).take(words.codes)
        return (
            ids.values.to_numpy(),
            sizes_to_offsets(ids.value_lengths().to_numpy())[words.bounds],
        )


def _to_token_id_array(ids: Iterable[list[int]], count: int) -> pa.Array:
    return pa.array(ids, pa.large_list(pa.uint32()), size=count)


def _normalize_text(texts: pa.Array) -> pa.Array:
    """Normalize ``Word,`` to ``word ,``, which greatly reduces the number of distinct words."""
    data, offsets = flatten_strings(texts)
    data = np.concatenate([data, np.frombuffer(b" ", np.uint8)])
    # Don't lowercase a capital followed by a non-ASCII byte, which may be a combining accent.
    capitals = np.flatnonzero(data - ord("A") < 26)
    data[capitals[(data[capitals - 1] <= ord(" ")) & (data[capitals + 1] < 128)]] |= 32
    punct = np.flatnonzero((data == ord(".")) | (data == ord(",")) | (data == ord("!")))
    punct = punct[(data[punct - 1] | 32) - ord("a") < 26]
    spaced = np.insert(data, punct, ord(" "))
    offsets = offsets + np.searchsorted(punct, offsets)
    return pa.LargeStringArray.from_buffers(
        len(texts), pa.py_buffer(offsets), pa.py_buffer(spaced)
    )
