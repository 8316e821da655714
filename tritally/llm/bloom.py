"""A pair of Bloom filters for detecting possible duplicate hashes in a table.

A hash is added to the *seen twice* filter if the *seen once* filter already contains it. Both are
sharded by hash, so they scale with the data and no task holds more than one shard. All bits of a
hash fall in one 64-bit word, so a filter can be folded, stored and joined as a table of words.

See Putze, Sanders and Singler, "Cache-, hash- and space-efficient Bloom filters" (2007).
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tritally.functions.arrays import run_offsets, mix_bits
from tritally.functions.numeric import total
from tritally.llm.batches import Batches, gathered, iter_sorted_groups
from tritally.settings import get_shuffle_partitions
from tritally.sources.scratch import materialize

INSERTS_COLUMNS = "shard int, slots array<int>"

# Bits allocated and bits set per hash. These keep the false positive rate below 1%.
ROOM_BITS = 16
HASH_BITS = 5

# Hashes per shard. At this size, each of a shard's two filters takes up to 16 MiB.
SHARD_HASHES = 1 << 23

# A task flushes its inserts once it has buffered this many bytes of hashes.
INSERT_BYTES = 8 << 20


@dataclass(frozen=True)
class Layout:
    """Filter dimensions. A hash's upper 32 bits select its shard; the lower 32 are its *slot*."""

    shards: int
    shard_words: int

    @classmethod
    def with_room_for(cls, hashes: int, spark: SparkSession) -> "Layout":
        shards = max(get_shuffle_partitions(spark), math.ceil(hashes / SHARD_HASHES))
        return cls(shards, 1).resized(hashes)

    @property
    def words(self) -> int:
        return self.shards * self.shard_words

    def resized(self, hashes: float) -> "Layout":
        """Return a copy sized for this many hashes, with a power-of-two word count per shard."""
        min_words = max(hashes * ROOM_BITS / 64 / self.shards, 1)
        return replace(self, shard_words=2 ** math.ceil(math.log2(min_words)))

    def cells(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each hash's global word index and its bitmask within that word."""
        words, masks = self.cells_in_shard(hashes.astype(np.int32))
        return self._shard(hashes) * self.shard_words + words, masks

    def cells_in_shard(self, slots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        mixed = mix_bits(mix_bits(slots.astype(np.uint64))).view(np.int64)
        masks = np.bitwise_or.reduce(
            [1 << (mixed >> 58 - 6 * n & 63) for n in range(HASH_BITS)]
        )
        return mixed & self.shard_words - 1, masks

    def inserts(self, hashes: Iterable[np.ndarray]) -> Iterator[pa.RecordBatch]:
        """Yield a task's sparse inserts for both filters, with each slot at most twice per flush."""
        batches = (pa.record_batch({"hash": chunk}) for chunk in hashes)
        for batch in gathered(batches, INSERT_BYTES):
            buffered = batch["hash"].to_numpy()
            keys = np.sort(self._shard(buffered) << 32 | buffered.astype(np.uint32))
            keys = np.concatenate([keys[:2], keys[2:][keys[2:] != keys[:-2]]])
            offsets = run_offsets(keys >> 32)
            shards = (keys[offsets[:-1]] >> 32).astype(np.int32)
            slots = pa.ListArray.from_arrays(offsets, keys.astype(np.int32))
            yield pa.record_batch({"shard": shards, "slots": slots})

    def twice_words(self, inserts: Batches) -> Iterator[pa.RecordBatch]:
        """Build both filters from inserts sorted by shard and yield seen-twice ``(word, bits)``."""
        for shard_inserts in iter_sorted_groups(inserts, "shard"):
            seen_once, seen_twice = np.zeros((2, self.shard_words), np.int64)
            for batch in shard_inserts:
                slots = np.sort(batch["slots"].flatten().to_numpy())
                words, masks = self.cells_in_shard(slots)
                is_duplicate = seen_once[words] & masks == masks
                is_duplicate[1:] |= slots[1:] == slots[:-1]
                np.bitwise_or.at(seen_twice, words[is_duplicate], masks[is_duplicate])
                np.bitwise_or.at(seen_once, words, masks)
            nonzero = np.flatnonzero(seen_twice)
            shard_offset = batch["shard"][0].as_py() * self.shard_words
            yield pa.record_batch(
                {"word": shard_offset + nonzero, "bits": seen_twice[nonzero]}
            )

    def _shard(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes >> np.uint64(32)).astype(np.int64) % self.shards


class DuplicateBloomFilter:
    """A Bloom filter containing every hash inserted more than once, plus a few false positives.

    Attributes:
        layout: the filter's dimensions after folding it down to the size its contents need.
        table: the filter's nonzero words as ``(word, bits)``.
    """

    def __init__(self, inserts_df: DataFrame, layout: Layout):
        """Build the filter from the rows produced by ``layout.inserts``."""
        words_df = materialize(
            inserts_df.repartitionById(
                get_shuffle_partitions(inserts_df.sparkSession), "shard"
            )
            .sortWithinPartitions("shard")
            .mapInArrow(layout.twice_words, "word long, bits long")
        )
        (num_set_bits,) = words_df.agg(total(F.bit_count("bits"))).first()
        self.layout = min(
            layout, layout.resized(num_set_bits / HASH_BITS), key=lambda x: x.words
        )
        old_words = layout.shard_words
        new_words = self.layout.shard_words
        folded_word = F.expr(
            f"word DIV {old_words} * {new_words} + word % {new_words} AS word"
        )
        self.table = words_df.groupBy(folded_word).agg(F.bit_or("bits").alias("bits"))

    def to_array(self) -> np.ndarray:
        """Collect all ``layout.words`` words to the driver. Use only for small filters."""
        nonzero = self.table.toArrow()
        words = np.zeros(self.layout.words, np.int64)
        words[nonzero["word"].to_numpy()] = nonzero["bits"].to_numpy()
        return words
