"""Pack tokenized documents into training sequences using best-fit vector bin packing."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from pathlib import Path
from types import SimpleNamespace
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tritally.functions.arrays import sizes_to_offsets, offsets_to_parent_indices
from tritally.llm.batches import (
    BATCH_BYTES,
    Batches,
    chunks,
    limit_arrow_batch_size,
    split_bytes,
)
from tritally.llm.frames import valid_utf8_or_empty
from tritally.llm.tokenizing import Encoder
from tritally.settings import require_positive, get_shuffle_partitions


@dataclass(frozen=True)
class BestFitConfig:
    """The three capacity limits of a sequence, and the heuristic used to choose the best fit.

    A piece of ``n`` tokens uses ``n`` of ``tokens``, one of ``documents`` and, since attention does
    not cross pieces, ``n ** 2`` of ``attention * tokens ** 2``. Among the sequences where it fits
    all three, it is assigned to the one whose residual capacity has the smallest weighted dot
    product with its demand (``rule="dot"``), or the smallest weighted norm after placement
    (``rule="norm"``). Both rules normalize by capacity. See Panigrahy et al., "Heuristics for
    vector bin packing" (2011).
    """

    tokens: int = 2048
    documents: int = 256
    attention: float = 1.0
    rule: Literal["dot", "norm"] = "dot"
    weights: tuple[float, float, float] = (1.0, 0.1, 0.01)

    def __post_init__(self):
        require_positive(tokens=self.tokens, documents=self.documents)
        if not 0 < self.attention <= 1 or self.rule not in ("dot", "norm"):
            raise ValueError(
                "attention must lie in (0, 1], and rule must be 'dot' or 'norm'"
            )

    def place(self, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pack pieces in the given order and return the sequence index and offset of each.

        Ties go to the earliest sequence. A piece over the attention budget gets its own sequence.
        """
        capacity = np.array(
            [self.tokens, self.documents, self.attention * self.tokens**2], float
        )
        scale = np.array(self.weights) / capacity**2
        demands = np.column_stack(
            [lengths, np.ones(len(lengths)), lengths.astype(float) ** 2]
        )
        residual = np.repeat(capacity[:, None], len(lengths), axis=1)
        sequence_ids, offsets = np.empty((2, len(lengths)), np.int64)
        num_sequences = 0
        for piece, demand in enumerate(demands):
            target = num_sequences
            candidates = (residual[0, :num_sequences] >= demand[0]).nonzero()[0]
            if candidates.size:
                new_residual = residual.take(candidates, axis=1) - demand[:, None]
                costs = (
                    (scale * demand) @ new_residual
                    if self.rule == "dot"
                    else scale @ new_residual**2
                )
                costs[np.minimum(new_residual[1], new_residual[2]) < 0] = np.inf
                if costs[best := costs.argmin()] < np.inf:
                    target = int(candidates[best])
            num_sequences = max(num_sequences, target + 1)
            sequence_ids[piece], offsets[piece] = (
                target,
                self.tokens - residual[0, target],
            )
            residual[:, target] -= demand
        return sequence_ids, offsets


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    config: BestFitConfig = BestFitConfig(),
    *,
    end_id: int = 0,
    pool_pieces: int = 8192,
    digest: Callable[[Column], Column] | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize documents, append the EOS token ``end_id``, and bin-pack them into sequences.

    Only documents longer than a sequence are split, into full-length pieces and a remainder. Pieces
    are hash-partitioned into pools of up to about ``pool_pieces``, so all pools have the same length
    distribution and a very long document spans many. Each task packs one pool at a time, longest
    piece first.

    Returns ``(id, piece, start, length, token_ids, sequence_id, offset)`` for every piece, with
    token ids encoded as little-endian uint32. Use ``assemble_sequences`` to concatenate them. If
    only the layout is needed, pass ``digest`` to replace the ids with a digest before the shuffle.

    Null and empty texts produce one piece containing ``end_id``. Pieces of equal length are placed
    by ascending id. Rows with a null id are dropped, and duplicate rows are each packed. Other
    columns are ignored, and empty input produces an empty result.
    """
    require_positive(pool_pieces=pool_pieces)
    limit_arrow_batch_size(docs.sparkSession)
    texts_df = docs.select(
        F.col(id_column).alias("id"), valid_utf8_or_empty(text_column).alias("text")
    )
    texts_df = texts_df.filter("id IS NOT NULL")
    # There is at most about one token per byte, which bounds the count without tokenizing twice.
    (max_pieces,) = texts_df.agg(
        F.sum(F.floor(F.octet_length("text") / config.tokens) + 1)
    ).first()
    num_pools = (max_pieces or 0) // pool_pieces + 1
    pool = F.pmod(F.xxhash64("id", "piece"), num_pools).cast("int")
    pieces_df = _tokenize_and_chunk(
        texts_df, tokenizer_path, config.tokens, end_id
    ).withColumn("pool", pool)
    if digest:
        pieces_df = pieces_df.withColumn("token_ids", digest(F.col("token_ids")))

    def pack_pool(table: pa.Table) -> pa.Table:
        tie_breakers = [(name, "ascending") for name in ("id", "piece", "token_ids")]
        table = table.sort_by([("length", "descending"), *tie_breakers])
        sequence_ids, offsets = config.place(table["length"].to_numpy())
        table = table.append_column(
            "sequence_id", [table["pool"][0].as_py() << 32 | sequence_ids]
        )
        return table.append_column("offset", [offsets])

    schema = f"{pieces_df.schema.toDDL()}, sequence_id bigint, offset bigint"
    num_partitions = min(num_pools, get_shuffle_partitions(docs.sparkSession))
    packed_df = (
        pieces_df.repartitionById(num_partitions, "pool")
        .groupBy("pool")
        .applyInArrow(pack_pool, schema)
    )
    return packed_df.drop("pool").withColumnRenamed("id", id_column)


def _tokenize_and_chunk(
    texts_df: DataFrame, tokenizer_path: str, size: int, end_id: int
) -> DataFrame:
    # Workers reuse broadcast values across tasks, which preserves the encoder's word cache.
    broadcast_tokenizer = texts_df.sparkSession.sparkContext.broadcast(
        SimpleNamespace(
            definition=Path(tokenizer_path).read_text("utf-8"), encoder=None
        )
    )

    def tokenize_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
        tokenizer = broadcast_tokenizer.value
        tokenizer.encoder = tokenizer.encoder or Encoder(tokenizer.definition)
        # Encode full batches to amortize the cost of lookups in the encoder's word cache.
        for chunk in chunks(batches, "text", BATCH_BYTES):
            token_ids, doc_offsets = tokenizer.encoder.encode(chunk["text"])
            token_ids = np.insert(token_ids, doc_offsets[1:], end_id).astype(
                "<u4", copy=False
            )
            doc_offsets = doc_offsets + np.arange(len(doc_offsets))
            first_piece = sizes_to_offsets(-(-np.diff(doc_offsets) // size))
            doc_indices = offsets_to_parent_indices(first_piece)
            piece_indices = np.arange(len(doc_indices)) - first_piece[doc_indices]
            piece_offsets = np.append(
                doc_offsets[doc_indices] + piece_indices * size, len(token_ids)
            )
            yield pa.record_batch(
                {
                    "id": chunk["id"].take(doc_indices),
                    "piece": piece_indices.astype(np.int32),
                    "start": piece_indices * size,
                    "length": np.diff(piece_offsets),
                    "token_ids": split_bytes(token_ids, piece_offsets),
                }
            )

    columns_ddl = "piece int, start bigint, length bigint, token_ids binary"
    return texts_df.mapInArrow(
        tokenize_batches, f"{texts_df.select('id').schema.toDDL()}, {columns_ddl}"
    )


def assemble_sequences(pieces: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Concatenate pieces into ``(sequence_id, documents, lengths, token_ids)`` rows.

    ``lengths`` defines the attention boundaries within each sequence.
    """
    piece_struct = F.struct(
        "offset", F.col(id_column).alias("id"), "length", "token_ids"
    )
    token_ids = F.aggregate(
        "parts.token_ids", F.lit(b""), lambda acc, x: F.concat(acc, x)
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(F.sort_array(F.collect_list(piece_struct)).alias("parts"))
        .select(
            "sequence_id",
            F.col("parts.id").alias("documents"),
            F.col("parts.length").alias("lengths"),
            token_ids.alias("token_ids"),
        )
    )
