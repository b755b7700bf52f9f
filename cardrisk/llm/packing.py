"""Pack tokenized documents into training sequences with balanced attention cost.

Attention cost is quadratic in document length, so a sequence with one long document takes longer
than one with many short documents, and a training step waits for its slowest sequence. Documents
are therefore assigned longest first, each to the lowest-cost sequence with enough capacity.
"""

import heapq
from collections import Counter
from dataclasses import dataclass
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    inline,
    lit,
    octet_length,
    pmod,
    substring,
    xxhash64,
    zeroifnull,
)

from cardrisk.llm.arrays import to_list_array, lengths_to_offsets, concat_ranges
from cardrisk.llm.columns import text_or_empty
from cardrisk.llm.encoding import Encoder
from cardrisk.llm.rows import repeat_rows
from cardrisk.llm.sharing import broadcast
from cardrisk.operators.joins import lookup_join
from cardrisk.sources.workspace import ScratchSpace, materialize

POOL_BYTES = 4 * 1024 * 1024

_ID_TYPE = np.dtype("<u4")
_ROW_BYTES = 32
_PIECE_FIELDS = ("doc_id", "copy", "start", "length", "offset", "doc_tokens")
_PIECE_SCHEMA = ", ".join(f"{name}: long" for name in _PIECE_FIELDS)
_SEQUENCE_SCHEMA = (
    f"sequence_id long, cost double, ids binary, pieces array<struct<{_PIECE_SCHEMA}>>"
)


@dataclass(frozen=True)
class PackingConfig:
    """Sequence length, end-of-document token id and cost model for packing.

    A piece of n tokens costs ``n + n * n / attention_parity``. In a causal transformer, attention
    costs as much as all other computation at a length of about twelve times the model's width.
    """

    capacity: int = 4096
    end_id: int = 2
    attention_parity: float = 12 * 2048

    def cost(self, length):
        """Estimate the compute cost of pieces of the given length."""
        return length + length * length / self.attention_parity


class Placement(NamedTuple):
    """A document's token range assigned to a sequence. ``document`` is an index, not an id."""

    sequence: int
    document: int
    start: int
    length: int


DEFAULT_PACKING_CONFIG = PackingConfig()


def pack_documents(
    documents: DataFrame,
    encoder: Encoder,
    config: PackingConfig = DEFAULT_PACKING_CONFIG,
    pool_bytes: int = POOL_BYTES,
) -> DataFrame:
    """Tokenize and pack documents, returning ``(sequence_id, cost, ids, pieces)`` per sequence.

    ``ids`` holds little-endian uint32 token ids, without padding. Every token of every document
    belongs to exactly one piece. Documents are hash-partitioned into pools of about ``pool_bytes``
    of text, which mixes the sources. Each pool is packed independently and wastes less than one
    sequence of capacity.

    A null or empty text yields only the end-of-document token, and a null ``doc_id`` is preserved.
    Rows with the same id and text are all packed, and numbered in ``copy``. Ties in length are
    broken by id and text, so the result does not depend on input order or partitioning.
    """
    broadcast_encoder = broadcast(documents.sparkSession, encoder)

    def pack(pool: pa.Table) -> pa.Table:
        return _pack_pool(pool, broadcast_encoder.value, config)

    return (
        _partition_into_pools(documents, pool_bytes)
        .groupBy("pool")
        .applyInArrow(pack, _SEQUENCE_SCHEMA)
    )


def explode_sequence_pieces(sequences: DataFrame) -> DataFrame:
    """Return one row per piece, with ``ids`` sliced to that piece's tokens.

    ``start`` is the piece's token offset in its document, and ``offset`` is that in its sequence.
    """
    id_bytes = _ID_TYPE.itemsize
    piece_token_ids = substring(
        "ids", col("offset") * id_bytes + 1, col("length") * id_bytes
    )
    return sequences.select("sequence_id", inline("pieces"), "ids").withColumn(
        "ids", piece_token_ids
    )


def assign_to_sequences(lengths: list[int], config: PackingConfig) -> list[Placement]:
    """Assign documents of the given lengths to the minimum number of sequences.

    A document too long for any sequence's free space is split: it fills the sequence with the most
    free space, and the remainder is requeued.
    """
    sequence_count = ceil(sum(lengths) / config.capacity)
    free_space = [config.capacity] * sequence_count
    costs = [0.0] * sequence_count
    pending = sorted((-length, document, 0) for document, length in enumerate(lengths))
    cost_heap = []
    space_heap = [(-config.capacity, sequence) for sequence in range(sequence_count)]
    placements = []
    while pending:
        neg_length, document, start = heapq.heappop(pending)
        length = -neg_length
        # Lengths never increase, so a sequence that fits this document also fits the next.
        while space_heap and free_space[space_heap[0][1]] >= length:
            _, sequence = heapq.heappop(space_heap)
            heapq.heappush(cost_heap, (costs[sequence], sequence))
        _, sequence = heapq.heappop(cost_heap or space_heap)
        piece_length = min(length, free_space[sequence])
        placements.append(Placement(sequence, document, start, piece_length))
        free_space[sequence] -= piece_length
        costs[sequence] += config.cost(piece_length)
        heapq.heappush(space_heap, (-free_space[sequence], sequence))
        if piece_length < length:
            heapq.heappush(
                pending, (piece_length - length, document, start + piece_length)
            )
    return placements


def _partition_into_pools(documents: DataFrame, pool_bytes: int) -> DataFrame:
    """Hash-partition rows into pools.

    Identical rows share a hash, so those that would overfill a pool are salted with a copy number.
    """
    rows = documents.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
    rows = rows.withColumns(
        {"key": xxhash64("doc_id", "text"), "copy": lit(0).cast("long")}
    )
    size = F.sum(octet_length("text") + _ROW_BYTES).alias("size")
    with ScratchSpace() as scratch:
        key_stats = rows.groupBy(col("key").alias("heavy")).agg(
            size, count("*").alias("rows")
        )
        key_stats = scratch.materialize(key_stats, "document-sizes")
        is_skewed = (col("rows") > 1) & (col("size") > pool_bytes / 4)
        total_bytes, skewed_count = key_stats.agg(
            zeroifnull(F.sum("size")), count_if(is_skewed)
        ).first()
        if skewed_count:
            skewed_keys = materialize(
                key_stats.filter(is_skewed).select("heavy"), "repeated-rows"
            )
            flagged = lookup_join(rows, skewed_keys, {"key": "heavy"})
            duplicate_counts = (
                flagged.filter("heavy IS NOT NULL")
                .groupBy("doc_id", "text", "key")
                .count()
            )
            salted = repeat_rows(duplicate_counts, "count").drop("count")
            rows = flagged.filter("heavy IS NULL").drop("heavy").unionByName(salted)
    pool_count = max(1, ceil(total_bytes / pool_bytes))
    return rows.withColumn("pool", pmod(xxhash64("key", "copy"), lit(pool_count)))


def _pack_pool(pool: pa.Table, encoder: Encoder, config: PackingConfig) -> pa.Table:
    pool = pool.sort_by([(name, "ascending") for name in ("doc_id", "text", "copy")])
    ids, offsets = encoder.encode_texts(pool["text"].combine_chunks())
    ids = np.insert(ids, offsets[1:], config.end_id)
    doc_tokens = np.diff(offsets) + 1

    placements = sorted(
        assign_to_sequences(doc_tokens.tolist(), config),
        key=lambda piece: piece.sequence,
    )
    sequence, document, start, length = np.array(placements).T
    packed = ids[
        concat_ranges(lengths_to_offsets(doc_tokens)[document] + start, length)
    ].astype(_ID_TYPE)
    piece_counts = np.bincount(sequence)
    piece_starts = lengths_to_offsets(length)
    sequence_starts = piece_starts[lengths_to_offsets(piece_counts)]

    offset = piece_starts[:-1] - sequence_starts[sequence]
    doc_ids = pool["doc_id"].combine_chunks().take(document)
    copy_numbers = _number_duplicate_rows(pool)[document]
    fields = [doc_ids, copy_numbers, start, length, offset, doc_tokens[document]]
    return pa.table(
        {
            "sequence_id": (pool["pool"][0].as_py() << 32)
            + np.arange(len(piece_counts)),
            "cost": np.bincount(sequence, config.cost(length)),
            "ids": [
                chunk.tobytes() for chunk in np.split(packed, sequence_starts[1:-1])
            ],
            "pieces": to_list_array(
                pa.StructArray.from_arrays(fields, _PIECE_FIELDS), piece_counts
            ),
        }
    )


def _number_duplicate_rows(pool: pa.Table) -> np.ndarray:
    """Assign copy numbers to identical rows within a pool."""
    seen, copy_numbers = Counter(), []
    for key, copy in zip(
        pool["key"].to_pylist(), pool["copy"].to_pylist(), strict=True
    ):
        copy_numbers.append(copy + seen[key, copy])
        seen[key, copy] += 1
    return np.array(copy_numbers)
