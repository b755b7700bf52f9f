"""Deduplicate boilerplate lines across documents, such as menus, banners and licence notices.

A line's key is the line with whitespace trimmed and ASCII letters lowercased. Keys are hashed to
128 bits, counted over the corpus and partitioned into shards. In each shard, a minimal perfect hash
indexes three arrays: a fingerprint to reject unknown keys, the document frequency, and the id of
the document that retains the line. Documents probe these arrays, so lines are never shuffled or
joined by their text.
"""

import io
from collections.abc import Iterator, Mapping
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    arrow_udf,
    col,
    collect_list,
    count_distinct,
    length,
    lit,
    nvl,
    octet_length,
    pmod,
    regexp_count,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from cardrisk.llm.arrays import to_list_array, lengths_to_offsets, iter_text_slices
from cardrisk.llm.columns import WHITESPACE, let, row_struct, text_or_empty
from cardrisk.llm.perfect_hash import PerfectHash
from cardrisk.llm.rows import GroupSplits
from cardrisk.llm.sharing import broadcast
from cardrisk.sources.workspace import ScratchSpace, materialize

MIN_CHARS = 40
MIN_DOCUMENTS = 5
SHARD_LINES = 250_000
BROADCAST_LIMIT_BYTES = 64 * 1024 * 1024

_PROBES_PER_TASK = 1_000_000


class LineIndex(NamedTuple):
    """A materialized ``(shard, arrays)`` table and the parameters used to build it."""

    shards: DataFrame
    shard_count: int
    min_chars: int


class Shard(NamedTuple):
    """One index shard: a perfect hash function and per-line arrays ordered by hash slot."""

    function: PerfectHash
    fingerprints: np.ndarray
    counts: np.ndarray
    keepers: np.ndarray

    @classmethod
    def over(
        cls, hashes: np.ndarray, counts: np.ndarray, owner_ids: np.ndarray
    ) -> "Shard":
        """Build a shard from distinct line hashes. Counts are capped at the uint32 maximum."""
        perfect_hash = PerfectHash.over(hashes)
        order = np.argsort(perfect_hash.slots(hashes))
        counts = np.minimum(counts, np.iinfo(np.uint32).max).astype(np.uint32)
        return cls(perfect_hash, hashes[order, 1], counts[order], owner_ids[order])

    @classmethod
    def from_bytes(cls, data: bytes) -> "Shard":
        """Deserialize a shard written by :meth:`to_bytes`."""
        *hash_arrays, fingerprints, counts, owner_ids = np.load(
            io.BytesIO(data)
        ).values()
        return cls(PerfectHash(*hash_arrays), fingerprints, counts, owner_ids)

    def to_bytes(self) -> bytes:
        """Serialize all arrays to a single NumPy archive."""
        buffer = io.BytesIO()
        np.savez(buffer, *self.function, self.fingerprints, self.counts, self.keepers)
        return buffer.getvalue()

    def drops(self, lines: pa.Table, min_documents: int) -> np.ndarray:
        """Return a mask of lines to drop: common lines outside the document that retains them."""
        hashes = _stack_hashes(lines)
        doc_ids = lines["doc_id"]
        slots = self.function.slots(hashes)
        is_common = (self.fingerprints[slots] == hashes[:, 1]) & (slots >= 0)
        is_common &= self.counts[slots] >= min_documents
        return (
            is_common
            & pc.not_equal(doc_ids, self.keepers[slots]).fill_null(True).to_numpy()
        )


def index_lines(
    documents: DataFrame, min_chars: int = MIN_CHARS, shard_lines: int = SHARD_LINES
) -> LineIndex:
    """Index the document frequency of each line key with at least ``min_chars`` code points.

    Most keys occur in only one document and are not stored, so a missing key implies a count of
    one. Rows with the same ``doc_id`` count as one document, and rows with a null id are ignored.
    """
    doc_counts = (
        _hash_corpus_lines(documents, min_chars)
        .groupBy("high", "low")
        .agg(count_distinct("doc_id").alias("count"), F.max("doc_id").alias("keeper"))
        .filter("count > 1")
    )

    def build_shard(lines: pa.Table) -> pa.Table:
        shard = Shard.over(
            _stack_hashes(lines), lines["count"].to_numpy(), lines["keeper"].to_numpy()
        )
        return pa.table({"shard": lines["shard"][:1], "arrays": [shard.to_bytes()]})

    with ScratchSpace() as scratch:
        doc_counts, line_count = scratch.materialize_counted(doc_counts, "line-counts")
        parallelism = documents.sparkSession.sparkContext.defaultParallelism
        shard_count = max(parallelism, ceil(line_count / shard_lines))
        grouped = doc_counts.withColumn("shard", _shard_id(shard_count)).groupBy(
            "shard"
        )
        shards = materialize(
            grouped.applyInArrow(build_shard, "shard long, arrays binary"), "line-index"
        )
    return LineIndex(shards, shard_count, min_chars)


def dedup_lines(
    documents: DataFrame,
    index: LineIndex,
    min_documents: int = MIN_DOCUMENTS,
    broadcast_limit: int = BROADCAST_LIMIT_BYTES,
) -> DataFrame:
    """Remove common lines from ``text`` and add ``n_lines`` (before removal) and ``n_dropped``.

    Lines whose key occurs in at least ``min_documents`` documents are dropped, except in the
    document with the largest id, which retains every occurrence. All rows are preserved, including
    duplicates, and texts with no dropped lines are unchanged. A null or empty text counts as one
    empty line. Rows with a null id retain no common lines. An integer ``n_chars`` column, if
    present, is updated to the new length of each modified text.

    An index of up to ``broadcast_limit`` bytes is broadcast to avoid shuffling the documents.
    For a larger index, the line hashes are shuffled to their shards.
    """
    marked = _mark_lines(documents, index, min_documents, broadcast_limit)
    n_lines = regexp_count(nvl("row.text", lit("")), lit("\n")) + 1
    cleaned = marked.select(
        _remove_dropped_lines(documents).alias("row"), n_lines.alias("lines"), "dropped"
    )
    row = col("row").withField("n_lines", col("lines").cast("long"))
    row = row.withField("n_dropped", size("dropped").cast("long"))
    return cleaned.select(row.alias("row")).select("row.*")


def strip_common_lines(
    documents: DataFrame, min_documents: int = MIN_DOCUMENTS
) -> DataFrame:
    """Index a corpus and apply :func:`dedup_lines` to it, without adding columns."""
    marked = _mark_lines(
        documents, index_lines(documents), min_documents, BROADCAST_LIMIT_BYTES
    )
    return marked.select(_remove_dropped_lines(documents).alias("row")).select("row.*")


def _mark_lines(
    documents: DataFrame, index: LineIndex, min_documents: int, broadcast_limit: int
) -> DataFrame:
    """Return each document as a ``row`` struct with the indices of its ``dropped`` lines."""
    if min_documents < 2:
        raise ValueError("a common line is in at least two documents")
    index_bytes = index.shards.agg(zeroifnull(F.sum(octet_length("arrays")))).first()[0]
    probe = (
        _probe_broadcast_index
        if index_bytes <= broadcast_limit
        else _probe_sharded_index
    )
    return probe(documents, index, min_documents)


def _probe_broadcast_index(
    documents: DataFrame, index: LineIndex, min_documents: int
) -> DataFrame:
    shards = {
        shard_id: Shard.from_bytes(arrays)
        for shard_id, arrays in index.shards.collect()
    }
    shards_bc = broadcast(documents.sparkSession, shards)
    _, shard_count, min_chars = index

    def probe_slice(doc_ids: pa.Array, texts: pa.Array) -> pa.Array:
        lines = _hash_long_lines(doc_ids, texts, min_chars)
        lines = lines.filter(
            _compute_drop_mask(lines, shards_bc.value, shard_count, min_documents)
        )
        counts = np.bincount(lines["text_index"], minlength=len(texts))
        return to_list_array(lines["line"].to_numpy(), counts)

    @arrow_udf("array<int>")
    def find_lines_to_drop(doc_ids: pa.Array, texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [probe_slice(doc_ids[s], texts[s]) for s in iter_text_slices(texts)]
        )

    return documents.select(
        row_struct(),
        find_lines_to_drop(_doc_id_as_long(), text_or_empty()).alias("dropped"),
    )


def _probe_sharded_index(
    documents: DataFrame, index: LineIndex, min_documents: int
) -> DataFrame:
    """Probe the index by cogrouping line hashes with their shards.

    To handle skew from very common lines, a hot shard's probes are split across several tasks.
    """

    def probe_shard(lines: pa.Table, shard: pa.Table) -> pa.Table:
        drop_mask = np.zeros(len(lines), bool)
        if len(lines) and len(shard):
            drop_mask = Shard.from_bytes(shard["arrays"][0].as_py()).drops(
                lines, min_documents
            )
        return lines.filter(drop_mask).select(["doc_id", "version", "line"])

    with ScratchSpace() as scratch:
        lines = _hash_corpus_lines(documents, index.min_chars)
        lines = lines.withColumn("shard", _shard_id(index.shard_count))
        lines = scratch.materialize(lines, "line-hashes")
        splits = GroupSplits(lines, "shard", lit(1), _PROBES_PER_TASK, scratch)
        lines_to_drop = (
            splits.one_of(lines.distinct(), "doc_id", "version", "line")
            .groupBy("shard", "piece")
            .cogroup(splits.all_of(index.shards).groupBy("shard", "piece"))
            .applyInArrow(probe_shard, "doc_id long, version long, line int")
        )
        drops_by_doc = lines_to_drop.groupBy(
            struct("doc_id", "version").alias("document")
        )
        drops_by_doc = materialize(
            drops_by_doc.agg(collect_list("line").alias("dropped")), "dropped-lines"
        )
    rows = documents.select(
        struct(_doc_id_as_long(), _text_hash()).alias("document"), row_struct()
    )
    dropped = nvl("dropped", array().cast("array<int>"))
    return rows.join(drops_by_doc, "document", "left").select(
        "row", dropped.alias("dropped")
    )


def _remove_dropped_lines(documents: DataFrame) -> Column:
    length_type = dict(documents.dtypes).get("n_chars")

    def join_retained_lines(lines: Column) -> Column:
        retained_indices = array_except(sequence(lit(0), size(lines) - 1), "dropped")
        return array_join(transform(retained_indices, lambda i: lines[i]), "\n")

    def update_row(text: Column) -> Column:
        row = col("row").withField("text", text)
        if length_type in ("int", "bigint"):
            row = row.withField("n_chars", length(text).cast(length_type))
        return row

    updated_row = let(update_row, let(join_retained_lines, split("row.text", "\n")))
    return when(size("dropped") > 0, updated_row).otherwise(col("row"))


def _hash_corpus_lines(documents: DataFrame, min_chars: int) -> DataFrame:
    def hash_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in (batch[s] for s in iter_text_slices(batch["text"])):
                lines = _hash_long_lines(chunk["doc_id"], chunk["text"], min_chars)
                versions = pc.take(chunk["version"], lines["text_index"])
                lines = lines.drop_columns("text_index").append_column(
                    "version", versions
                )
                yield from lines.to_batches()

    texts = documents.select(
        _doc_id_as_long(), _text_hash(), text_or_empty().alias("text")
    )
    return texts.mapInArrow(
        hash_lines, "doc_id long, line int, high long, low long, version long"
    )


def _hash_long_lines(doc_ids: pa.Array, texts: pa.Array, min_chars: int) -> pa.Table:
    """Return the position and hash of each line whose key length is at least ``min_chars``."""
    lines = pc.split_pattern(pc.ascii_lower(texts), "\n")
    keys = pc.ascii_trim(lines.flatten(), WHITESPACE)
    key_indices = np.flatnonzero(pc.utf8_length(keys).to_numpy() >= min_chars)
    key_bytes = keys.take(key_indices).cast(pa.binary()).to_numpy(zero_copy_only=False)
    hashes = np.frombuffer(b"".join(map(xxhash.xxh3_128_digest, key_bytes)), "<i8")
    text_index = pc.list_parent_indices(lines).to_numpy()[key_indices]
    text_offsets = lengths_to_offsets(lines.value_lengths().to_numpy())
    return pa.table(
        {
            "text_index": text_index,
            "doc_id": doc_ids.take(text_index),
            "line": (key_indices - text_offsets[text_index]).astype(np.int32),
            "high": hashes[0::2],
            "low": hashes[1::2],
        }
    )


def _compute_drop_mask(
    lines: pa.Table, shards: Mapping[int, Shard], shard_count: int, min_documents: int
) -> np.ndarray:
    shard_ids = lines["high"].to_numpy() % shard_count
    order = np.argsort(shard_ids)
    unique_ids, group_starts = np.unique(shard_ids[order], return_index=True)
    drop_mask = np.zeros(len(lines), bool)
    for shard_id, row_indices in zip(
        unique_ids.tolist(), np.split(order, group_starts[1:])
    ):
        if shard_id in shards:
            drop_mask[row_indices] = shards[shard_id].drops(
                lines.take(row_indices), min_documents
            )
    return drop_mask


def _stack_hashes(lines: pa.Table) -> np.ndarray:
    return np.column_stack([lines["high"], lines["low"]]).view(np.uint64)


def _shard_id(shard_count: int) -> Column:
    return pmod("high", lit(shard_count))


def _doc_id_as_long() -> Column:
    return col("doc_id").cast("long").alias("doc_id")


def _text_hash() -> Column:
    """Hash the text to distinguish rows with duplicate or null ids."""
    return xxhash64(text_or_empty()).alias("version")
