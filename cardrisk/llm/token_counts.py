"""Incremental token counts that avoid re-encoding whole documents after edits.

Each document stores a segment tree. A leaf covers a short run of complete pre-tokens, and each node
holds the character and token counts of its subtree. An edit locates the affected leaves by
character offset. Only their text is re-encoded, and their ancestors' sums are updated.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise, zip_longest
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    lit,
    nvl,
    sort_array,
    struct,
    transform,
)

from cardrisk.llm.arrays import lengths_to_offsets, concat_ranges, iter_text_slices
from cardrisk.llm.columns import (
    with_optimizer_barrier,
    unique_column_name,
    row_struct,
    text_or_empty,
)
from cardrisk.llm.encoding import Encoder, split_into_segments
from cardrisk.llm.sharing import broadcast

SEGMENTS_PER_LEAF = 16

# A pre-token boundary depends on up to two characters of lookahead.
_BOUNDARY_CHARS = 2
_SLICE_BYTES = 4 * 1024 * 1024

_TREE_TYPE = "struct<chars: array<int>, tokens: array<int>>"
_TREE_ARROW_TYPE = pa.struct(
    {"chars": pa.list_(pa.int32()), "tokens": pa.list_(pa.int32())}
)


class Leaves(NamedTuple):
    """Character and token counts of consecutive leaves."""

    chars: list[int]
    tokens: list[int]


@dataclass
class CountTree:
    """Segment tree of sums in heap order: the root is node 1, and n has children 2n and 2n+1."""

    chars: list[int]
    tokens: list[int]

    @classmethod
    def over(cls, leaves: Leaves) -> "CountTree":
        """Build a tree from ``leaves``, padding with empty leaves to a power of two."""
        return cls(*map(_compute_subtree_sums, leaves))

    def locate(self, position: int) -> tuple[int, int]:
        """Return the index and start offset of the leaf containing a character position."""
        node, start = 1, 0
        while 2 * node < len(self.chars):
            node *= 2
            if position >= start + self.chars[node]:
                node, start = node + 1, start + self.chars[node]
        return node, start

    def replace(self, changes: Sequence[tuple[range, Leaves]]) -> "CountTree":
        """Replace ranges of leaves with new leaves. The ranges must be in ascending order."""
        if any(len(new.chars) > len(old) for old, new in changes):
            return self._regrown(changes)
        for old, new in changes:
            for leaf, chars, tokens in zip_longest(old, *new, fillvalue=0):
                self._set(leaf, chars, tokens)
        return self

    def _set(self, node: int, chars: int, tokens: int) -> None:
        char_delta = chars - self.chars[node]
        token_delta = tokens - self.tokens[node]
        while node:
            self.chars[node] += char_delta
            self.tokens[node] += token_delta
            node //= 2

    def _regrown(self, changes: Sequence[tuple[range, Leaves]]) -> "CountTree":
        """Rebuild the tree when the new leaves do not fit. No re-encoding is needed."""
        first_leaf = len(self.chars) // 2
        for old, new in reversed(changes):
            self.chars[old.start : old.stop], self.tokens[old.start : old.stop] = new
        nonempty = [
            node for node in range(first_leaf, len(self.chars)) if self.chars[node]
        ]
        return self.over(
            Leaves(
                [self.chars[n] for n in nonempty], [self.tokens[n] for n in nonempty]
            )
        )


def count_tokens(documents: DataFrame, encoder: Encoder) -> DataFrame:
    """Add ``n_tokens`` and the ``count_tree`` required by :func:`apply_edits`.

    Callers should store both columns. Rows are counted independently, including duplicates, so
    there is no shuffle. Null or empty text has zero tokens.
    """
    encoder_bc = broadcast(documents.sparkSession, encoder)

    @arrow_udf(_TREE_TYPE)
    def build_trees(texts: pa.Array) -> pa.Array:
        batches = (
            _build_leaves(texts[s], encoder_bc.value)
            for s in iter_text_slices(texts, _SLICE_BYTES)
        )
        return pa.concat_arrays(
            [_trees_to_arrow(map(CountTree.over, batch)) for batch in batches]
        )

    counted_df = with_optimizer_barrier(documents, "text").withColumn(
        "count_tree", build_trees(text_or_empty())
    )
    return _with_token_count(counted_df)


def attach_edits(counted_df: DataFrame, edits: DataFrame) -> DataFrame:
    """Add an ``edits`` array to each document from ``(doc_id, start, end, replacement)`` rows.

    Edits are deduplicated by start and replacement, keeping the maximum end, so each array's size
    is bounded by the document's old and new text. Edits with unmatched or null IDs are ignored.
    """
    deduped = edits.groupBy("doc_id", "start", "replacement").agg(
        F.max("end").alias("end")
    )
    edits_by_doc = deduped.groupBy("doc_id").agg(
        collect_list(struct("start", "end", "replacement")).alias("edits")
    )
    documents = counted_df.drop("edits").select("doc_id", row_struct())
    return documents.join(edits_by_doc, "doc_id", "left").select("row.*", "edits")


def apply_edits(counted_df: DataFrame, encoder: Encoder) -> DataFrame:
    """Apply each row's ``edits`` to its ``text``, and update ``count_tree`` and ``n_tokens``.

    An edit replaces the code points in ``[start, end)`` with ``replacement``. Offsets refer to the
    original text and are clamped to its bounds. Edits are applied in order of start, end and
    replacement; an overlapping edit is clipped to start where the earlier one ends. A null end
    deletes nothing, a null replacement inserts nothing, and edits with a null start are ignored.

    ``encoder`` must be the one that built the trees. ``reencoded_chars`` reports the number of
    characters that were re-encoded.
    """
    encoder_bc = broadcast(counted_df.sparkSession, encoder)

    @arrow_udf(f"text string, count_tree {_TREE_TYPE}, reencoded_chars long")
    def edit_texts(texts: pa.Array, trees: pa.Array, edits: pa.Array) -> pa.Array:
        slices = iter_text_slices(texts, 2 * _SLICE_BYTES)
        return pa.concat_arrays(
            [
                _apply_edit_batch(texts[s], trees[s], edits[s], encoder_bc.value)
                for s in slices
            ]
        )

    temp_col = unique_column_name(counted_df, "edited")
    prepared_df = with_optimizer_barrier(
        counted_df.withColumn("edits", _sort_edits()), "edits"
    )
    edited_df = prepared_df.withColumn(
        temp_col, edit_texts(text_or_empty(), "count_tree", "edits")
    )
    fields = {
        name: col(temp_col)[name] for name in ("text", "count_tree", "reencoded_chars")
    }
    return _with_token_count(edited_df.withColumns(fields).drop(temp_col, "edits"))


class _Edit(NamedTuple):
    start: int
    end: int
    replacement: str


class _Region(NamedTuple):
    """A range of leaves affected by edits, with its start and end character offsets."""

    leaves: range
    start: int
    end: int
    edits: list[_Edit]


def _sort_edits() -> Column:
    def fill_defaults(edit: Column) -> Column:
        end = nvl(edit.end, edit.start)
        replacement = nvl(edit.replacement, lit(""))
        return struct(
            edit.start.alias("start"), end.alias("end"), replacement.alias("text")
        )

    valid_edits = F.filter("edits", lambda edit: edit.start.isNotNull())
    return sort_array(transform(valid_edits, fill_defaults))


def _with_token_count(counted_df: DataFrame) -> DataFrame:
    return counted_df.withColumn("n_tokens", col("count_tree.tokens")[1].cast("long"))


def _apply_edit_batch(
    texts: pa.Array, stored_trees: pa.Array, patches: pa.Array, encoder: Encoder
) -> pa.Array:
    old_texts = texts.to_pylist()
    trees = [CountTree(**tree) for tree in stored_trees.to_pylist()]
    edits = [
        list(_clip_edits(p or [], len(t)))
        for p, t in zip(patches.to_pylist(), old_texts)
    ]
    regions = [_find_edited_regions(tree, patch) for tree, patch in zip(trees, edits)]
    fragments = [
        [
            _splice(text, region.start, region.end, region.edits)
            for region in doc_regions
        ]
        for text, doc_regions in zip(old_texts, regions)
    ]
    new_leaves = _build_leaves(
        pa.array(
            [f for doc_fragments in fragments for f in doc_fragments], pa.string()
        ),
        encoder,
    )
    new_trees = [
        tree.replace([(region.leaves, next(new_leaves)) for region in doc_regions])
        for tree, doc_regions in zip(trees, regions)
    ]
    columns = {
        "text": pa.array(
            [_splice(t, 0, len(t), e) for t, e in zip(old_texts, edits)], pa.string()
        ),
        "count_tree": _trees_to_arrow(new_trees),
        "reencoded_chars": pa.array(
            [sum(map(len, doc_fragments)) for doc_fragments in fragments], pa.int64()
        ),
    }
    return pa.StructArray.from_arrays(columns.values(), list(columns))


def _clip_edits(patch: Iterable[dict], length: int) -> Iterator[_Edit]:
    end = 0
    for edit in patch:
        start = min(max(edit["start"], end), length)
        end = min(max(edit["end"], start), length)
        yield _Edit(start, end, edit["text"])


def _find_edited_regions(tree: CountTree, edits: Iterable[_Edit]) -> list[_Region]:
    regions = []
    for edit in edits:
        first_leaf, start = tree.locate(max(edit.start - _BOUNDARY_CHARS, 0))
        last_leaf, last_start = tree.locate(max(min(edit.end, tree.chars[1] - 1), 0))
        region_edits = []
        if regions and first_leaf < regions[-1].leaves.stop:
            previous = regions.pop()
            first_leaf = previous.leaves.start
            start = previous.start
            region_edits = previous.edits
        region_edits.append(edit)
        end = last_start + tree.chars[last_leaf]
        regions.append(
            _Region(range(first_leaf, last_leaf + 1), start, end, region_edits)
        )
    return regions


def _splice(text: str, start: int, end: int, edits: Iterable[_Edit]) -> str:
    parts = []
    for edit in edits:
        parts += text[start : edit.start], edit.replacement
        start = edit.end
    return "".join([*parts, text[start:end]])


def _build_leaves(texts: pa.StringArray, encoder: Encoder) -> Iterator[Leaves]:
    """Build the leaves of every text with a single encoder call."""
    segments, text_offsets = split_into_segments(texts)
    leaf_counts = -(-np.diff(text_offsets) // SEGMENTS_PER_LEAF)
    leaf_offsets = (
        concat_ranges(np.zeros_like(leaf_counts), leaf_counts) * SEGMENTS_PER_LEAF
    )
    bounds = np.append(
        np.repeat(text_offsets[:-1], leaf_counts) + leaf_offsets, len(segments)
    )
    chars, tokens = (
        np.diff(lengths_to_offsets(lengths.to_numpy())[bounds]).tolist()
        for lengths in (
            pc.utf8_length(segments),
            encoder.encode_segments(segments).value_lengths(),
        )
    )
    return (
        Leaves(chars[a:b], tokens[a:b])
        for a, b in pairwise(lengths_to_offsets(leaf_counts).tolist())
    )


def _compute_subtree_sums(leaves: list[int]) -> list[int]:
    width = 1 << max(len(leaves) - 1, 0).bit_length()
    sums = [0] * width + leaves + [0] * (width - len(leaves))
    for node in range(width - 1, 0, -1):
        sums[node] = sums[2 * node] + sums[2 * node + 1]
    return sums


def _trees_to_arrow(trees: Iterable[CountTree]) -> pa.Array:
    return pa.array([(tree.chars, tree.tokens) for tree in trees], _TREE_ARROW_TYPE)
