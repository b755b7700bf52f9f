"""Shingle sets and their b-bit MinHash sketches (Li and König, WWW 2010)."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from math import ceil, comb, log, log1p

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, xxhash64

from cardrisk.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    mix64,
    iter_text_slices,
)
from cardrisk.llm.columns import WHITESPACE, text_or_empty

_SHINGLES_PER_BATCH = 256
_SKETCH_SCHEMA = """doc_id long, version long, n_shingles long, digest binary,
             signature array<long>, bands array<long>"""


@dataclass(frozen=True)
class MinHashConfig:
    """Near-duplicate threshold and MinHash sketch parameters.

    Two texts are near duplicates if their shingle sets have a Jaccard similarity of at least
    ``percent`` percent. The LSH bands and the estimate cutoff are derived from this threshold.
    Each has a false negative rate of at most ``miss_chance`` for pairs exactly at the threshold,
    and a much lower rate for more similar pairs.
    """

    percent: int = 80
    shingle_words: int = 5
    minima: int = 320
    bits: int = 2
    miss_chance: float = 1e-6

    def __post_init__(self) -> None:
        if not 10 <= self.percent < 100 or self.minima % 64:
            raise ValueError(
                "percent must be from 10 to 99, and minima a multiple of 64"
            )

    @cached_property
    def banding(self) -> tuple[int, int]:
        """The LSH band count and width, using the widest bands that satisfy ``miss_chance``."""
        widths = range(1, min(self.minima, 64) + 1)
        n_bands = [
            ceil(log(self.miss_chance) / log1p(-((self.percent / 100) ** w)))
            for w in widths
        ]
        return [
            (n, w) for n, w in zip(n_bands, widths, strict=True) if n * w <= self.minima
        ][-1]

    @cached_property
    def lowest_estimate(self) -> float:
        """The minimum estimated similarity for a pair to qualify for an exact comparison."""
        n = self.minima
        p = self.percent / 100 + (1 - self.percent / 100) / 2**self.bits
        cdf = np.cumsum([comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1)])
        return self._corrected(int(np.searchsorted(cdf, self.miss_chance)))

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the sorted, distinct 64-bit shingle hashes of each ASCII-lowercased text.

        A text with fewer than ``shingle_words`` words yields a single shingle containing all of
        them, and a text without words yields none.
        """
        hashes, word_counts = _hash_words(texts)
        counts = np.maximum(
            word_counts - self.shingle_words + 1, np.minimum(word_counts, 1)
        )
        # Zero-pad each text so that short texts still fill one shingle.
        offsets = lengths_to_offsets(word_counts + self.shingle_words)
        padded = np.zeros(offsets[-1] + self.shingle_words, np.uint64)
        padded[concat_ranges(offsets[:-1], word_counts)] = hashes
        shingles = np.zeros(offsets[-1], np.uint64)
        for shift in range(self.shingle_words):
            shingles = mix64(shingles + padded[shift : shift + offsets[-1]])
        return [
            _sorted_unique(shingles[i : i + n])
            for i, n in zip(offsets[:-1], counts, strict=True)
        ]

    def sketch(self, sets: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Compute the bit-packed signature and LSH band keys of each shingle set.

        Signatures are stored as bit planes: bit 0 of every MinHash value, then bit 1, and so on.
        """
        salts = np.arange(self.minima, dtype=np.uint64) << 32
        # Salt and rehash so that the low bits of the MinHash values are independent of each other.
        minhashes = mix64(
            np.array([self._minima_of(shingles) for shingles in sets]) | salts
        )
        bit_planes = [
            (minhashes >> bit).astype(np.uint8) & 1 for bit in range(self.bits)
        ]
        signatures = np.packbits(np.hstack(bit_planes), axis=1).view(np.int64)
        n_bands, width = self.banding
        bands = (
            minhashes[:, : n_bands * width]
            .reshape(len(sets), n_bands, width)
            .sum(axis=2)
        )
        return signatures, bands.view(np.int64)

    def estimate(self, signature: np.ndarray, others: np.ndarray) -> np.ndarray:
        """Estimate the Jaccard similarity of ``signature`` to each of ``others`` by popcount."""
        xor_planes = (
            (others ^ signature)
            .view(np.uint64)
            .reshape(-1, self.bits, self.minima // 64)
        )
        n_mismatches = np.bitwise_count(np.bitwise_or.reduce(xor_planes, axis=1)).sum(
            axis=1
        )
        return self._corrected(self.minima - n_mismatches)

    def _corrected(self, n_matches):
        """Convert a match count to a similarity, correcting for random low-bit collisions."""
        collision_prob = 0.5**self.bits
        return (n_matches / self.minima - collision_prob) / (1 - collision_prob)

    def _minima_of(self, shingles: np.ndarray) -> np.ndarray:
        minhashes = np.full(self.minima, np.iinfo(np.uint32).max, np.uint32)
        values = shingles.astype(np.uint32)[:, None]
        for start in range(0, len(values), _SHINGLES_PER_BATCH):
            permuted = values[start : start + _SHINGLES_PER_BATCH] * self._multipliers
            np.minimum(minhashes, permuted.min(axis=0), out=minhashes)
        return minhashes

    @cached_property
    def _multipliers(self) -> np.ndarray:
        """The hash multipliers, forced to be odd so that each permutes the 32-bit integers."""
        return (
            mix64(np.arange(1, self.minima + 1, dtype=np.uint64)).astype(np.uint32) | 1
        )


def sketch_documents(documents: DataFrame, config: MinHashConfig) -> DataFrame:
    """Compute each row's ``n_shingles``, shingle set ``digest``, ``signature`` and ``bands``.

    ``version`` is a hash of the text, used to identify a row when its id is not unique.
    """

    def sketch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from (
                _sketch_batch(batch[s], config) for s in iter_text_slices(batch["text"])
            )

    return select_versioned_texts(documents).mapInArrow(
        sketch_partition, _SKETCH_SCHEMA
    )


def select_versioned_texts(documents: DataFrame) -> DataFrame:
    """Select ``(doc_id, version, text)``, where ``version`` is a hash of the text."""
    columns = col("doc_id").cast("long"), xxhash64(text_or_empty()), text_or_empty()
    return documents.select(*columns).toDF("doc_id", "version", "text")


def _sketch_batch(batch: pa.RecordBatch, config: MinHashConfig) -> pa.RecordBatch:
    sets = config.shingle_sets(batch["text"])
    signatures, bands = (
        to_list_array(m.ravel(), [m.shape[1]] * len(m)) for m in config.sketch(sets)
    )
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "version": batch["version"],
            "n_shingles": [len(shingles) for shingles in sets],
            "digest": [xxhash.xxh3_128_digest(shingles.tobytes()) for shingles in sets],
            "signature": signatures,
            "bands": bands,
        }
    )


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of word hashes and the word count of each text."""
    trimmed = pc.ascii_trim(pc.ascii_lower(texts), WHITESPACE)
    words = pc.ascii_split_whitespace(pc.if_else(pc.equal(trimmed, ""), None, trimmed))
    dict_encoded = words.flatten().cast(pa.binary()).dictionary_encode()
    vocab = dict_encoded.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocab), np.uint64, len(vocab))
    return (
        hashes[dict_encoded.indices.to_numpy()],
        words.value_lengths().fill_null(0).to_numpy(),
    )


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    is_first = np.ones(len(values), bool)
    is_first[1:] = sorted_values[1:] != sorted_values[:-1]
    return sorted_values[is_first]
