"""Lookup tables for streams, materialized at startup to avoid recomputation per micro-batch."""

from collections.abc import Mapping
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftrightunsigned,
    xxhash64,
)

from cardrisk.operators.joins import fits_broadcast, lookup_join, measure_bytes
from cardrisk.sources.workspace import materialize

# Maximum number of 64-bit words (one per row) in a Bloom filter. Caps its broadcast at 40 MB.
_BLOOM_FILTER_WORDS = 2**20


class MaterializedLookup:
    """A lookup table materialized and measured once. ``on`` maps its single integer join key."""

    def __init__(self, lookup_df: DataFrame, on: Mapping[str, str]):
        ((self._row_key, self._key),) = on.items()
        self._table = materialize(lookup_df, "lookup")
        self._bytes = measure_bytes(self._table)

    def join(
        self, batch_df: DataFrame, how: Literal["left", "inner"] = "left"
    ) -> DataFrame:
        """Join a micro-batch to the lookup table.

        If the lookup is too large to broadcast and the batch has few keys, a semi join on those
        keys prunes the lookup to avoid shuffling it. Otherwise the batch's hot keys are salted, as
        in any other job.
        """
        spark = batch_df.sparkSession
        lookup_df = self._table
        size_bytes = self._bytes
        if not fits_broadcast(spark, size_bytes):
            keys_df = batch_df.select(col(self._row_key).alias(self._key)).distinct()
            if fits_broadcast(spark, measure_bytes(keys_df)):
                lookup_df = lookup_df.join(broadcast(keys_df), self._key, "left_semi")
                size_bytes = None
        return lookup_join(
            batch_df,
            lookup_df,
            {self._row_key: self._key},
            how,
            lookup_bytes=size_bytes,
        )

    def sieve(self, stream: DataFrame) -> DataFrame:
        """Pre-filter a stream with a Bloom filter of the lookup keys, without a shuffle.

        All matching rows pass, along with some false positives. The filter has a fixed size, so a
        larger lookup only raises the false positive rate.
        """
        word_index, bit_mask = _bloom_filter_position(self._key)
        bloom_df = self._table.groupBy(word_index.alias("_word")).agg(
            bit_or(bit_mask).alias("_bits")
        )
        word_index, bit_mask = _bloom_filter_position(self._row_key)
        is_set = (word_index == col("_word")) & (col("_bits").bitwiseAND(bit_mask) != 0)
        return stream.join(
            broadcast(materialize(bloom_df, "sieve")), is_set, "left_semi"
        )


def _bloom_filter_position(key: str) -> tuple[Column, Column]:
    key_hash = xxhash64(col(key).cast("long"))
    bit_index = shiftrightunsigned(key_hash, 58).cast("int")
    bit_mask = call_function("shiftleft", lit(1).cast("long"), bit_index)
    return pmod(key_hash, lit(_BLOOM_FILTER_WORDS)), bit_mask
