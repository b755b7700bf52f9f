"""Distributed row sampling, replication and salting of skewed groups."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    least,
    lit,
    nvl,
    pmod,
    sequence,
    xxhash64,
)

from cardrisk.operators.joins import lookup_join, estimate_fixed_row_bytes
from cardrisk.sources.workspace import ScratchSpace

_HASH_RANGE = 2**53
_REPEATS_PER_TASK = 256


def hash_uniform(*keys: Column | str) -> Column:
    """Hash the keys to a deterministic pseudo-random number in [0, 1)."""
    return pmod(xxhash64(*keys), lit(_HASH_RANGE)) / _HASH_RANGE


def bounded_sample(df: DataFrame, sample_key: Column, max_rows: int) -> DataFrame:
    """Return up to ``max_rows`` rows with the lowest :func:`hash_uniform` key, in ascending order.

    Rows are prefiltered by a threshold so that each task contributes fewer rows to the final sort.
    """
    fraction = (1.2 * max_rows + 100) / max(df.count(), 1)
    return (
        df.filter(sample_key < fraction)
        .orderBy(sample_key, *df.columns)
        .limit(max_rows)
    )


def repeat_rows(df: DataFrame, count_col: str) -> DataFrame:
    """Replicate each row ``count_col`` times, distributing the copies across tasks.

    Counts must be positive. The ``copy`` column holds the zero-based index of each copy.
    """
    last_index = col(count_col).cast("long") - 1
    chunk_starts = sequence(lit(0).cast("long"), last_index, lit(_REPEATS_PER_TASK))
    chunks = df.withColumn("copy", explode(chunk_starts)).repartition(count_col, "copy")
    copy_indices = sequence(
        "copy", least(col("copy") + _REPEATS_PER_TASK - 1, last_index)
    )
    return chunks.withColumn("copy", explode(copy_indices))


class GroupSplits:
    """Salts skewed groups by splitting each into buckets of roughly ``max_weight``."""

    def __init__(
        self,
        rows: DataFrame,
        key: str,
        weight: Column,
        max_weight: int,
        scratch: ScratchSpace,
    ):
        num_buckets = ceil(F.sum(weight) / max_weight).alias("pieces")
        skewed_keys = (
            rows.groupBy(col(key).alias("_heavy")).agg(num_buckets).filter("pieces > 1")
        )
        self._key = key
        self._heavy, self._count = scratch.materialize_counted(
            skewed_keys, "heavy-groups"
        )

    def one_of(self, df: DataFrame, *keys: str) -> DataFrame:
        """Assign each row to one salt bucket (``piece``) of its group by hashing ``keys``."""
        return self._with_piece(df, pmod(xxhash64(*keys), nvl("pieces", lit(1))))

    def all_of(self, df: DataFrame) -> DataFrame:
        """Replicate each row to every salt bucket (``piece``) of its group."""
        salts = sequence(lit(0).cast("long"), nvl("pieces", lit(1)) - 1)
        return self._with_piece(df, explode(salts))

    def _with_piece(self, df: DataFrame, salt: Column) -> DataFrame:
        lookup_bytes = self._count * estimate_fixed_row_bytes(self._heavy)
        joined = lookup_join(
            df, self._heavy, {self._key: "_heavy"}, lookup_bytes=lookup_bytes
        )
        return joined.withColumn("piece", salt).drop(*self._heavy.columns)
