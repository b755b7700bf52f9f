"""Many-to-one joins that handle skewed join keys.

A single company card, online shop or null key can account for a third of all rows, and a plain
shuffle join would send all of them to one task. The two sides must not share column names.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    lit,
    octet_length,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

BROADCAST_LIMIT_BYTES = 128 * 1024 * 1024

_ROW_OVERHEAD_BYTES = 24
_FIELD_BYTES = 8

_CACHED_TASK_BYTES = 32 * 1024 * 1024
_PROBE_FRACTION = 0.01
_MIN_PROBE_HITS = 3


class KeyCounts(NamedTuple):
    """A table containing the join key columns, and the name of its per-key row count column."""

    table: DataFrame
    column: str


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: Mapping[str, str],
    how: Literal["left", "inner"] = "left",
    *,
    match_nulls: bool = False,
    lookup_bytes: int | None = None,
    skewed_like: DataFrame | KeyCounts | None = None,
) -> DataFrame:
    """Join ``rows`` to a ``lookup`` with unique keys. ``on`` maps row columns to lookup columns.

    Broadcasts the lookup if it is small enough, and otherwise falls back to :func:`salted_join`.
    Measuring its size triggers a Spark job, unless ``lookup_bytes`` provides an upper bound.
    """
    if _is_broadcast_enabled(rows.sparkSession):
        size = measure_bytes(lookup) if lookup_bytes is None else lookup_bytes
        if size <= BROADCAST_LIMIT_BYTES:
            return rows.join(broadcast(lookup), _key_conditions(on, match_nulls), how)
    return salted_join(
        rows, lookup, on, how, match_nulls=match_nulls, skewed_like=skewed_like
    )


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: Mapping[str, str],
    how: Literal["left", "inner"] = "left",
    *,
    match_nulls: bool = False,
    skewed_like: DataFrame | KeyCounts | None = None,
) -> DataFrame:
    """Run a shuffle join that salts hot keys across all tasks and replicates their lookup rows.

    Detecting hot keys scans ``rows``. If they are expensive to compute, pass their source table
    as ``skewed_like``, or pass its :class:`KeyCounts` to skip the scan. The result always matches
    that of an unsalted join.
    """
    plan = _SaltingPlan(rows if skewed_like is None else skewed_like, list(on))
    replicated_lookup = plan.copy(lookup, list(on.values()))
    return _join_salted(
        plan.spread(rows), replicated_lookup, _key_conditions(on, match_nulls), how
    )


@contextmanager
def repeated_lookup_join(
    rows: DataFrame,
    on: Mapping[str, str],
    lookup_bytes: int,
    then_grouped_by: Sequence[str],
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that inner-joins the same rows to successive lookup tables.

    The rows are salted and shuffled once, and cached until the context exits; lost cache blocks are
    recomputed from ``rows``. If the lookups are too large to broadcast, the rows are partitioned by
    join key so that only the lookup is shuffled. Otherwise they are partitioned by
    ``then_grouped_by`` for the downstream aggregation.
    """
    spark = rows.sparkSession
    conditions = _key_conditions(on)
    use_broadcast = fits_broadcast(spark, lookup_bytes)
    keys = list(then_grouped_by if use_broadcast else on)
    plan = _SaltingPlan(rows, keys)
    salted_keys = [*keys, "_salt"]
    # Spark does not coalesce small partitions of a cached table, so set the partition count here.
    target_partitions = max(
        spark.sparkContext.defaultParallelism, measure_bytes(rows) // _CACHED_TASK_BYTES
    )
    num_partitions = min(target_partitions, _get_shuffle_partitions(spark))
    salted_rows = (
        plan.spread(rows)
        .repartition(num_partitions, *salted_keys)
        .sortWithinPartitions(salted_keys)
    )

    def join_lookup(lookup: DataFrame) -> DataFrame:
        if use_broadcast:
            return salted_rows.join(broadcast(lookup), conditions).drop("_salt")
        return _join_salted(
            salted_rows, plan.copy(lookup, list(on.values())), conditions, "inner"
        )

    try:
        salted_rows.persist().count()
        yield join_lookup
    finally:
        salted_rows.unpersist()


def fits_broadcast(spark: SparkSession, size: int) -> bool:
    """Return whether a table measuring ``size`` bytes can be broadcast."""
    return _is_broadcast_enabled(spark) and size <= BROADCAST_LIMIT_BYTES


def measure_bytes(df: DataFrame) -> int:
    """Return the uncompressed size of a flat table in bytes, which is zero only if it is empty."""
    varlen_cols = [
        name for name, data_type in df.dtypes if data_type in ("string", "binary")
    ]
    row_count, *varlen_bytes = df.agg(
        F.count("*"), *[F.sum(octet_length(c)) for c in varlen_cols]
    ).first()
    return row_count * estimate_fixed_row_bytes(df) + sum(
        size or 0 for size in varlen_bytes
    )


def estimate_fixed_row_bytes(df: DataFrame) -> int:
    """Estimate the uncompressed row size of a flat table, excluding variable-length data."""
    return _ROW_OVERHEAD_BYTES + _FIELD_BYTES * len(df.columns)


class _SaltingPlan:
    """Determines the number of salts per key. Affects only load balancing, never the result."""

    def __init__(self, rows: DataFrame | KeyCounts, keys: Sequence[str]):
        counts = rows if isinstance(rows, KeyCounts) else _sample_key_counts(rows)
        self._keys = keys
        self._types = [counts.table.schema[key].dataType for key in keys]
        self._partitions = _get_shuffle_partitions(counts.table.sparkSession)
        self._hot_hashes = self._find_hot_hashes(counts)

    def spread(self, rows: DataFrame) -> DataFrame:
        # Salt by partition id: unlike a hash, it separates identical rows, and unlike a random
        # number, it is deterministic across task retries.
        return rows.withColumn(
            "_salt", spark_partition_id() % self._salt_count(self._keys)
        )

    def copy(self, lookup: DataFrame, keys: Sequence[str]) -> DataFrame:
        salts = sequence(lit(0), self._salt_count(keys) - 1)
        return lookup.withColumn("_copy", explode(salts))

    def _salt_count(self, keys: Sequence[str]) -> Column:
        return when(
            self._hash(keys).isin(self._hot_hashes), self._partitions
        ).otherwise(1)

    def _find_hot_hashes(self, counts: KeyCounts) -> list[int]:
        """Return the hashes of keys that would fill at least half of an average partition."""
        max_hot_keys = 2 * self._partitions
        hashed = counts.table.select(self._hash(self._keys), counts.column).toDF(
            "key", "hits"
        )
        aggregated = hashed.rollup("key").agg(F.sum("hits").alias("hits"))
        counts_by_hash = dict(aggregated.orderBy(desc("hits")).take(max_hot_keys + 1))
        total = counts_by_hash.pop(None, 0)
        threshold = max(_MIN_PROBE_HITS, total / max_hot_keys)
        return [
            key_hash for key_hash, count in counts_by_hash.items() if count >= threshold
        ]

    def _hash(self, keys: Sequence[str]) -> Column:
        return xxhash64(
            *[col(k).try_cast(t) for k, t in zip(keys, self._types, strict=True)]
        )


def _sample_key_counts(rows: DataFrame) -> KeyCounts:
    return KeyCounts(
        rows.sample(_PROBE_FRACTION, seed=0).withColumn("_hits", lit(1)), "_hits"
    )


def _key_conditions(on: Mapping[str, str], match_nulls: bool = False) -> list[Column]:
    pairs = [(col(left), col(right)) for left, right in on.items()]
    return [
        left.eqNullSafe(right) if match_nulls else left == right
        for left, right in pairs
    ]


def _join_salted(
    salted_rows: DataFrame,
    replicated_lookup: DataFrame,
    conditions: list[Column],
    how: str,
) -> DataFrame:
    same_salt = col("_salt") == col("_copy")
    # Force a sort-merge join: Spark estimates from compressed size and might otherwise broadcast
    # a lookup that was measured as too large.
    return salted_rows.join(
        replicated_lookup.hint("merge"), [*conditions, same_salt], how
    ).drop("_salt", "_copy")


def _is_broadcast_enabled(spark: SparkSession) -> bool:
    """Return whether auto-broadcast is enabled. This module's broadcasts follow that setting."""
    return not spark.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-")


def _get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
