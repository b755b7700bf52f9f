"""Quantiles of purchase amounts. Results are always observed amounts, never interpolated."""

import math
from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, GroupedData, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    lit,
    percentile_approx,
    struct,
)

from cardrisk.functions.parsing import MONEY_TYPE
from cardrisk.sources.workspace import materialize

_NUM_BUCKETS = 4_096

# Amounts below this have at most 15 digits and round-trip through a double without precision loss.
_DOUBLE_PRECISION_LIMIT = 1e13


def approximate_quantiles(
    purchases: DataFrame,
    quantiles: Mapping[str, float],
    by: Sequence[str] = (),
    rank_error: float = 0.01,
) -> DataFrame:
    """Return ``tx_count`` and one column per named quantile for each group, within ``rank_error``.

    Every task builds a Greenwald-Khanna sketch per group, and only the sketches are shuffled.
    """
    amount = col("amount_value")
    # Merging sketches loses some accuracy, so build them with a tighter error bound than requested.
    accuracy = math.ceil(4 / rank_error)
    percentiles = percentile_approx(
        amount.cast("double"), list(quantiles.values()), accuracy
    )
    estimates = purchases.groupBy(*by).agg(
        count("*").alias("tx_count"),
        *[percentiles[i].alias(name) for i, name in enumerate(quantiles)],
    )
    estimates = materialize(estimates, "quantiles")
    max_estimates = estimates.agg(*[F.max(name) for name in quantiles]).first()
    for name, value in zip(quantiles, max_estimates, strict=True):
        if value is not None and value >= _DOUBLE_PRECISION_LIMIT:
            estimates = _restore_exact_amounts(estimates, name, purchases, by)
    return estimates.withColumns(
        {name: col(name).cast(MONEY_TYPE) for name in quantiles}
    )


def exact_quantile(
    purchases: DataFrame, quantile: Fraction, output_col: str
) -> DataFrame:
    """Return one row with the amount at rank ``ceil(quantile * n)``, or null for empty input.

    Spark's exact percentiles collect every distinct value in one task. This instead builds a
    histogram and repeatedly refines the bucket containing the target rank. The purchases are
    scanned once, and their distinct amounts at most six times.
    """
    cents = (col("amount_value") * 100).cast("long")
    counts = purchases.groupBy("amount_value").count().withColumn("cents", cents)
    candidates = materialize(counts, "amount-counts")
    bucket = _summarize_buckets(candidates.groupBy()).first()
    rank = max(1, math.ceil(quantile * (bucket.rows or 0)))
    while bucket.low != bucket.high:
        bucket, rank = _refine_bucket(candidates, bucket, rank)
        candidates = candidates.filter(col("cents").between(bucket.low, bucket.high))
    return candidates.agg(F.min("amount_value").alias(output_col))


def _refine_bucket(candidates: DataFrame, bucket: Row, rank: int) -> tuple[Row, int]:
    """Return the sub-bucket containing ``rank`` and the relative rank within that sub-bucket."""
    width = (bucket.high - bucket.low) // _NUM_BUCKETS + 1
    sub_bucket_id = call_function("div", col("cents") - bucket.low, lit(width))
    sub_buckets = _summarize_buckets(candidates.groupBy(sub_bucket_id)).collect()
    for sub_bucket in sorted(sub_buckets, key=lambda row: row.low):
        if rank <= sub_bucket.rows:
            return sub_bucket, rank
        rank -= sub_bucket.rows
    raise ValueError("the quantile must not exceed 1")


def _summarize_buckets(grouped: GroupedData) -> DataFrame:
    return grouped.agg(
        F.min("cents").alias("low"),
        F.max("cents").alias("high"),
        F.sum("count").alias("rows"),
    )


def _restore_exact_amounts(
    estimates: DataFrame, quantile_col: str, purchases: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Replace each double in ``quantile_col`` with an amount from its group that casts to it."""
    join_keys = [*by, quantile_col]
    amounts = (
        purchases.withColumn(quantile_col, col("amount_value").cast("double"))
        .groupBy(struct(*join_keys).alias("key"))
        .agg(F.min("amount_value").alias("exact"))
    )
    joined = estimates.join(amounts, struct(*join_keys) == col("key"), "left")
    return joined.withColumn(quantile_col, col("exact")).select(*estimates.columns)
