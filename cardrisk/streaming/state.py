"""Exact running aggregates backed by Spark's state store.

There is no watermark: transactions can arrive weeks late or without a valid timestamp, and none may
be dropped. State therefore grows with the number of keys, but every entry has a fixed size.

Streaming aggregations do not support distinct counts, and a per-card set of cities would be
unbounded. Instead, purchases are unioned with one row per new city, and those rows are counted.
"""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from cardrisk.functions.predicates import has_error, is_night
from cardrisk.operators.indicators import CARD_DAY_KEYS, with_day
from cardrisk.operators.reshaping import union_all


def deduplicate_stream(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Emit one row per key, in the micro-batch in which the key first appears.

    A streaming ``dropDuplicates`` shuffles all rows with the same key to one task. Identical rows
    are therefore deduplicated within each Arrow batch first, which limits skew from hot keys.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.table(batch).group_by(batch.schema.names, use_threads=False)
            yield from groups.aggregate([]).to_batches()

    return df.mapInArrow(deduplicate_batches, df.schema).dropDuplicates(list(keys))


def running_card_days(purchases: DataFrame) -> DataFrame:
    """Compute the ``indicators.card_days`` metrics incrementally as purchases arrive."""
    purchases = with_day(purchases)
    measures = purchases.select(
        *CARD_DAY_KEYS,
        "amount_value",
        is_night(col("hour")).alias("at_night"),
        has_error(col("errors")).alias("failed"),
    )
    visits = purchases.select(*CARD_DAY_KEYS, "merchant_city").dropna(
        subset="merchant_city"
    )
    return (
        union_all([measures, deduplicate_stream(visits, visits.columns)])
        .groupBy(CARD_DAY_KEYS)
        .agg(
            count("amount_value").alias("tx_count"),
            F.sum("amount_value").alias("total_amount"),
            count("merchant_city").alias("city_count"),
            count_if("at_night").alias("night_count"),
            count_if("failed").alias("error_count"),
        )
    )


def running_card_totals(purchases: DataFrame) -> DataFrame:
    """Compute the ``indicators.card_totals`` metrics incrementally as purchases arrive."""
    measures = purchases.select("card_id", "amount_value")
    city_or_day = with_day(purchases).selectExpr(
        "card_id", "stack(2, merchant_city, NULL, NULL, day) AS (merchant_city, day)"
    )
    return (
        union_all([measures, deduplicate_stream(city_or_day, city_or_day.columns)])
        .groupBy("card_id")
        .agg(
            count("amount_value").alias("tx_count"),
            F.sum("amount_value").alias("total_amount"),
            count("merchant_city").alias("city_count"),
            count("day").alias("active_days"),
        )
    )
