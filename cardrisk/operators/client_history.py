"""Per-client history across all cards. Purchases without a client or timestamp are excluded."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, col, count, lag, min_by, when, zeroifnull

from cardrisk.functions.clock import (
    SECONDS_PER_HOUR,
    month_start,
    round_down,
    to_seconds,
)
from cardrisk.functions.parsing import MONEY_TOTAL_TYPE
from cardrisk.operators.activity import activity_aggregates, activity_rollup_aggregates
from cardrisk.operators.cleaning import drop_missing_card_or_timestamp
from cardrisk.operators.enrichment import with_category_label
from cardrisk.operators.joins import lookup_join

_CLIENT = "card_client_id"
_CATEGORY = "merchant_category"

# Balances the two window sizes: seconds per bucket roughly equal the buckets in a few years.
_TIME_BUCKET_SECONDS = 3 * SECONDS_PER_HOUR


def client_monthly_history(purchases: DataFrame, cards: DataFrame) -> DataFrame:
    """Aggregate activity per client and month, with the prior month's total and a running total."""
    card_months = (
        drop_missing_card_or_timestamp(purchases)
        .groupBy("card_id", month_start(col("ts")).alias("month_start"))
        .agg(*activity_aggregates())
    )
    client_months = (
        card_months.join(_get_card_owners(cards), col("card_id") == col("card_ref_id"))
        .groupBy(_CLIENT, "month_start")
        .agg(*activity_rollup_aggregates(), count("*").alias("card_count"))
    )
    window = Window.partitionBy(_CLIENT).orderBy("month_start")
    is_consecutive = add_months(lag("month_start").over(window), 1) == col(
        "month_start"
    )
    return client_months.select(
        _CLIENT,
        "month_start",
        "tx_count",
        "total_amount",
        "card_count",
        "error_count",
        when(is_consecutive, lag("total_amount").over(window)).alias("previous_amount"),
        F.sum("total_amount")
        .over(window)
        .cast(MONEY_TOTAL_TYPE)
        .alias("running_amount"),
    )


def new_category_purchases(
    purchases: DataFrame, cards: DataFrame, categories: DataFrame
) -> DataFrame:
    """Return each client's first purchase per category, with the count of strictly earlier ones.

    A single window per client would send all of the largest client's rows to one task. To avoid
    this skew, prior purchases are counted in two stages: over per-second counts within a time
    bucket, then over bucket totals. The date range and number of categories bound both windows.
    """
    categorized = with_category_label(
        drop_missing_card_or_timestamp(purchases), categories
    ).dropna(subset=[_CATEGORY])
    per_second = (
        lookup_join(
            categorized, _get_card_owners(cards), {"card_id": "card_ref_id"}, "inner"
        )
        .groupBy(_CLIENT, _CATEGORY, "ts")
        .agg(
            F.min("id").alias("id"),
            min_by("amount_value", "id").alias("amount_value"),
            count("*").alias("tx_count"),
        )
    )
    ts_seconds = to_seconds(col("ts"))
    per_bucket = (
        per_second.withColumn("period", round_down(ts_seconds, _TIME_BUCKET_SECONDS))
        .withColumn(
            "prior_tx_count", _count_prior_purchases(ts_seconds, _CLIENT, "period")
        )
        .groupBy(_CLIENT, "period", _CATEGORY)
        .agg(*_earliest_value_aggregates(), F.sum("tx_count").alias("tx_count"))
    )
    total_prior_count = col("prior_tx_count") + _count_prior_purchases(
        col("period"), _CLIENT
    )
    return (
        per_bucket.withColumn("prior_tx_count", total_prior_count)
        .groupBy(_CLIENT, _CATEGORY)
        .agg(*_earliest_value_aggregates())
    )


def _get_card_owners(cards: DataFrame) -> DataFrame:
    return cards.filter(col(_CLIENT).isNotNull()).select("card_ref_id", _CLIENT)


def _count_prior_purchases(time: Column, *keys: str) -> Column:
    """Sum ``tx_count`` over rows with the same keys and a strictly earlier time."""
    window = (
        Window.partitionBy(*keys)
        .orderBy(time)
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    return zeroifnull(F.sum("tx_count").over(window))


def _earliest_value_aggregates() -> list[Column]:
    names = ("id", "ts", "amount_value", "prior_tx_count")
    return [min_by(name, "ts").alias(name) for name in names]
