"""Per-card spending patterns and anomalies over time.

Windows run over daily aggregates rather than purchases, so even the busiest card's partition has
at most one row per calendar day.
"""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    grouping,
    row_number,
    try_divide,
    unix_date,
    when,
)

from cardrisk.functions.predicates import has_error, is_night
from cardrisk.functions.ratios import sample_stddev
from cardrisk.operators.activity import activity_aggregates
from cardrisk.operators.cleaning import drop_missing_card_or_timestamp
from cardrisk.operators.indicators import CARD_DAY_KEYS, with_day
from cardrisk.operators.joins import KeyCounts, lookup_join
from cardrisk.settings import DEFAULT_LIMITS
from cardrisk.sources.workspace import materialize

_OVERALL_METRICS = ("error_share", "stddev_amount", "night_count", "merchant_risk")


def compute_spending_variability(purchases: DataFrame) -> DataFrame:
    """Compute the unrounded mean and sample standard deviation of each card's amounts."""
    amount = col("amount_value")
    return purchases.groupBy("card_id").agg(
        count("*").alias("tx_count"),
        (F.sum(amount).cast("double") / count("*")).alias("mean_amount"),
        sample_stddev(amount).alias("stddev_amount"),
    )


def spending_breaks(
    purchases: DataFrame, threshold: int | Decimal = DEFAULT_LIMITS.max_amount
) -> DataFrame:
    """Compare each card-day total above ``threshold`` with the card's mean on prior active days."""
    card_window = Window.partitionBy("card_id").orderBy("day")
    prior_window = card_window.rowsBetween(Window.unboundedPreceding, -1)
    prior_days = count("*").over(prior_window)
    prior_mean = try_divide(
        F.sum("total_amount").over(prior_window).cast("double"), prior_days
    )
    return (
        _aggregate_daily_activity(purchases)
        .select(*CARD_DAY_KEYS, "total_amount")
        .withColumns({"prior_days": prior_days, "prior_mean": prior_mean})
        .filter(col("total_amount") > threshold)
        .withColumn(
            "times_usual", col("total_amount").cast("double") / col("prior_mean")
        )
    )


def active_day_streaks(purchases: DataFrame) -> DataFrame:
    """Return each card's streaks of consecutive active days, including single-day streaks."""
    return _find_streaks(purchases).select(
        "card_id", "start_day", "end_day", "day_count", "tx_count"
    )


def card_indicator_table(purchases: DataFrame) -> DataFrame:
    """Compute seven unrounded fraud indicators per non-null card ID, for use as model features.

    ``merchant_risk`` is the merchant error rate averaged over the card's purchases.
    Purchases are scanned twice: once for merchant error rates and once for the card metrics.
    """
    grouped = _aggregate_by_city_and_by_day(_with_merchant_error_share(purchases))
    per_day = grouped.groupBy(CARD_DAY_KEYS).agg(
        count("city").alias("city_count"),
        F.max("daily_tx").alias("daily_tx"),
        *[F.max(name).alias(name) for name in _OVERALL_METRICS],
    )
    streaks = per_day.withColumn("run", _streak_id()).groupBy("card_id", "run")
    max_aggs = [
        F.max(name).alias(name)
        for name in ("daily_tx", "city_count", *_OVERALL_METRICS)
    ]
    return (
        streaks.agg(count("day").alias("day_count"), *max_aggs)
        .groupBy("card_id")
        .agg(F.max("day_count").alias("longest_streak"), *max_aggs)
        .select(
            "card_id",
            col("daily_tx").alias("max_daily_tx"),
            "city_count",
            "error_share",
            "stddev_amount",
            "night_count",
            "longest_streak",
            "merchant_risk",
        )
    )


def _with_merchant_error_share(purchases: DataFrame) -> DataFrame:
    """Add ``merchant_error_share`` to purchases that have a card ID.

    The same aggregation counts purchases per merchant, which the join uses to detect skewed keys.
    """
    merchants = purchases.groupBy("merchant_id").agg(
        _error_share().alias("merchant_error_share"),
        count("card_id").alias("purchases"),
    )
    merchants = materialize(merchants, "merchant-error-shares")
    return lookup_join(
        purchases.filter(col("card_id").isNotNull()),
        merchants.select(
            col("merchant_id").alias("rated_merchant"), "merchant_error_share"
        ),
        {"merchant_id": "rated_merchant"},
        skewed_like=KeyCounts(merchants, "purchases"),
    )


def _aggregate_by_city_and_by_day(enriched_purchases: DataFrame) -> DataFrame:
    """Aggregate per card-city and per card-day, plus one row per card with ``_OVERALL_METRICS``."""
    df = with_day(enriched_purchases).withColumnRenamed("merchant_city", "city")
    metrics = (
        _error_share(),
        sample_stddev(col("amount_value")),
        count_if(is_night(col("hour"))),
        avg("merchant_error_share"),
    )
    is_overall = grouping("city") + grouping("day") == 2
    named_metrics = zip(_OVERALL_METRICS, metrics, strict=True)
    return df.groupingSets(
        [["card_id"], ["card_id", "city"], CARD_DAY_KEYS], *CARD_DAY_KEYS, "city"
    ).agg(
        when(col("day").isNull(), 0).otherwise(count("*")).alias("daily_tx"),
        *[when(is_overall, metric).alias(name) for name, metric in named_metrics],
    )


def _error_share() -> Column:
    return count_if(has_error(col("errors"))) / count("*")


def _streak_id() -> Column:
    """Return a gaps-and-islands key: the day minus its row number is constant within a streak."""
    return unix_date("day") - row_number().over(
        Window.partitionBy("card_id").orderBy("day")
    )


def _aggregate_daily_activity(purchases: DataFrame) -> DataFrame:
    return (
        with_day(drop_missing_card_or_timestamp(purchases))
        .groupBy(CARD_DAY_KEYS)
        .agg(*activity_aggregates())
    )


def _find_streaks(purchases: DataFrame) -> DataFrame:
    return (
        _aggregate_daily_activity(purchases)
        .withColumn("run", _streak_id())
        .groupBy("card_id", "run")
        .agg(
            F.min("day").alias("start_day"),
            F.max("day").alias("end_day"),
            count("*").alias("day_count"),
            F.sum("tx_count").alias("tx_count"),
        )
    )
