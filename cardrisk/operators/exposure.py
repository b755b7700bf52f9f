"""Merchant and category exposure to payment errors, flagged activity and subsequent fraud."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    lit,
    sqrt,
    try_divide,
)

from cardrisk.functions.ratios import percentage
from cardrisk.operators.activity import activity_aggregates, avg_amount, error_pct
from cardrisk.operators.cleaning import drop_missing_card_or_timestamp
from cardrisk.operators.enrichment import with_category
from cardrisk.operators.indicators import with_day
from cardrisk.operators.joins import lookup_join
from cardrisk.sources.workspace import ScratchSpace, materialize


def with_flagged_day(purchases: DataFrame, suspicious_days: DataFrame) -> DataFrame:
    """Add ``day`` and ``on_flagged_day``: whether the purchase's card was flagged that day."""
    flagged = suspicious_days.select(
        col("card_id").alias("flagged_card"),
        col("day").alias("flagged_day"),
        lit(True).alias("on_flagged_day"),
    )
    join_keys = {"card_id": "flagged_card", "day": "flagged_day"}
    joined = lookup_join(
        with_day(purchases),
        materialize(flagged, "flagged-days"),
        join_keys,
        match_nulls=True,
    )
    return joined.drop(*join_keys.values()).fillna({"on_flagged_day": False})


def category_risk_profile(
    purchases: DataFrame, suspicious_days: DataFrame, categories: DataFrame
) -> DataFrame:
    """Compute mean amount, error rate and percentage of purchases on flagged days per category."""
    return (
        with_category(with_flagged_day(purchases, suspicious_days), categories)
        .groupBy("merchant_category")
        .agg(*activity_aggregates(), _flagged_pct())
        .select(
            "merchant_category", "tx_count", avg_amount(), error_pct(), "flagged_pct"
        )
    )


def merchant_risk_history(
    purchases: DataFrame, suspicious_days: DataFrame
) -> DataFrame:
    """Compute card count, error rate and percentage of purchases on flagged days per merchant."""
    return (
        with_flagged_day(purchases, suspicious_days)
        .groupBy("merchant_id")
        .agg(
            *activity_aggregates(),
            count_distinct("card_id").alias("card_count"),
            _flagged_pct()
        )
        .select("merchant_id", "tx_count", "card_count", error_pct(), "flagged_pct")
    )


def common_points_of_purchase(
    purchases: DataFrame,
    labels: DataFrame,
    lookback_days: int = 30,
    min_cards: int = 3,
    min_lift: float = 2.0,
    min_z_score: float = 3.0,
) -> DataFrame:
    """Find merchants whose customers were defrauded unusually often, suggesting a card data breach.

    A card counts as defrauded for a merchant if it was used there in the ``lookback_days`` days
    before the day of its first confirmed fraud. ``base_pct`` is the rate of such cards over all
    merchants, and ``lift`` is a merchant's own rate divided by that baseline. A merchant is
    returned if it has at least ``min_cards`` such cards, a lift of at least ``min_lift``, and a
    count at least ``min_z_score`` Poisson standard deviations above the expected count.
    """
    visits = with_day(drop_missing_card_or_timestamp(purchases)).select(
        "id", "card_id", "merchant_id", "day"
    )
    with ScratchSpace() as scratch:
        visits = scratch.materialize(visits, "visits")
        first_frauds = (
            lookup_join(
                visits, labels.filter("is_fraud"), {"id": "transaction_id"}, "inner"
            )
            .groupBy(col("card_id").alias("defrauded_card"))
            .agg(F.min("day").alias("first_fraud"))
        )
        first_frauds = scratch.materialize(first_frauds, "first-frauds")
        in_lookback_window = datediff("first_fraud", "day").between(1, lookback_days)
        merchants = (
            lookup_join(visits.dropna(), first_frauds, {"card_id": "defrauded_card"})
            .groupBy("merchant_id", "card_id")
            .agg(F.max(in_lookback_window).alias("came_before"))
            .groupBy("merchant_id")
            .agg(count("*"), count_if("came_before"))
            .toDF("merchant_id", "card_count", "defrauded_card_count")
        )
        merchants = materialize(merchants, "merchant-exposure")

    card_count = col("card_count")
    defrauded_count = col("defrauded_card_count")
    totals = merchants.agg(F.sum(card_count), F.sum(defrauded_count)).first()
    total_cards, total_defrauded = (lit(total).cast("long") for total in totals)
    expected_count = try_divide(
        card_count.cast("double") * total_defrauded, total_cards
    )
    return merchants.select(
        "*",
        percentage(defrauded_count, card_count).alias("defrauded_pct"),
        percentage(total_defrauded, total_cards).alias("base_pct"),
        try_divide(defrauded_count, expected_count).alias("lift"),
    ).filter(
        (defrauded_count >= min_cards)
        & (col("lift") >= min_lift)
        & (defrauded_count - expected_count >= min_z_score * sqrt(expected_count))
    )


def _flagged_pct() -> Column:
    return percentage(count_if("on_flagged_day"), count("*")).alias("flagged_pct")
