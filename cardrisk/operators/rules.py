"""Rules that flag card-days exceeding the purchase count, city count or total amount limits."""

from collections.abc import Sequence
from dataclasses import asdict
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    lit,
    sort_array,
)

from cardrisk.functions.risk import is_flagged, format_suspicion_reason
from cardrisk.operators.indicators import CARD_DAY_KEYS
from cardrisk.operators.ranking import top_n
from cardrisk.operators.reshaping import aggregate_into_rows
from cardrisk.settings import DEFAULT_LIMITS, RuleLimits


def suspicious_days(
    card_days: DataFrame, limits: RuleLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Return the card-days that trigger a rule, each with a human-readable ``reason``."""
    return card_days.filter(is_flagged(limits)).select(
        *CARD_DAY_KEYS,
        "tx_count",
        "total_amount",
        "city_count",
        "error_pct",
        format_suspicion_reason(limits).alias("reason"),
    )


def top_suspicious_days(suspicious_days: DataFrame, n: int = 20) -> DataFrame:
    """Return the top ``n`` flagged card-days by purchase count."""
    return top_n(suspicious_days.drop("error_pct"), n, "tx_count", CARD_DAY_KEYS)


def suspicious_card_ids(suspicious_days: DataFrame) -> DataFrame:
    """Return the distinct ids of cards flagged at least once."""
    return suspicious_days.select("card_id").distinct()


def suspicious_card_summary(suspicious_days: DataFrame) -> DataFrame:
    """Return the number of flagged days and the sorted distinct reasons for each flagged card.

    A card has at most one reason per calendar day, which bounds the size of the array.
    """
    return suspicious_days.groupBy("card_id").agg(
        count("*").alias("suspicious_day_count"),
        sort_array(collect_set("reason")).alias("reasons"),
    )


def top_suspicious_cards(suspicious_days: DataFrame, n: int = 10) -> DataFrame:
    """Return the top ``n`` cards by number of flagged days."""
    return top_n(
        suspicious_card_summary(suspicious_days), n, "suspicious_day_count", ["card_id"]
    )


def suspicious_counts(suspicious_days: DataFrame) -> DataFrame:
    """Count flagged card-days and distinct flagged cards. Null card ids count as one card."""
    per_card = suspicious_days.groupBy("card_id").count()
    return per_card.agg(
        coalesce(F.sum("count"), lit(0)).alias("day_count"),
        count("*").alias("card_count"),
    )


def rule_limit_sweep(
    card_days: DataFrame,
    max_tx: Sequence[int] = (5, 10, 20),
    max_cities: Sequence[int] = (2, 3, 5),
    max_amount: Sequence[int] = (500, 1000, 2000),
) -> DataFrame:
    """Compute :func:`suspicious_counts` for every combination of limits.

    Each combination adds one aggregate per card, so card-days are scanned once and not replicated.
    """
    limits_by_column = {
        f"days_{i}": RuleLimits(*limits)
        for i, limits in enumerate(product(max_tx, max_cities, max_amount))
    }
    strictest_limits = RuleLimits(min(max_tx), min(max_cities), min(max_amount))
    per_card = (
        card_days.filter(is_flagged(strictest_limits))
        .groupBy("card_id")
        .agg(
            *[
                count_if(is_flagged(limits)).alias(name)
                for name, limits in limits_by_column.items()
            ]
        )
    )
    return aggregate_into_rows(
        per_card,
        [
            {
                **asdict(limits),
                "day_count": coalesce(F.sum(name), lit(0)),
                "card_count": count_if(col(name) > 0),
            }
            for name, limits in limits_by_column.items()
        ],
    )
