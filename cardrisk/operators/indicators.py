"""Daily and lifetime per-card indicators used by rules, scores and models.

Null cards and null days are grouped like any other key. Distinct counts group by the counted value
first, which distributes a high-volume card across its cities and avoids holding a set in memory.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_distinct,
    count_if,
    to_date,
)

from cardrisk.functions.predicates import is_night
from cardrisk.operators.activity import activity_aggregates, error_pct
from cardrisk.operators.cleaning import clean_transactions
from cardrisk.operators.ranking import top_n
from cardrisk.settings import NIGHT_HOURS

CARD_DAY_KEYS = ["card_id", "day"]
DAILY_METRICS = ["tx_count", "total_amount", "city_count", "night_count", "error_count"]


def with_day(purchases: DataFrame) -> DataFrame:
    """Add a ``day`` column with the calendar date of ``ts``."""
    return purchases.withColumn("day", to_date("ts"))


def daily_aggregates(night_hours: tuple[int, int] = NIGHT_HOURS) -> list[Column]:
    """Return the aggregate expressions that compute ``DAILY_METRICS`` for a card-day."""
    return [
        *activity_aggregates(),
        count_distinct("merchant_city").alias("city_count"),
        count_if(is_night(col("hour"), night_hours)).alias("night_count"),
    ]


def card_days(
    purchases: DataFrame, night_hours: tuple[int, int] = NIGHT_HOURS
) -> DataFrame:
    """Aggregate purchase count, total amount, cities, errors and night purchases per card-day."""
    metrics = (
        with_day(purchases).groupBy(CARD_DAY_KEYS).agg(*daily_aggregates(night_hours))
    )
    return metrics.select(
        *CARD_DAY_KEYS,
        "tx_count",
        "total_amount",
        "city_count",
        error_pct(),
        "night_count",
        "error_count",
    )


def card_totals(purchases: DataFrame) -> DataFrame:
    """Aggregate lifetime purchase count, total amount, cities and active days per card."""
    return purchases.groupBy("card_id").agg(
        count("*").alias("tx_count"),
        F.sum("amount_value").alias("total_amount"),
        count_distinct("merchant_city").alias("city_count"),
        count_distinct(to_date("ts")).alias("active_days"),
    )


def get_top_card_purchases(
    transactions: DataFrame, keys: Sequence[str], n: int = 5
) -> DataFrame:
    """Return all purchases of the cards in the ``n`` largest groups, by card or by card and day.

    Ranking by volume needs only row counts, so ranking first limits the expensive distinct counts
    to the top cards.
    """
    counts = with_day(clean_transactions(transactions)).groupBy(*keys).count()
    top_cards = top_n(counts, n, "count", keys).select(col("card_id").alias("winner"))
    is_top_card = col("card_id").eqNullSafe(col("winner"))
    return clean_transactions(
        transactions.join(broadcast(top_cards), is_top_card, "left_semi")
    )


def busiest_card_days(daily_metrics: DataFrame, n: int = 5) -> DataFrame:
    """Return the ``n`` card-days with the most purchases."""
    return top_n(
        daily_metrics.drop("night_count", "error_count"), n, "tx_count", CARD_DAY_KEYS
    )


def busiest_cards(lifetime_metrics: DataFrame, n: int = 5) -> DataFrame:
    """Return the ``n`` cards with the most purchases."""
    return top_n(lifetime_metrics, n, "tx_count", ["card_id"])
