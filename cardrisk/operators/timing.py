"""Purchase counts by time of day and day of week.

Purchases without a timestamp form a null group and are included in every total.
"""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, col, count, count_if, when

from cardrisk.functions.predicates import is_night
from cardrisk.functions.ratios import percentage
from cardrisk.operators.ranking import sort_by_metric, top_n
from cardrisk.settings import NIGHT_HOURS


def hourly_counts(purchases: DataFrame) -> DataFrame:
    """Count purchases per hour of the day, ordered by hour."""
    counts = purchases.groupBy("hour").agg(count("*").alias("tx_count"))
    return counts.orderBy(asc_nulls_last("hour"))


def peak_hour(purchases: DataFrame) -> DataFrame:
    """Return the hour of the day with the most purchases, breaking ties by earliest hour."""
    return top_n(hourly_counts(purchases), 1, "tx_count", ["hour"])


def weekday_counts(purchases: DataFrame) -> DataFrame:
    """Count purchases per day of the week, ordered by descending count."""
    counts = purchases.groupBy("weekday").agg(count("*").alias("tx_count"))
    return sort_by_metric(counts, "tx_count", ["weekday"])


def night_share(
    purchases: DataFrame,
    alert_above_pct: int | Decimal = 5,
    night_hours: tuple[int, int] = NIGHT_HOURS,
) -> DataFrame:
    """Count night purchases and flag whether their unrounded share exceeds ``alert_above_pct``."""
    night_count = count_if(is_night(col("hour"), night_hours))
    total_count = count("*")
    return purchases.agg(
        night_count.alias("tx_count"),
        percentage(night_count, total_count).alias("pct"),
        when(total_count > 0, night_count * 100 > total_count * alert_above_pct).alias(
            "is_abnormal"
        ),
    )
