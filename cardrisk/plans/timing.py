"""Card usage by hour of day and day of week."""

from pyspark.sql import DataFrame, SparkSession

from cardrisk.inputs import ParquetInputs
from cardrisk.operators import timing
from cardrisk.plans.terms import COMMON_CTES, percentage


def hourly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count purchases per hour of the day."""
    return timing.hourly_counts(ParquetInputs(spark, data_dir).purchases)


HOURLY_COUNTS_SQL = f"""{COMMON_CTES}
SELECT hour, count(*) AS tx_count FROM purchases GROUP BY hour
ORDER BY hour
"""


def peak_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hour of the day with the most purchases."""
    return timing.peak_hour(ParquetInputs(spark, data_dir).purchases)


PEAK_HOUR_SQL = f"""{COMMON_CTES}
SELECT hour, count(*) AS tx_count FROM purchases GROUP BY hour
ORDER BY tx_count DESC, hour LIMIT 1
"""


def weekday_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count purchases per day of the week, sorted by descending count."""
    return timing.weekday_counts(ParquetInputs(spark, data_dir).purchases)


WEEKDAY_COUNTS_SQL = f"""{COMMON_CTES}
SELECT weekday, count(*) AS tx_count FROM purchases GROUP BY weekday
ORDER BY tx_count DESC, weekday
"""


def night_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of purchases between 00:00 and 06:00, flagged as abnormal above 5%."""
    return timing.night_share(ParquetInputs(spark, data_dir).purchases)


NIGHT_SHARE_SQL = f"""{COMMON_CTES}
SELECT count(*) FILTER (hour < 6) AS tx_count, {percentage("hour < 6")} AS pct,
       20 * tx_count > nullif(count(*), 0) AS is_abnormal
FROM purchases
"""
