"""Jobs that compute purchase amount statistics."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession

from cardrisk.inputs import ParquetInputs
from cardrisk.operators import amounts, quantiles
from cardrisk.plans.terms import COMMON_CTES, mean, percentage


def amount_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, minimum and maximum purchase amount."""
    return amounts.amount_stats(ParquetInputs(spark, data_dir).purchases)


AMOUNT_STATS_SQL = f"""{COMMON_CTES}
SELECT {mean("amount_value")} AS avg_amount, min(amount_value) AS min_amount,
       max(amount_value) AS max_amount
FROM purchases
"""


def amount_median_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median amount using a quantile sketch, with at most 1% rank error."""
    purchases = ParquetInputs(spark, data_dir).purchases
    return quantiles.approximate_quantiles(purchases, {"median_amount": 0.5}).drop(
        "tx_count"
    )


def amount_median_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact median amount, using the lower middle value when the count is even."""
    purchases = ParquetInputs(spark, data_dir).purchases
    return quantiles.exact_quantile(purchases, Fraction(1, 2), "median_amount")


AMOUNT_MEDIAN_EXACT_SQL = f"""{COMMON_CTES}
SELECT quantile_disc(amount_value, 0.5) AS median_amount FROM purchases
"""


def amount_band_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count purchases in each of the four amount bands."""
    return amounts.amount_band_counts(ParquetInputs(spark, data_dir).purchases)


AMOUNT_BAND_COUNTS_SQL = f"""{COMMON_CTES}
SELECT CASE WHEN amount_value < 10 THEN '<10' WHEN amount_value <= 50 THEN '10-50'
            WHEN amount_value <= 200 THEN '50-200' ELSE '>200' END AS band,
       count(*) AS tx_count
FROM purchases GROUP BY band
ORDER BY min(amount_value)
"""


def high_amount_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of purchases with an amount above 200, and flag it as rare if under 10%."""
    return amounts.high_amount_share(ParquetInputs(spark, data_dir).purchases)


HIGH_AMOUNT_SHARE_SQL = f"""{COMMON_CTES}
SELECT count(*) FILTER (amount_value > 200) AS tx_count, {percentage("amount_value > 200")} AS pct,
       10 * tx_count < nullif(count(*), 0) AS is_rare
FROM purchases
"""
