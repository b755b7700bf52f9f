"""The distribution of purchase amounts."""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when

from cardrisk.functions.bands import AMOUNT_BANDS, Bands
from cardrisk.functions.ratios import percentage, rounded_mean


def amount_stats(purchases: DataFrame) -> DataFrame:
    """Compute the mean, minimum and maximum amount; all are null if there are no purchases."""
    amount = col("amount_value")
    return purchases.agg(
        rounded_mean(amount).alias("avg_amount"),
        F.min(amount).alias("min_amount"),
        F.max(amount).alias("max_amount"),
    )


def amount_band_counts(purchases: DataFrame, bands: Bands = AMOUNT_BANDS) -> DataFrame:
    """Count purchases per amount band, in ascending band order. Empty bands are omitted."""
    return (
        purchases.groupBy(bands.label(col("amount_value")).alias("band"))
        .agg(count("*").alias("tx_count"))
        .orderBy(bands.position(col("band")))
    )


def high_amount_share(
    purchases: DataFrame,
    amount_threshold: int | Decimal = 200,
    rare_below_pct: int | Decimal = 10,
) -> DataFrame:
    """Compute the count and percentage of purchases above ``amount_threshold``.

    ``is_rare`` compares the unrounded percentage with ``rare_below_pct``.
    """
    high_count = count_if(col("amount_value") > amount_threshold)
    total_count = count("*")
    return purchases.agg(
        high_count.alias("tx_count"),
        percentage(high_count, total_count).alias("pct"),
        when(total_count > 0, high_count * 100 < total_count * rare_below_pct).alias(
            "is_rare"
        ),
    )
