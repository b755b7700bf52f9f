"""Additive purchase aggregates.

Reports by category, card type or client pre-aggregate purchases per MCC or card before joining the
lookup table, so the join has one row per key regardless of skew.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from cardrisk.functions.parsing import MONEY_TOTAL_TYPE
from cardrisk.functions.predicates import has_error
from cardrisk.functions.ratios import percentage, ratio


def activity_aggregates() -> list[Column]:
    """Return the purchase aggregates ``tx_count``, ``total_amount`` and ``error_count``."""
    return [
        count("*").alias("tx_count"),
        F.sum("amount_value").alias("total_amount"),
        count_if(has_error(col("errors"))).alias("error_count"),
    ]


def activity_rollup_aggregates() -> list[Column]:
    """Return aggregates that roll up the output of :func:`activity_aggregates`."""
    return [
        F.sum("tx_count").alias("tx_count"),
        F.sum("total_amount").cast(MONEY_TOTAL_TYPE).alias("total_amount"),
        F.sum("error_count").alias("error_count"),
    ]


def card_activity(purchases: DataFrame) -> DataFrame:
    """Aggregate purchase activity by ``card_id``."""
    return purchases.groupBy("card_id").agg(*activity_aggregates())


def code_activity(purchases: DataFrame) -> DataFrame:
    """Aggregate purchase activity by ``mcc``."""
    return purchases.groupBy("mcc").agg(*activity_aggregates())


def avg_amount() -> Column:
    """Return the rounded mean purchase amount of an aggregated row."""
    return ratio(col("total_amount"), col("tx_count")).alias("avg_amount")


def error_pct() -> Column:
    """Return the rounded error percentage of an aggregated row."""
    return percentage(col("error_count"), col("tx_count")).alias("error_pct")
