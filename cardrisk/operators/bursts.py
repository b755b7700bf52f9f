"""Detection of bursts of payment attempts on a single card."""

from datetime import timedelta
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, lag, lit

from cardrisk.functions.clock import round_down, to_seconds
from cardrisk.functions.predicates import is_credential_error
from cardrisk.operators.cleaning import drop_missing_card_or_timestamp
from cardrisk.operators.joins import lookup_join
from cardrisk.sources.workspace import materialize

DEFAULT_GAP = timedelta(minutes=10)


def filter_credential_failures(purchases: DataFrame) -> DataFrame:
    """Return purchases with a PIN or security code error that have a card ID and a timestamp."""
    return drop_missing_card_or_timestamp(
        purchases.filter(is_credential_error(col("errors")))
    )


def filter_micro_payments(
    purchases: DataFrame, threshold: int | Decimal = 5
) -> DataFrame:
    """Return purchases with an amount below ``threshold``, which may indicate card testing.

    Rows without a card ID or timestamp are dropped, and the result is deduplicated.
    """
    micro_payments = drop_missing_card_or_timestamp(
        purchases.filter(col("amount_value") < threshold)
    )
    return micro_payments.select("id", "card_id", "merchant_id", "ts").distinct()


def detect_bursts(
    attempts: DataFrame, gap: timedelta = DEFAULT_GAP, min_attempts: int = 3
) -> DataFrame:
    """Sessionize each card's attempts into bursts, with consecutive attempts at most ``gap`` apart.

    Attempts are pre-aggregated into time slots of length ``gap``, since attempts in the same slot
    always belong to the same burst. The window sorts only slots, so its partition size is bounded
    by the date range, even for a card under constant attack.
    """
    slot = round_down(to_seconds(col("ts")), max(1, int(gap.total_seconds()))).alias(
        "slot"
    )
    per_merchant = attempts.groupBy("card_id", slot, "merchant_id").agg(
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        count("*").alias("attempt_count"),
    )
    per_merchant = materialize(per_merchant, "attempt-slots")
    rollup_aggs = [
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
        F.sum("attempt_count").alias("attempt_count"),
    ]

    card_window = Window.partitionBy("card_id").orderBy("slot")
    is_new_burst = col("first_ts") > lag("last_ts").over(card_window) + lit(gap)
    slot_to_burst = (
        per_merchant.groupBy("card_id", "slot")
        .agg(*rollup_aggs)
        .withColumn("after_pause", is_new_burst)
        .select(
            col("card_id").alias("burst_card"),
            col("slot").alias("burst_slot"),
            count_if("after_pause").over(card_window).alias("burst"),
        )
    )
    return (
        lookup_join(
            per_merchant, slot_to_burst, {"card_id": "burst_card", "slot": "burst_slot"}
        )
        .groupBy("card_id", "burst")
        .agg(*rollup_aggs, count_distinct("merchant_id").alias("merchant_count"))
        .filter(col("attempt_count") >= min_attempts)
        .drop("burst")
    )
