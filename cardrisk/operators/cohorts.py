"""Cohort comparison of flagged and never-flagged cards."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, grouping, lit, when

from cardrisk.functions.parsing import MONEY_TOTAL_TYPE
from cardrisk.functions.ratios import rounded_mean
from cardrisk.functions.risk import is_flagged
from cardrisk.operators.enrichment import summaries_with_card, with_holder
from cardrisk.operators.indicators import CARD_DAY_KEYS, with_day
from cardrisk.operators.reshaping import create_literal_df, union_all
from cardrisk.operators.rules import suspicious_card_ids
from cardrisk.settings import DEFAULT_LIMITS, RuleLimits

NORMAL, SUSPECT = "Normal", "Suspect"

# Maps each cohort metric to the per-card column it averages.
_PROFILE_METRICS = {
    "avg_tx_count": "tx_count",
    "avg_total_amount": "total_amount",
    "avg_city_count": "city_count",
    "avg_credit_score": "credit_score",
    "avg_age": "current_age",
    "avg_income": "yearly_income",
}


def with_cohort(card_totals: DataFrame, suspicious_days: DataFrame) -> DataFrame:
    """Add ``cohort``. A null card ID groups unrelated purchases, so it is never marked suspect."""
    suspects = suspicious_card_ids(suspicious_days).withColumn("cohort", lit(SUSPECT))
    return card_totals.join(suspects, "card_id", "left").fillna({"cohort": NORMAL})


def totals_with_cohort(
    purchases: DataFrame, limits: RuleLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Compute card totals and cohorts like :func:`with_cohort`, in one pass over the purchases.

    Totals per card, day and city are rolled up both by day, to evaluate the rules, and by city.
    """
    keys = [*CARD_DAY_KEYS, "merchant_city"]
    by_day = col("by_day")
    is_suspect = F.max(by_day & is_flagged(limits)) & col("card_id").isNotNull()
    return (
        with_day(purchases)
        .groupBy(keys)
        .agg(count("*").alias("tx_count"), F.sum("amount_value").alias("total_amount"))
        .groupingSets([CARD_DAY_KEYS, ["card_id", "merchant_city"]], *keys)
        .agg(
            (grouping("day") == 0).alias("by_day"),
            F.sum("tx_count").alias("tx_count"),
            F.sum("total_amount").alias("total_amount"),
            count("merchant_city").alias("city_count"),
        )
        .groupBy("card_id")
        .agg(
            F.sum(when(by_day, col("tx_count"))).alias("tx_count"),
            F.sum(when(by_day, col("total_amount")))
            .cast(MONEY_TOTAL_TYPE)
            .alias("total_amount"),
            count("merchant_city").alias("city_count"),
            when(is_suspect, SUSPECT).otherwise(NORMAL).alias("cohort"),
        )
    )


def card_cohorts(
    card_totals: DataFrame, cards: DataFrame, holders: DataFrame
) -> DataFrame:
    """Enrich the card totals and cohorts from :func:`with_cohort` with cardholder attributes."""
    return summaries_with_card(card_totals, with_holder(cards, holders)).select(
        "card_id",
        "cohort",
        "tx_count",
        "total_amount",
        "city_count",
        "card_client_id",
        "credit_score",
        "current_age",
        "yearly_income",
    )


def cohort_comparison(card_cohorts: DataFrame) -> DataFrame:
    """Average the card metrics per cohort. Both rows always exist; an empty cohort has null means.

    A client is counted once per card, and can therefore be in both cohorts.
    """
    # Placeholder rows with null metrics ensure both cohorts appear without affecting the means.
    placeholders = create_literal_df(
        card_cohorts.sparkSession, [(NORMAL,), (SUSPECT,)], "cohort string"
    )
    return (
        union_all([card_cohorts, placeholders])
        .groupBy("cohort")
        .agg(
            *[
                rounded_mean(col(column)).alias(name)
                for name, column in _PROFILE_METRICS.items()
            ]
        )
        .select(*_PROFILE_METRICS, "cohort")
        .orderBy("cohort")
    )
