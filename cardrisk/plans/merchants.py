"""Spending and risk metrics by merchant and merchant category."""

from pyspark.sql import DataFrame, SparkSession

from cardrisk.inputs import ParquetInputs
from cardrisk.operators import categories, category_limits, exposure
from cardrisk.operators.activity import code_activity
from cardrisk.operators.enrichment import with_category
from cardrisk.operators.indicators import card_days
from cardrisk.operators.quantiles import approximate_quantiles
from cardrisk.operators.rules import suspicious_days
from cardrisk.plans.terms import COMMON_CTES, mean, rounded_ratio, percentage


def top_categories_by_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten categories by purchase count."""
    tables = ParquetInputs(spark, data_dir)
    return categories.top_categories_by_volume(
        code_activity(tables.purchases), tables.categories
    )


TOP_CATEGORIES_BY_VOLUME_SQL = f"""{COMMON_CTES}
SELECT merchant_category, count(*) AS tx_count FROM enriched GROUP BY ALL
ORDER BY tx_count DESC, merchant_category LIMIT 10
"""


def top_categories_by_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten categories by mean amount, among those with over 100 purchases."""
    tables = ParquetInputs(spark, data_dir)
    return categories.top_categories_by_amount(
        code_activity(tables.purchases), tables.categories
    )


TOP_CATEGORIES_BY_AMOUNT_SQL = f"""{COMMON_CTES}
SELECT merchant_category, count(*) AS tx_count, {mean("amount_value")} AS avg_amount
FROM enriched GROUP BY ALL HAVING tx_count > 100
ORDER BY avg_amount DESC, merchant_category LIMIT 10
"""


def mcc_code_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the purchase count and mean amount per MCC, even where codes share a label."""
    tables = ParquetInputs(spark, data_dir)
    return categories.compute_category_stats(
        code_activity(tables.purchases),
        tables.categories,
        "mcc_code",
        "merchant_category",
    )


MCC_CODE_STATS_SQL = f"""{COMMON_CTES}
SELECT mcc_code, merchant_category, count(*) AS tx_count, {mean("amount_value")} AS avg_amount
FROM enriched GROUP BY ALL
"""


def category_amount_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p50, p75 and p95 amounts per category (1% rank error), to set category limits."""
    tables = ParquetInputs(spark, data_dir)
    return approximate_quantiles(
        with_category(tables.purchases, tables.categories),
        {"p50": 0.5, "p75": 0.75, "p95": 0.95},
        by=["merchant_category"],
    )


def category_limit_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find purchases above three times the exact 95th percentile of their category."""
    tables = ParquetInputs(spark, data_dir)
    return category_limits.find_category_limit_alerts(
        tables.purchases, tables.categories
    )


CATEGORY_LIMIT_ALERTS_SQL = f"""{COMMON_CTES},
limits AS (
    SELECT merchant_category, amounts[(len(amounts) + 1) // 2] AS median_amount,
           3 * amounts[(95 * len(amounts) + 99) // 100]::DECIMAL(28, 2) AS limit_amount
    FROM (SELECT merchant_category, list_sort(list(amount_value)) AS amounts
          FROM enriched GROUP BY ALL)
)
SELECT id, card_id, merchant_id, merchant_category, amount_value, median_amount, limit_amount
FROM enriched JOIN limits USING (merchant_category) WHERE amount_value > limit_amount
"""


def category_risk_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean amount, error rate and share of purchases on flagged card-days per category."""
    tables = ParquetInputs(spark, data_dir)
    flagged_days = suspicious_days(card_days(tables.purchases))
    return exposure.category_risk_profile(
        tables.purchases, flagged_days, tables.categories
    )


CATEGORY_RISK_PROFILE_SQL = f"""{COMMON_CTES}
SELECT merchant_category, count(*) AS tx_count, {mean("amount_value")} AS avg_amount,
       {percentage("failed")} AS error_pct, {percentage("flagged")} AS flagged_pct
FROM enriched p
JOIN scored_days d ON p.card_id IS NOT DISTINCT FROM d.card_id AND p.day IS NOT DISTINCT FROM d.day
GROUP BY ALL
"""


def merchant_risk_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute error rate and share of purchases on flagged card-days per merchant."""
    purchases = ParquetInputs(spark, data_dir).purchases
    return exposure.merchant_risk_history(
        purchases, suspicious_days(card_days(purchases))
    )


MERCHANT_RISK_HISTORY_SQL = f"""{COMMON_CTES}
SELECT merchant_id, count(*) AS tx_count, count(DISTINCT p.card_id) AS card_count,
       {percentage("failed")} AS error_pct, {percentage("flagged")} AS flagged_pct
FROM purchases p
JOIN scored_days d ON p.card_id IS NOT DISTINCT FROM d.card_id AND p.day IS NOT DISTINCT FROM d.day
GROUP BY ALL
"""


def common_points_of_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find merchants used by unusually many cards in the 30 days before their first known fraud."""
    tables = ParquetInputs(spark, data_dir)
    return exposure.common_points_of_purchase(tables.purchases, tables.labels)


COMMON_POINTS_OF_PURCHASE_SQL = f"""{COMMON_CTES},
first_frauds AS (
    SELECT card_id, min(day) AS first_fraud
    FROM traceable JOIN fraud_labels ON id = transaction_id WHERE is_fraud GROUP BY ALL
),
merchants AS (
    SELECT merchant_id, count(DISTINCT card_id) AS served,
           count(DISTINCT card_id) FILTER (first_fraud - day BETWEEN 1 AND 30) AS defrauded
    FROM traceable LEFT JOIN first_frauds USING (card_id)
    WHERE merchant_id IS NOT NULL GROUP BY ALL
),
compared AS (
    SELECT *, sum(served) OVER () AS all_served, sum(defrauded) OVER () AS all_defrauded,
           served * all_defrauded / all_served AS expected
    FROM merchants
)
SELECT merchant_id, served AS card_count, defrauded AS defrauded_card_count,
       {rounded_ratio("100 * defrauded", "served")} AS defrauded_pct,
       {rounded_ratio("100 * all_defrauded", "all_served")} AS base_pct, defrauded / expected AS lift
FROM compared WHERE defrauded >= 3 AND lift >= 2 AND defrauded - expected >= 3 * sqrt(expected)
"""
