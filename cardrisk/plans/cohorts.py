"""Cohort analysis of flagged and unflagged cards and their cardholders."""

from pyspark.sql import DataFrame, SparkSession

from cardrisk.inputs import ParquetInputs
from cardrisk.operators import cohorts
from cardrisk.plans.terms import COMMON_CTES, mean


def card_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each active card as normal or suspect, with its totals and cardholder profile."""
    tables = ParquetInputs(spark, data_dir)
    totals_with_cohort = cohorts.totals_with_cohort(tables.purchases)
    return cohorts.card_cohorts(totals_with_cohort, tables.cards, tables.holders)


CARD_COHORTS_SQL = f"""{COMMON_CTES}
SELECT card_id,
       if(card_id IN (SELECT card_id FROM suspicious_days), 'Suspect', 'Normal') AS cohort,
       tx_count, total_amount, city_count, card_client_id, credit_score, current_age, yearly_income
FROM card_totals
LEFT JOIN cards ON card_id = card_ref_id
LEFT JOIN holders ON card_client_id = user_id
"""


def cohort_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare mean activity and cardholder attributes between flagged and unflagged cards."""
    return cohorts.cohort_comparison(card_cohorts(spark, data_dir))


COHORT_COMPARISON_SQL = f"""
SELECT {mean("tx_count")} AS avg_tx_count, {mean("total_amount")} AS avg_total_amount,
       {mean("city_count")} AS avg_city_count, {mean("credit_score")} AS avg_credit_score,
       {mean("current_age")} AS avg_age, {mean("yearly_income")} AS avg_income, cohort
FROM (VALUES ('Normal'), ('Suspect')) AS names (cohort)
LEFT JOIN ({CARD_COHORTS_SQL}) USING (cohort)
GROUP BY cohort
"""
