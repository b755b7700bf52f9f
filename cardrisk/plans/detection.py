"""Rule-based and score-based detection of suspicious cards."""

from pyspark.sql import DataFrame, SparkSession

from cardrisk.inputs import ParquetInputs
from cardrisk.operators import indicators, rules, scoring
from cardrisk.plans.terms import COMMON_CTES


def busiest_card_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five card-days by purchase count."""
    transactions = ParquetInputs(spark, data_dir).transactions
    purchases = indicators.get_top_card_purchases(
        transactions, indicators.CARD_DAY_KEYS
    )
    return indicators.busiest_card_days(indicators.card_days(purchases))


BUSIEST_CARD_DAYS_SQL = f"""{COMMON_CTES}
SELECT * EXCLUDE (night_count, error_count) FROM card_days
ORDER BY tx_count DESC, card_id, day LIMIT 5
"""


def busiest_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five cards by purchase count, with their lifetime indicators."""
    purchases = indicators.get_top_card_purchases(
        ParquetInputs(spark, data_dir).transactions, ["card_id"]
    )
    return indicators.busiest_cards(indicators.card_totals(purchases))


BUSIEST_CARDS_SQL = f"""{COMMON_CTES}
SELECT * FROM card_totals
ORDER BY tx_count DESC, card_id LIMIT 5
"""


def top_suspicious_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top twenty flagged card-days by purchase count, with their flag reasons."""
    return rules.top_suspicious_days(rules.suspicious_days(_card_days(spark, data_dir)))


TOP_SUSPICIOUS_DAYS_SQL = f"""{COMMON_CTES}
SELECT * EXCLUDE (error_pct) FROM suspicious_days
ORDER BY tx_count DESC, card_id, day LIMIT 20
"""


def suspicious_card_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of flagged days and the distinct flag reasons for each flagged card."""
    return rules.suspicious_card_summary(
        rules.suspicious_days(_card_days(spark, data_dir))
    )


SUSPICIOUS_CARD_SUMMARY_SQL = f"""{COMMON_CTES}
SELECT card_id, count(*) AS suspicious_day_count, list(DISTINCT reason ORDER BY reason) AS reasons
FROM suspicious_days GROUP BY ALL
"""


def top_suspicious_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten cards by number of flagged days."""
    return rules.top_suspicious_cards(
        rules.suspicious_days(_card_days(spark, data_dir))
    )


TOP_SUSPICIOUS_CARDS_SQL = f"""{SUSPICIOUS_CARD_SUMMARY_SQL}
ORDER BY suspicious_day_count DESC, card_id LIMIT 10
"""


def suspicious_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count flagged card-days and distinct flagged cards."""
    return rules.suspicious_counts(rules.suspicious_days(_card_days(spark, data_dir)))


SUSPICIOUS_COUNTS_SQL = f"""{COMMON_CTES}
SELECT count(*) AS day_count, count(DISTINCT [card_id]) AS card_count FROM suspicious_days
"""


def risk_band_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count card-days per risk band: low, medium, high and critical."""
    return scoring.risk_band_counts(scoring.risk_scores(_card_days(spark, data_dir)))


RISK_BAND_COUNTS_SQL = f"""{COMMON_CTES}
SELECT CASE WHEN risk_score < 10 THEN 'low' WHEN risk_score < 30 THEN 'medium'
            WHEN risk_score < 50 THEN 'high' ELSE 'critical' END AS band,
       count(*) AS day_count
FROM scored_days GROUP BY band
ORDER BY min(risk_score)
"""


def high_risk_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top twenty card-days by risk score, among those scoring at least 30."""
    return scoring.high_risk_days(scoring.risk_scores(_card_days(spark, data_dir)))


HIGH_RISK_DAYS_SQL = f"""{COMMON_CTES}
SELECT card_id, day, tx_count, total_amount, city_count, error_count, night_count, risk_score
FROM scored_days WHERE risk_score >= 30
ORDER BY risk_score DESC, card_id, day LIMIT 20
"""


def card_watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a watchlist of active cards that are on the dark web, rule-flagged or high risk."""
    tables = ParquetInputs(spark, data_dir)
    scores = scoring.risk_scores(indicators.card_days(tables.purchases))
    return scoring.card_watchlist(scores, tables.cards)


CARD_WATCHLIST_SQL = f"""{COMMON_CTES}
SELECT card_id, card_on_dark_web IS NOT DISTINCT FROM 'Yes' AS on_dark_web,
       count(*) FILTER (flagged) AS flagged_days,
       count(*) FILTER (risk_score >= 30) AS high_risk_days, max(risk_score) AS max_risk_score
FROM scored_days LEFT JOIN cards ON card_id = card_ref_id
WHERE card_id IS NOT NULL
GROUP BY card_id, on_dark_web HAVING on_dark_web OR flagged_days > 0 OR high_risk_days > 0
"""


def _card_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return indicators.card_days(ParquetInputs(spark, data_dir).purchases)
