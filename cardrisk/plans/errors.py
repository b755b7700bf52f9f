"""Analysis of failed payments, which can indicate insufficient funds or PIN guessing."""

from pyspark.sql import DataFrame, SparkSession

from cardrisk.inputs import ParquetInputs
from cardrisk.operators import errors
from cardrisk.operators.activity import card_activity
from cardrisk.plans.terms import COMMON_CTES, mean
from cardrisk.sources.workspace import materialize


def top_error_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent error messages."""
    return errors.top_error_types(ParquetInputs(spark, data_dir).purchases)


TOP_ERROR_TYPES_SQL = f"""{COMMON_CTES}
SELECT errors, count(*) AS tx_count FROM purchases WHERE failed GROUP BY ALL
ORDER BY tx_count DESC, errors LIMIT 10
"""


def error_kind_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count purchases, affected cards and cards with repeat errors for each error kind."""
    return errors.count_errors_by_kind(ParquetInputs(spark, data_dir).purchases)


ERROR_KIND_COUNTS_SQL = f"""{COMMON_CTES},
kinds AS (
    SELECT card_id,
           unnest(list_distinct([trim(piece, ' ') FOR piece IN string_split(errors, ',')]))
               AS error_kind
    FROM purchases
)
SELECT error_kind, sum(n)::BIGINT AS tx_count, count(card_id) AS card_count,
       count(card_id) FILTER (n > 1) AS repeat_card_count
FROM (SELECT error_kind, card_id, count(*) AS n FROM kinds WHERE error_kind <> '' GROUP BY ALL)
GROUP BY ALL
"""


def top_cards_by_error_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten cards by error rate, among those with at least 50 purchases."""
    activity = card_activity(ParquetInputs(spark, data_dir).purchases)
    return errors.top_cards_by_error_rate(errors.compute_card_error_rates(activity))


TOP_CARDS_BY_ERROR_RATE_SQL = f"""{COMMON_CTES}
SELECT * FROM card_rates WHERE tx_count >= 50
ORDER BY error_pct DESC, card_id LIMIT 10
"""


def top_clients_by_error_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten clients by error rate, among those with at least 100 purchases."""
    tables = ParquetInputs(spark, data_dir)
    rates = errors.compute_client_error_rates(
        card_activity(tables.purchases), tables.cards
    )
    return errors.top_clients_by_error_rate(rates)


TOP_CLIENTS_BY_ERROR_RATE_SQL = f"""{COMMON_CTES}
SELECT * EXCLUDE (credit_score) FROM client_rates WHERE tx_count >= 100
ORDER BY error_pct DESC, card_client_id LIMIT 10
"""


def error_rate_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cards with an error rate over 20% and clients with an error rate over 15%.

    Cards need at least 50 purchases to qualify, and clients at least 100.
    """
    tables = ParquetInputs(spark, data_dir)
    activity = materialize(card_activity(tables.purchases), "card-activity")
    return errors.find_error_rate_alerts(
        errors.compute_card_error_rates(activity),
        errors.compute_client_error_rates(activity, tables.cards),
    )


ERROR_RATE_ALERTS_SQL = f"""{COMMON_CTES}
SELECT 'card' AS subject, card_id AS subject_id, tx_count, error_count, error_pct
FROM card_rates WHERE card_id IS NOT NULL AND tx_count >= 50 AND error_pct > 20
UNION ALL
SELECT 'client', card_client_id, tx_count, error_count, error_pct
FROM client_rates WHERE card_client_id IS NOT NULL AND tx_count >= 100 AND error_pct > 15
"""


def client_credit_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the error rate and credit score of each client with at least 50 purchases."""
    tables = ParquetInputs(spark, data_dir)
    activity = card_activity(tables.purchases)
    return errors.compute_client_credit_error_rates(
        activity, tables.cards, tables.holders
    )


CLIENT_CREDIT_ERRORS_SQL = f"""{COMMON_CTES}
SELECT * FROM client_rates WHERE tx_count >= 50 AND credit_score IS NOT NULL
"""


def credit_band_error_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean client error rate in each of four credit score bands."""
    return errors.credit_band_error_rates(client_credit_errors(spark, data_dir))


CREDIT_BAND_ERROR_RATES_SQL = f"""
SELECT CASE WHEN credit_score < 600 THEN '<600' WHEN credit_score < 700 THEN '600-699'
            WHEN credit_score < 800 THEN '700-799' ELSE '800+' END AS band,
       {mean("error_pct::DECIMAL(5, 2)")} AS avg_error_pct
FROM ({CLIENT_CREDIT_ERRORS_SQL}) GROUP BY band
ORDER BY min(credit_score)
"""


def credit_error_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation between client credit score and error rate."""
    return errors.credit_error_correlation(client_credit_errors(spark, data_dir))


CREDIT_ERROR_CORRELATION_SQL = f"""
SELECT count(*) AS client_count,
       CASE WHEN count(DISTINCT credit_score) > 1 AND count(DISTINCT error_pct) > 1
            THEN corr(credit_score, error_pct) END AS correlation
FROM ({CLIENT_CREDIT_ERRORS_SQL})
"""
