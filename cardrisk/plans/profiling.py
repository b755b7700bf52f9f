"""Data volume profiling and data quality checks."""

from pyspark.sql import DataFrame, SparkSession

from cardrisk.inputs import ParquetInputs
from cardrisk.operators import profiling
from cardrisk.operators.ranking import preview
from cardrisk.plans.terms import COMMON_CTES, rounded_ratio, percentage

_AUDITED_TABLES = ("card_transactions", "payment_cards", "cardholders")


def preview_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten raw transactions, ordered by id."""
    return preview(ParquetInputs(spark, data_dir).transactions, order_by=["id"])


PREVIEW_TRANSACTIONS_SQL = """
SELECT * FROM card_transactions
ORDER BY id LIMIT 10
"""


def volume_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transactions, clients, cards and merchants, with transactions per card and client."""
    tables = ParquetInputs(spark, data_dir)
    return profiling.volume_summary(tables.transactions, tables.cards, tables.holders)


VOLUME_SUMMARY_SQL = f"""
SELECT *, {rounded_ratio("tx_count", "card_count")} AS tx_per_card,
       {rounded_ratio("tx_count", "client_count")} AS tx_per_client
FROM (SELECT (SELECT count(*) FROM card_transactions) AS tx_count,
             (SELECT count(DISTINCT id) FROM cardholders) AS client_count,
             (SELECT count(DISTINCT id) FROM payment_cards) AS card_count,
             (SELECT count(DISTINCT [merchant_id]) FROM card_transactions) AS merchant_count)
"""


def missing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null and empty values in each transaction column."""
    return profiling.missing_profile(
        ParquetInputs(spark, data_dir).as_stored("card_transactions")
    )


MISSING_PROFILE_SQL = f"""
WITH counts AS (
    UNPIVOT (SELECT count(*) - count(nullif(COLUMNS(*)::VARCHAR, '')) FROM card_transactions)
    ON COLUMNS(*) INTO NAME column_name VALUE missing_count
)
SELECT *,
       {rounded_ratio("100 * missing_count", "(SELECT count(*) FROM card_transactions)")} AS missing_pct
FROM counts
"""


def quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transactions per data quality issue: invalid amount, missing MCC and payment error."""
    return profiling.quality_summary(ParquetInputs(spark, data_dir).transactions)


QUALITY_SUMMARY_SQL = COMMON_CTES + " UNION ALL ".join(
    f"""
    SELECT '{issue}' AS issue, count(*) FILTER ({condition}) AS tx_count, {percentage(condition)} AS pct
    FROM parsed"""
    for issue, condition in [
        ("invalid_amount", "coalesce(amount_value, 0) <= 0"),
        ("missing_mcc", "mcc IS NULL"),
        ("has_error", "errors <> ''"),
    ]
)


def type_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit input columns for currency stored as strings and codes misformatted as decimals."""
    tables = ParquetInputs(spark, data_dir)
    return profiling.type_audit(
        {name: tables.as_stored(name) for name in _AUDITED_TABLES}
    )


TYPE_AUDIT_SQL = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, cid + 1 AS position, name AS column_name,
           CASE type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' ELSE lower(type) END
               AS data_type,
           count(*) FILTER (contains(cell, '$')) AS currency_count,
           count(*) FILTER (regexp_full_match(cell, '[0-9]+[.]0')) AS mangled_code_count
    FROM pragma_table_info('{table}')
    LEFT JOIN (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM {table})
               ON COLUMNS(*) INTO NAME name VALUE cell) USING (name)
    GROUP BY ALL""" for table in _AUDITED_TABLES)


def unmatched_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows whose enrichment join key (card, category or cardholder) is null or unmatched."""
    tables = ParquetInputs(spark, data_dir)
    return profiling.unmatched_key_audit(
        tables.transactions, tables.cards, tables.holders, tables.categories
    )


UNMATCHED_KEY_AUDIT_SQL = " UNION ALL ".join(
    f"""
    SELECT '{relationship}' AS link, count(*) AS row_count, count(*) - count({join_key}) AS null_count,
           count({join_key}) FILTER ({join_key} NOT IN ({lookup_sql})) AS unmatched_count,
           count(DISTINCT {join_key}) FILTER ({join_key} NOT IN ({lookup_sql})) AS unmatched_keys
    FROM {table}"""
    for relationship, table, join_key, lookup_sql in [
        (
            "transaction_card",
            "card_transactions",
            "card_id",
            "SELECT id FROM payment_cards",
        ),
        (
            "transaction_mcc",
            "card_transactions",
            "mcc",
            "SELECT code::INT FROM mcc_codes",
        ),
        ("card_holder", "payment_cards", "client_id", "SELECT id FROM cardholders"),
    ]
)


def redelivered_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate transactions, which inflate downstream counts and totals."""
    return profiling.redelivered_transactions(
        ParquetInputs(spark, data_dir).transactions
    )


REDELIVERED_TRANSACTIONS_SQL = f"""{COMMON_CTES}
SELECT id, card_id, count(*) AS delivery_count,
       if(amount_value > 0, sum(amount_value) - amount_value, 0) AS surplus_amount
FROM parsed GROUP BY id, card_id, amount_value HAVING delivery_count > 1
"""


def monthly_distinct_counts_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct card and merchant counts per month without shuffling their ids."""
    return profiling.monthly_distinct_counts(
        ParquetInputs(spark, data_dir).transactions
    )
