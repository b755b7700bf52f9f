"""Card usage statistics and activity on compromised cards."""

from pyspark.sql import DataFrame, SparkSession

from cardrisk.inputs import ParquetInputs
from cardrisk.operators import cards
from cardrisk.operators.activity import card_activity
from cardrisk.operators.cleaning import clean_transactions
from cardrisk.plans.terms import COMMON_CTES, mean


def card_type_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the purchase count and mean amount per card type and brand."""
    tables = ParquetInputs(spark, data_dir)
    return cards.card_type_stats(card_activity(tables.purchases), tables.cards)


CARD_TYPE_STATS_SQL = f"""{COMMON_CTES}
SELECT card_type, card_brand, count(*) AS tx_count, {mean("amount_value")} AS avg_amount
FROM enriched GROUP BY ALL
ORDER BY tx_count DESC, card_type, card_brand
"""


def compromised_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all purchases made with cards listed on the dark web."""
    return _compromised_purchases(ParquetInputs(spark, data_dir)).select(
        "id",
        "card_id",
        "card_client_id",
        "ts",
        "amount_value",
        "merchant_id",
        "merchant_city",
        "errors",
    )


COMPROMISED_TRANSACTIONS_SQL = f"""{COMMON_CTES}
SELECT id, card_id, card_client_id, ts, amount_value, merchant_id, merchant_city, errors
FROM enriched WHERE card_on_dark_web = 'Yes'
"""


def compromised_card_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the dark-web cards with purchases and set an alert flag if there are any."""
    return cards.compromised_card_count(
        _compromised_activity(ParquetInputs(spark, data_dir))
    )


COMPROMISED_CARD_COUNT_SQL = f"""{COMMON_CTES}
SELECT count(DISTINCT card_id) AS card_count, card_count > 0 AS has_alert
FROM enriched WHERE card_on_dark_web = 'Yes'
"""


def top_compromised_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten dark-web cards by purchase count, with their total spend."""
    return cards.top_compromised_cards(
        _compromised_activity(ParquetInputs(spark, data_dir))
    )


TOP_COMPROMISED_CARDS_SQL = f"""{COMMON_CTES}
SELECT card_id, card_on_dark_web, count(*) AS tx_count, sum(amount_value) AS total_amount
FROM enriched WHERE card_on_dark_web = 'Yes' GROUP BY ALL
ORDER BY tx_count DESC, card_id LIMIT 10
"""


def _compromised_purchases(tables: ParquetInputs) -> DataFrame:
    return clean_transactions(
        cards.filter_to_compromised_cards(tables.transactions, tables.cards)
    )


def _compromised_activity(tables: ParquetInputs) -> DataFrame:
    activity = card_activity(_compromised_purchases(tables))
    return cards.summarize_compromised_cards(activity, tables.cards)
