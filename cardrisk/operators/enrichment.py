"""Enrichment with category, card and cardholder attributes. Lookup joins never add or drop rows."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from cardrisk.operators.joins import lookup_join

UNKNOWN_CATEGORY = "Unknown"

CATEGORY_JOIN_KEYS = {"mcc": "mcc_code"}
CARD_JOIN_KEYS = {"card_id": "card_ref_id"}


def with_category_label(df: DataFrame, categories: DataFrame) -> DataFrame:
    """Add ``mcc_code`` and ``merchant_category`` by joining on ``mcc``; both null if unmatched."""
    return lookup_join(df, categories, CATEGORY_JOIN_KEYS)


def with_category(df: DataFrame, categories: DataFrame) -> DataFrame:
    """Apply :func:`with_category_label` and default missing categories to ``Unknown``."""
    return fill_unknown_category(with_category_label(df, categories))


def summaries_with_category(summaries: DataFrame, categories: DataFrame) -> DataFrame:
    """Like :func:`with_category`, but without skew handling, for tables with few rows per code."""
    categorized = summaries.join(categories, col("mcc") == col("mcc_code"), "left")
    return fill_unknown_category(categorized)


def fill_unknown_category(df: DataFrame) -> DataFrame:
    """Fill null ``merchant_category`` values with ``Unknown``."""
    return df.fillna({"merchant_category": UNKNOWN_CATEGORY})


def with_card(df: DataFrame, cards: DataFrame) -> DataFrame:
    """Add the card columns by joining on ``card_id``."""
    return lookup_join(df, cards, CARD_JOIN_KEYS)


def with_holder(df: DataFrame, holders: DataFrame) -> DataFrame:
    """Add the cardholder columns by joining on ``card_client_id``."""
    return lookup_join(df, holders, {"card_client_id": "user_id"})


def summaries_with_card(summaries: DataFrame, cards: DataFrame) -> DataFrame:
    """Like :func:`with_card`, but without skew handling, for tables with few rows per card."""
    return summaries.join(cards, col("card_id") == col("card_ref_id"), "left")


def enrich_purchases(
    purchases: DataFrame, categories: DataFrame, cards: DataFrame, holders: DataFrame
) -> DataFrame:
    """Add the category, card and cardholder columns to every purchase.

    Holders are joined to cards first, so the two lookups shuffle the purchases at most once.
    """
    purchases_with_card = with_card(purchases, with_holder(cards, holders))
    enriched = lookup_join(
        purchases_with_card, categories, CATEGORY_JOIN_KEYS, skewed_like=purchases
    )
    return fill_unknown_category(enriched).select(
        *purchases.columns, *categories.columns, *cards.columns, *holders.columns
    )
