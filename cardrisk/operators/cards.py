"""Usage statistics by card type, and for compromised cards found on the dark web."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from cardrisk.functions.predicates import is_on_dark_web
from cardrisk.operators.activity import avg_amount, activity_rollup_aggregates
from cardrisk.operators.enrichment import summaries_with_card
from cardrisk.operators.joins import lookup_join
from cardrisk.operators.ranking import sort_by_metric, top_n


def card_type_stats(card_activity: DataFrame, cards: DataFrame) -> DataFrame:
    """Compute the purchase count and mean amount per card type and brand, highest count first."""
    keys = ["card_type", "card_brand"]
    per_type = (
        summaries_with_card(card_activity, cards)
        .groupBy(keys)
        .agg(*activity_rollup_aggregates())
    )
    return sort_by_metric(
        per_type.select(*keys, "tx_count", avg_amount()), "tx_count", keys
    )


def compromised_cards(cards: DataFrame) -> DataFrame:
    """Return the cards known to be on the dark web."""
    return cards.filter(is_on_dark_web(col("card_on_dark_web")))


def filter_to_compromised_cards(df: DataFrame, cards: DataFrame) -> DataFrame:
    """Keep the rows whose ``card_id`` is compromised and add ``card_client_id``.

    This filter is highly selective, so apply it to raw transactions before cleaning.
    """
    owners = compromised_cards(cards).select("card_ref_id", "card_client_id")
    return lookup_join(df, owners, {"card_id": "card_ref_id"}, "inner").drop(
        "card_ref_id"
    )


def summarize_compromised_cards(
    card_activity: DataFrame, cards: DataFrame
) -> DataFrame:
    """Return the purchase count and total amount for each compromised card with activity."""
    compromised_activity = compromised_cards(summaries_with_card(card_activity, cards))
    return compromised_activity.select(
        "card_id", "card_on_dark_web", "tx_count", "total_amount"
    )


def compromised_card_count(compromised_activity: DataFrame) -> DataFrame:
    """Count the cards from :func:`summarize_compromised_cards`; set ``has_alert`` if any exist."""
    count = F.count("*")
    return compromised_activity.agg(
        count.alias("card_count"), (count > 0).alias("has_alert")
    )


def top_compromised_cards(compromised_activity: DataFrame, n: int = 10) -> DataFrame:
    """Return the top ``n`` cards from :func:`summarize_compromised_cards` by purchase count."""
    return top_n(compromised_activity, n, "tx_count", ["card_id"])
