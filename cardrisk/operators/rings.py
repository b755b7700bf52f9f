"""Detection of card-testing rings: groups of cards that were probably attacked together."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from cardrisk.functions.clock import hour_start
from cardrisk.operators.components import connected_components
from cardrisk.operators.joins import lookup_join
from cardrisk.sources.workspace import ScratchSpace


def find_card_testing_rings(attempts: DataFrame) -> DataFrame:
    """Find connected components of cards linked by attempts at the same merchant and clock hour.

    Returns each linked card with its ring's size and, as ``ring_id``, the ring's lowest card id.
    """
    attempt_hours = attempts.filter(col("merchant_id").isNotNull()).select(
        "card_id", "merchant_id", hour_start(col("ts")).alias("hour_start")
    )
    with ScratchSpace() as scratch:
        edges = _build_edges(
            scratch.materialize(attempt_hours.distinct(), "attempt-hours")
        )
        return connected_components(edges).toDF("card_id", "ring_id", "ring_size")


def _build_edges(attempt_hours: DataFrame) -> DataFrame:
    """Link each card to the lowest card id in its merchant-hour, avoiding an edge for every pair."""
    hubs = (
        attempt_hours.groupBy("merchant_id", "hour_start")
        .agg(F.min("card_id"), count("*"))
        .toDF("hub_merchant", "hub_hour", "hub", "card_count")
        .filter(col("card_count") > 1)
    )
    join_keys = {"merchant_id": "hub_merchant", "hour_start": "hub_hour"}
    return (
        lookup_join(attempt_hours, hubs, join_keys, "inner")
        .filter("card_id != hub")
        .select("card_id", "hub")
    )
