"""Matching of refunds to their original purchases."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from cardrisk.functions.parsing import parse_time
from cardrisk.operators.cleaning import with_amount_value
from cardrisk.operators.joins import lookup_join
from cardrisk.operators.positions import with_global_row_number
from cardrisk.operators.reshaping import union_all
from cardrisk.sources.workspace import ScratchSpace, materialize

_MATCH_KEYS = ["card_id", "merchant_id", "money"]


def match_refunds(
    purchases: DataFrame, refund_sources: Mapping[str, DataFrame]
) -> DataFrame:
    """Return each refund (negative amount) in the raw sources with its matching purchase, if any.

    In order of time, id and source, each refund is matched to the latest strictly earlier unmatched
    purchase with the same card, merchant and amount. Duplicate rows with the same id count once.
    """
    refunds = union_all(
        _extract_refunds(df, name) for name, df in refund_sources.items()
    )
    with ScratchSpace() as scratch:
        refunds = scratch.materialize(refunds.distinct(), "refunds")
        join_keys = {name: f"refunded_{name}" for name in _MATCH_KEYS}
        refund_keys = (
            refunds.dropna()
            .select(_MATCH_KEYS)
            .distinct()
            .withColumnsRenamed(join_keys)
        )
        candidates = purchases.withColumnRenamed("amount_value", "money").select(
            *_MATCH_KEYS, "id", "ts"
        )
        candidates = lookup_join(candidates, refund_keys, join_keys, "inner").select(
            candidates.columns
        )
        events = union_all([refunds.dropna(), candidates.dropna().distinct()])
        pairs = _match_event_pairs(
            scratch.materialize(events, "refund-events"), scratch
        )
        matched = refunds.join(pairs, ["source", "id"], "left").select(
            "source",
            col("id").alias("refund_id"),
            "card_id",
            "merchant_id",
            col("ts").alias("refund_ts"),
            col("money").alias("refund_amount"),
            "purchase_id",
            "purchase_ts",
        )
        return materialize(matched, "matched-refunds")


def _extract_refunds(df: DataFrame, source: str) -> DataFrame:
    return (
        with_amount_value(df)
        .filter(col("amount_value") < 0)
        .withColumns({"money": -col("amount_value"), "ts": parse_time(col("date"))})
        .select(lit(source).alias("source"), *_MATCH_KEYS, "id", "ts")
    )


def _match_event_pairs(events: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Match events in LIFO order: each purchase pairs with the next refund at the same stack depth.

    Depths are derived from global row numbers, so a hot key's events are never sent to one task.
    """
    is_purchase = col("source").isNull()
    timeline = with_global_row_number(
        events, [*_MATCH_KEYS, "ts", is_purchase, "id", "source"], "place", scratch
    )
    timeline = with_global_row_number(
        timeline, [is_purchase, "place"], "place_by_kind", scratch
    )
    refund_count = events.filter(~is_purchase).count()
    preceding_same_type = col("place_by_kind") - when(
        is_purchase, refund_count
    ).otherwise(0)
    preceding_other_type = col("place") - preceding_same_type
    depth = when(is_purchase, preceding_same_type - preceding_other_type + 1).otherwise(
        preceding_other_type - preceding_same_type
    )
    numbered = with_global_row_number(
        timeline.withColumn("level", depth),
        [*_MATCH_KEYS, "level", "place"],
        "n",
        scratch,
    )
    purchases = numbered.filter(is_purchase).select(
        *_MATCH_KEYS, "level", col("n") + 1, "id", "ts"
    )
    purchases = purchases.toDF(*_MATCH_KEYS, "level", "n", "purchase_id", "purchase_ts")
    matched = numbered.filter(~is_purchase).join(
        purchases, [*_MATCH_KEYS, "level", "n"]
    )
    return matched.select("source", "id", "purchase_id", "purchase_ts")
