"""Streaming job definitions. Each takes a stream of raw transactions and an output folder."""

from dataclasses import astuple
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from cardrisk.functions.bands import RISK_BANDS
from cardrisk.functions.risk import is_flagged, format_suspicion_reason
from cardrisk.models import features
from cardrisk.models.supervised import FraudModel
from cardrisk.operators import enrichment, profiling, scoring, velocity
from cardrisk.operators.cards import compromised_cards
from cardrisk.operators.cleaning import clean_transactions, split_by_date
from cardrisk.operators.enrichment import CARD_JOIN_KEYS, CATEGORY_JOIN_KEYS
from cardrisk.operators.indicators import CARD_DAY_KEYS
from cardrisk.settings import (
    DEFAULT_LIMITS,
    DEFAULT_WEIGHTS,
    HIGH_RISK_SCORE,
    RuleLimits,
    ScoreWeights,
)
from cardrisk.streaming.job import StreamJob
from cardrisk.streaming.lookups import MaterializedLookup
from cardrisk.streaming.state import (
    deduplicate_stream,
    running_card_days,
    running_card_totals,
)


def enriched_transactions(
    transactions: DataFrame,
    output_dir: str,
    categories: DataFrame,
    cards: DataFrame,
    holders: DataFrame,
) -> StreamJob:
    """Append each purchase with the category, card and cardholder attributes analysts filter on."""
    card_cols = [
        "card_client_id",
        "card_type",
        "card_brand",
        "card_on_dark_web",
        "credit_score",
    ]
    card_details = enrichment.with_holder(cards, holders).select(
        "card_ref_id", *card_cols
    )
    card_lookup = MaterializedLookup(card_details, CARD_JOIN_KEYS)
    category_lookup = MaterializedLookup(categories, CATEGORY_JOIN_KEYS)
    purchase_cols = ["id", "card_id", "merchant_id", "amount_value", "ts"]

    def enrich_batch(batch_df: DataFrame) -> DataFrame:
        categorized = enrichment.fill_unknown_category(category_lookup.join(batch_df))
        return card_lookup.join(categorized).select(
            *purchase_cols, "merchant_category", *card_cols
        )

    purchases = clean_transactions(transactions).select(*purchase_cols, "mcc")
    return StreamJob(purchases, output_dir, per_batch=enrich_batch)


def compromised_alerts(
    transactions: DataFrame, output_dir: str, cards: DataFrame
) -> StreamJob:
    """Append one alert per purchase made with a dark-web card, deduplicated by transaction ID.

    Purchases are Bloom-filtered by card first, so the state holds little more than the alert IDs.
    """
    card_lookup = MaterializedLookup(
        compromised_cards(cards).select("card_ref_id", "card_client_id"), CARD_JOIN_KEYS
    )
    detail_cols = ["ts", "amount_value", "merchant_id"]

    def confirm_matches(batch_df: DataFrame) -> DataFrame:
        return card_lookup.join(batch_df, "inner").select(
            "id", "card_id", "card_client_id", *detail_cols
        )

    candidates = clean_transactions(card_lookup.sieve(transactions)).select(
        "id", "card_id", *detail_cols
    )
    return StreamJob(
        deduplicate_stream(candidates, ["id"]), output_dir, per_batch=confirm_matches
    )


def suspicious_days(
    transactions: DataFrame, output_dir: str, limits: RuleLimits = DEFAULT_LIMITS
) -> StreamJob:
    """Upsert each flagged card-day, starting with the micro-batch in which a rule first fires.

    The metrics never decrease, so an alert never has to be retracted.
    """
    card_days = running_card_days(clean_transactions(transactions)).drop(
        "night_count", "error_count"
    )
    alerts = card_days.filter(is_flagged(limits)).withColumn(
        "reason", format_suspicion_reason(limits)
    )
    return StreamJob(alerts, output_dir, CARD_DAY_KEYS)


def high_risk_days(
    transactions: DataFrame,
    output_dir: str,
    weights: ScoreWeights = DEFAULT_WEIGHTS,
    min_score: int = HIGH_RISK_SCORE,
) -> StreamJob:
    """Upsert the card-days that have reached ``min_score``, with their current score and band."""
    if min(astuple(weights)) < 0:
        raise ValueError(
            "weights must not be negative: a stored day is never withdrawn"
        )
    scores = scoring.risk_scores(
        running_card_days(clean_transactions(transactions)), weights
    )
    score = col("risk_score")
    high_risk_df = scores.filter(score >= min_score).withColumn(
        "band", RISK_BANDS.label(score)
    )
    return StreamJob(high_risk_df, output_dir, CARD_DAY_KEYS)


def card_totals(transactions: DataFrame, output_dir: str) -> StreamJob:
    """Upsert each card's lifetime transaction count, total amount, city count and active days."""
    return StreamJob(
        running_card_totals(clean_transactions(transactions)), output_dir, ["card_id"]
    )


def velocity_windows(
    transactions: DataFrame, output_dir: str, limits: RuleLimits = DEFAULT_LIMITS
) -> StreamJob:
    """Upsert the sliding 24-hour windows in which a card exceeds the count or amount limit."""
    windows = velocity.velocity_windows(clean_transactions(transactions), limits)
    return StreamJob(windows, output_dir, ["card_id", "window_start"])


def hourly_quality(transactions: DataFrame, output_dir: str) -> StreamJob:
    """Upsert the transaction volume and data quality metrics for each clock hour."""
    return StreamJob(profiling.hourly_quality(transactions), output_dir, ["hour_start"])


def model_scores(
    transactions: DataFrame,
    output_dir: str,
    model: FraudModel,
    categories: DataFrame,
    card_features: DataFrame,
    since: date,
) -> StreamJob:
    """Append one fraud probability per transaction dated ``since`` or later.

    The model must use only ``features.REALTIME_FEATURES``, which do not depend on other
    transactions. ``card_features`` is the output of ``features.build_card_features``.
    """
    category_lookup = MaterializedLookup(
        features.build_category_features(categories), CATEGORY_JOIN_KEYS
    )
    card_lookup = MaterializedLookup(card_features, CARD_JOIN_KEYS)

    def score_batch(batch_df: DataFrame) -> DataFrame:
        features_df = features.fill_missing_features(
            card_lookup.join(category_lookup.join(batch_df))
        )
        return model.score(features_df).select("id", "card_id", "fraud_probability")

    _, recent_purchases = split_by_date(clean_transactions(transactions), since)
    examples = deduplicate_stream(
        features.build_purchase_features(recent_purchases), ["id"]
    )
    return StreamJob(examples, output_dir, per_batch=score_batch)
