"""Weighted risk scores for card-days, and the reports derived from them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from cardrisk.functions.bands import RISK_BANDS, Bands
from cardrisk.functions.risk import is_flagged, risk_score
from cardrisk.operators.cards import compromised_cards
from cardrisk.operators.enrichment import summaries_with_card
from cardrisk.operators.indicators import CARD_DAY_KEYS
from cardrisk.operators.ranking import top_n
from cardrisk.settings import (
    DEFAULT_LIMITS,
    DEFAULT_WEIGHTS,
    HIGH_RISK_SCORE,
    RuleLimits,
    ScoreWeights,
)


def risk_scores(
    card_days: DataFrame, weights: ScoreWeights = DEFAULT_WEIGHTS
) -> DataFrame:
    """Add ``risk_score`` to every card-day, flagged or not."""
    return card_days.withColumn("risk_score", risk_score(weights))


def risk_band_counts(risk_scores: DataFrame, bands: Bands = RISK_BANDS) -> DataFrame:
    """Count card-days per non-empty risk band, ordered from low to critical."""
    return (
        risk_scores.groupBy(bands.label(col("risk_score")).alias("band"))
        .agg(count("*").alias("day_count"))
        .orderBy(bands.position(col("band")))
    )


def high_risk_days(
    risk_scores: DataFrame, min_score: int = HIGH_RISK_SCORE, n: int = 20
) -> DataFrame:
    """Return the top ``n`` card-days scoring at least ``min_score``. A card can appear repeatedly."""
    high_risk = risk_scores.filter(col("risk_score") >= min_score).select(
        *CARD_DAY_KEYS,
        "tx_count",
        "total_amount",
        "city_count",
        "error_count",
        "night_count",
        "risk_score",
    )
    return top_n(high_risk, n, "risk_score", CARD_DAY_KEYS)


def card_watchlist(
    risk_scores: DataFrame,
    cards: DataFrame,
    limits: RuleLimits = DEFAULT_LIMITS,
    min_score: int = HIGH_RISK_SCORE,
) -> DataFrame:
    """Return used cards that are on the dark web, triggered a rule or reached ``min_score``."""
    per_card = (
        risk_scores.filter(col("card_id").isNotNull())
        .groupBy("card_id")
        .agg(
            count_if(is_flagged(limits)).alias("flagged_days"),
            count_if(col("risk_score") >= min_score).alias("high_risk_days"),
            F.max("risk_score").alias("max_risk_score"),
        )
    )
    signals = summaries_with_card(per_card, compromised_cards(cards)).select(
        "card_id",
        col("card_ref_id").isNotNull().alias("on_dark_web"),
        "flagged_days",
        "high_risk_days",
        "max_risk_score",
    )
    return signals.filter("on_dark_web OR flagged_days > 0 OR high_risk_days > 0")
