"""Feature engineering for the purchase fraud models.

The models are tree-based, so they need no scaling and can split on a sentinel for missing values.
All features are cast to numbers up front to avoid shuffling strings.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, weekday

from cardrisk.functions.predicates import (
    has_error,
    is_credential_error,
    is_missing,
    is_on_dark_web,
)
from cardrisk.operators.enrichment import (
    CARD_JOIN_KEYS,
    CATEGORY_JOIN_KEYS,
    with_holder,
)
from cardrisk.operators.indicators import DAILY_METRICS, card_days, with_day
from cardrisk.operators.joins import lookup_join
from cardrisk.sources.workspace import materialize

PURCHASE_FEATURES = (
    "amount",
    "hour",
    "weekday",
    "no_zip",
    "failed",
    "wrong_credentials",
)
CATEGORY_FEATURES = ("category",)
CARD_FEATURES = (
    "on_dark_web",
    "has_chip",
    "credit_limit",
    "credit_score",
    "age",
    "income",
)
CARD_DAY_FEATURES = tuple(f"day_{metric}" for metric in DAILY_METRICS)

REALTIME_FEATURES = PURCHASE_FEATURES + CATEGORY_FEATURES + CARD_FEATURES
END_OF_DAY_FEATURES = REALTIME_FEATURES + CARD_DAY_FEATURES

_MISSING_VALUE = -1.0


def build_purchase_features(purchases: DataFrame) -> DataFrame:
    """Return each row's ``id``, join keys and ``PURCHASE_FEATURES``. Supports streaming input."""
    features = {
        "amount": F.col("amount_value"),
        "hour": F.col("hour"),
        "weekday": weekday("day"),
        "no_zip": is_missing(F.col("zip")),
        "failed": has_error(F.col("errors")),
        "wrong_credentials": is_credential_error(F.col("errors")),
    }
    return with_day(purchases).select(
        "id", "card_id", "mcc", "day", *_to_numeric_features(features)
    )


def build_category_features(categories: DataFrame) -> DataFrame:
    """Return ``mcc_code`` and ``CATEGORY_FEATURES`` for each code in the lookup table."""
    return categories.select(
        "mcc_code", *_to_numeric_features({"category": F.col("mcc_code")})
    )


def build_card_features(cards: DataFrame, holders: DataFrame) -> DataFrame:
    """Return ``card_ref_id`` and ``CARD_FEATURES`` for each card."""
    features = {
        "on_dark_web": is_on_dark_web(F.col("card_on_dark_web")),
        "has_chip": F.col("has_chip") == "YES",
        "credit_limit": F.col("credit_limit_clean"),
        "credit_score": F.col("credit_score"),
        "age": F.col("current_age"),
        "income": F.col("yearly_income"),
    }
    return with_holder(cards, holders).select(
        "card_ref_id", *_to_numeric_features(features)
    )


def fill_missing_features(joined: DataFrame) -> DataFrame:
    """Drop the lookup keys and fill unmatched category and card features with the sentinel."""
    return joined.drop("mcc", "mcc_code", "card_ref_id").fillna(
        _MISSING_VALUE, CATEGORY_FEATURES + CARD_FEATURES
    )


def build_realtime_examples(
    purchases: DataFrame,
    categories: DataFrame,
    card_features: DataFrame,
    labels: DataFrame,
) -> DataFrame:
    """Return ``REALTIME_FEATURES`` and ``is_fraud`` (null if unlabelled) per transaction ID."""
    examples = _materialize_labelled_purchases(purchases, labels)
    return _join_lookup_features(
        examples, categories, card_features, skewed_like=examples
    )


def build_end_of_day_examples(
    purchases: DataFrame,
    categories: DataFrame,
    card_features: DataFrame,
    labels: DataFrame,
) -> DataFrame:
    """Like :func:`build_realtime_examples`, but with ``END_OF_DAY_FEATURES`` for dated purchases.

    Scans ``purchases`` twice. As in all other jobs, purchases with a null card ID are grouped into
    their own card-day.
    """
    metrics = {
        name: F.col(metric)
        for name, metric in zip(CARD_DAY_FEATURES, DAILY_METRICS, strict=True)
    }
    daily_features = card_days(purchases).select(
        F.col("card_id").alias("of_card"),
        F.col("day").alias("of_day"),
        *_to_numeric_features(metrics),
    )
    examples = _materialize_labelled_purchases(purchases, labels)
    joined = lookup_join(
        examples,
        materialize(daily_features, "card-day-features"),
        {"card_id": "of_card", "day": "of_day"},
        match_nulls=True,
    )
    # Spark only propagates a day filter to the card-day side of the join through plain equality.
    joined = joined.filter(F.col("day") == F.col("of_day")).drop("of_card", "of_day")
    return _join_lookup_features(
        joined, categories, card_features, skewed_like=examples
    )


def _materialize_labelled_purchases(
    purchases: DataFrame, labels: DataFrame
) -> DataFrame:
    """Materialize a narrow table of deduplicated purchase features, left-joined to their labels.

    Filters on day or label are pushed down to this table, ahead of the lookup joins.
    """
    features_df = build_purchase_features(purchases).dropDuplicates(["id"])
    labelled_df = features_df.join(
        labels.dropna(), F.col("id") == F.col("transaction_id"), "left"
    )
    return materialize(labelled_df.drop("transaction_id"), "judged-purchases")


def _join_lookup_features(
    examples: DataFrame,
    categories: DataFrame,
    card_features: DataFrame,
    skewed_like: DataFrame,
) -> DataFrame:
    joined = lookup_join(
        examples,
        build_category_features(categories),
        CATEGORY_JOIN_KEYS,
        skewed_like=skewed_like,
    )
    return fill_missing_features(
        lookup_join(joined, card_features, CARD_JOIN_KEYS, skewed_like=skewed_like)
    )


def _to_numeric_features(features: dict[str, Column]) -> list[Column]:
    return [
        coalesce(col.cast("double"), lit(_MISSING_VALUE)).alias(name)
        for name, col in features.items()
    ]
