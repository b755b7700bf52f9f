"""Payment error frequencies, rates per card and client, and correlation with credit scores."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    covar_pop,
    explode,
    lit,
    stddev_pop,
    try_divide,
    when,
)

from cardrisk.functions.bands import CREDIT_BANDS, Bands
from cardrisk.functions.parsing import split_error_kinds
from cardrisk.functions.predicates import has_error
from cardrisk.functions.ratios import rounded_mean
from cardrisk.operators.activity import error_pct, activity_rollup_aggregates
from cardrisk.operators.enrichment import summaries_with_card
from cardrisk.operators.ranking import top_n

# Minimum sample sizes: rates over fewer purchases are too noisy to rank or alert on.
MIN_CARD_TX = 50
MIN_CLIENT_TX = 100


def top_error_types(purchases: DataFrame, n: int = 10) -> DataFrame:
    """Return the ``n`` most frequent ``errors`` values, without splitting or normalizing them."""
    failed = purchases.filter(has_error(col("errors")))
    counts = failed.groupBy("errors").agg(count("*").alias("tx_count"))
    return top_n(counts, n, "tx_count", ["errors"])


def count_errors_by_kind(purchases: DataFrame) -> DataFrame:
    """Count purchases, distinct cards and cards with repeat occurrences for each error kind."""
    error_kinds = purchases.filter(has_error(col("errors"))).select(
        "card_id", explode(split_error_kinds(col("errors"))).alias("error_kind")
    )
    per_card = error_kinds.groupBy("error_kind", "card_id").count()
    is_repeat = col("card_id").isNotNull() & (col("count") > 1)
    return per_card.groupBy("error_kind").agg(
        F.sum("count").alias("tx_count"),
        count("card_id").alias("card_count"),
        count_if(is_repeat).alias("repeat_card_count"),
    )


def compute_card_error_rates(
    card_activity: DataFrame, min_tx: int = MIN_CARD_TX
) -> DataFrame:
    """Compute the error rate of each card with at least ``min_tx`` purchases."""
    return _compute_error_rates(card_activity, "card_id", min_tx)


def compute_client_error_rates(
    card_activity: DataFrame, cards: DataFrame, min_tx: int = MIN_CLIENT_TX
) -> DataFrame:
    """Compute the error rate of each client with at least ``min_tx`` purchases across their cards.

    Cards without an owner are grouped under a null client ID.
    """
    enriched = summaries_with_card(card_activity, cards)
    per_client = enriched.groupBy("card_client_id").agg(*activity_rollup_aggregates())
    return _compute_error_rates(per_client, "card_client_id", min_tx)


def top_cards_by_error_rate(card_rates: DataFrame, n: int = 10) -> DataFrame:
    """Return the top ``n`` cards from :func:`compute_card_error_rates` by error rate."""
    return top_n(card_rates, n, "error_pct", ["card_id"])


def top_clients_by_error_rate(client_rates: DataFrame, n: int = 10) -> DataFrame:
    """Return the top ``n`` clients from :func:`compute_client_error_rates` by error rate."""
    return top_n(client_rates, n, "error_pct", ["card_client_id"])


def find_error_rate_alerts(
    card_rates: DataFrame,
    client_rates: DataFrame,
    card_threshold_pct: float = 20,
    client_threshold_pct: float = 15,
) -> DataFrame:
    """Return cards and clients with a non-null ID and a rounded error rate over their threshold."""

    def build_alerts(
        rates: DataFrame, subject: str, key: str, threshold: float
    ) -> DataFrame:
        above_threshold = rates.filter(
            col(key).isNotNull() & (col("error_pct") > threshold)
        )
        renamed = above_threshold.withColumnRenamed(key, "subject_id")
        return renamed.select(lit(subject).alias("subject"), "*")

    return build_alerts(card_rates, "card", "card_id", card_threshold_pct).unionByName(
        build_alerts(client_rates, "client", "card_client_id", client_threshold_pct)
    )


def compute_client_credit_error_rates(
    card_activity: DataFrame, cards: DataFrame, holders: DataFrame, min_tx: int = 50
) -> DataFrame:
    """Return credit score and error rate per client with a score and at least ``min_tx`` purchases."""
    scored_holders = holders.filter(col("credit_score").isNotNull())
    return (
        compute_client_error_rates(card_activity, cards, min_tx)
        .join(scored_holders, col("card_client_id") == col("user_id"))
        .select(
            "card_client_id", "credit_score", "tx_count", "error_count", "error_pct"
        )
    )


def credit_band_error_rates(
    credit_error_rates: DataFrame, bands: Bands = CREDIT_BANDS
) -> DataFrame:
    """Average the rates from :func:`compute_client_credit_error_rates` per credit score band.

    All clients are weighted equally.
    """
    rate = col("error_pct").cast("decimal(5,2)")
    return (
        credit_error_rates.groupBy(bands.label(col("credit_score")).alias("band"))
        .agg(rounded_mean(rate).alias("avg_error_pct"))
        .orderBy(bands.position(col("band")))
    )


def credit_error_correlation(credit_error_rates: DataFrame) -> DataFrame:
    """Compute the Pearson correlation of credit score and error rate; null if either is constant.

    Expects the output of :func:`compute_client_credit_error_rates`.
    """
    score = col("credit_score")
    rate = col("error_pct")
    both_vary = (F.min(score) < F.max(score)) & (F.min(rate) < F.max(rate))
    # The built-in corr raises under ANSI mode when a column has zero variance.
    pearson = try_divide(covar_pop(score, rate), stddev_pop(score) * stddev_pop(rate))
    return credit_error_rates.agg(
        count("*").alias("client_count"), when(both_vary, pearson).alias("correlation")
    )


def _compute_error_rates(activity: DataFrame, key: str, min_tx: int) -> DataFrame:
    eligible = activity.filter(col("tx_count") >= min_tx)
    return eligible.select(key, "tx_count", "error_count", error_pct())
