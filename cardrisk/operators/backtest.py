"""Backtesting of rules and risk scores against fraud labels."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if

from cardrisk.functions.ratios import percentage
from cardrisk.functions.risk import is_flagged, build_rule_conditions
from cardrisk.operators.indicators import CARD_DAY_KEYS, daily_aggregates, with_day
from cardrisk.operators.joins import lookup_join
from cardrisk.operators.reshaping import aggregate_into_rows
from cardrisk.settings import DEFAULT_LIMITS, RuleLimits


def label_card_days(purchases: DataFrame, labels: DataFrame) -> DataFrame:
    """Return card-days with at least one labelled purchase; ``is_fraud`` is true if any is fraud.

    The indicators cover all of the day's purchases, including unlabelled ones.
    """
    return (
        with_day(lookup_join(purchases, labels.dropna(), {"id": "transaction_id"}))
        .groupBy(CARD_DAY_KEYS)
        .agg(*daily_aggregates(), F.max("is_fraud").alias("is_fraud"))
        .filter(col("is_fraud").isNotNull())
    )


def rule_backtest(
    labelled_days: DataFrame, limits: RuleLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Compute the confusion matrix for each rule, and for all three combined as ``any``."""
    rules = {**build_rule_conditions(limits), "any": is_flagged(limits)}
    return aggregate_into_rows(
        labelled_days,
        [{"rule": rule, **_confusion_matrix(cond)} for rule, cond in rules.items()],
    )


def score_backtest(
    labelled_scores: DataFrame,
    min_scores: Sequence[int] = (10, 20, 30, 40, 50, 75, 100),
) -> DataFrame:
    """Compute the confusion matrix, precision and recall at each risk score threshold."""
    matrices = aggregate_into_rows(
        labelled_scores,
        [
            {"min_score": s, **_confusion_matrix(col("risk_score") >= s)}
            for s in min_scores
        ],
    )
    true_positives = col("true_positives")
    return matrices.withColumns(
        {
            "precision_pct": percentage(
                true_positives, true_positives + col("false_positives")
            ),
            "recall_pct": percentage(
                true_positives, true_positives + col("false_negatives")
            ),
        }
    )


def _confusion_matrix(predicted: Column) -> dict[str, Column]:
    actual = col("is_fraud")
    return {
        "true_positives": count_if(predicted & actual),
        "false_positives": count_if(predicted & ~actual),
        "false_negatives": count_if(~predicted & actual),
        "true_negatives": count_if(~predicted & ~actual),
    }
