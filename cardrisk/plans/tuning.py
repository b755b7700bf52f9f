"""Parameter sweep and backtests for tuning the rule limits and the risk score threshold."""

from pyspark.sql import DataFrame, SparkSession

from cardrisk.inputs import ParquetInputs
from cardrisk.operators import backtest, rules
from cardrisk.operators.indicators import card_days
from cardrisk.operators.scoring import risk_scores
from cardrisk.plans.terms import COMMON_CTES, rounded_ratio

_LABELLED_DAYS_CTE = f"""{COMMON_CTES},
judged_days AS (
    SELECT d.*, is_fraud
    FROM (SELECT card_id, day, bool_or(is_fraud) AS is_fraud
          FROM purchases JOIN fraud_labels ON id = transaction_id GROUP BY ALL) v
    JOIN scored_days d
      ON v.card_id IS NOT DISTINCT FROM d.card_id AND v.day IS NOT DISTINCT FROM d.day
    WHERE is_fraud IS NOT NULL
)"""


def rule_limit_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the alerts that each of 27 combinations of the three rule limits would raise."""
    return rules.rule_limit_sweep(card_days(ParquetInputs(spark, data_dir).purchases))


RULE_LIMIT_SWEEP_SQL = f"""{COMMON_CTES},
settings AS (
    SELECT *, unnest([500, 1000, 2000]) AS max_amount
    FROM (SELECT *, unnest([2, 3, 5]) AS max_cities FROM (SELECT unnest([5, 10, 20]) AS max_tx))
)
SELECT settings.*, count(tx_count) AS day_count,
       count(DISTINCT [card_id]) FILTER (tx_count IS NOT NULL) AS card_count
FROM settings
LEFT JOIN card_days ON tx_count > max_tx OR city_count > max_cities OR total_amount > max_amount
GROUP BY ALL
"""


def rule_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each rule's confusion matrix on the card-days that have a fraud label."""
    inputs = ParquetInputs(spark, data_dir)
    return backtest.rule_backtest(
        backtest.label_card_days(inputs.purchases, inputs.labels)
    )


RULE_BACKTEST_SQL = _LABELLED_DAYS_CTE + " UNION ALL ".join(
    f"""
    SELECT '{rule}' AS rule,
           count(*) FILTER ({condition} AND is_fraud) AS true_positives,
           count(*) FILTER ({condition} AND NOT is_fraud) AS false_positives,
           count(*) FILTER (NOT {condition} AND is_fraud) AS false_negatives,
           count(*) FILTER (NOT {condition} AND NOT is_fraud) AS true_negatives
    FROM judged_days"""
    for rule, condition in [
        ("count", "tx_count > 10"),
        ("cities", "city_count > 3"),
        ("amount", "total_amount > 1000"),
        ("any", "flagged"),
    ]
)


def score_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix, precision and recall at each of seven score thresholds."""
    inputs = ParquetInputs(spark, data_dir)
    labelled_days = backtest.label_card_days(inputs.purchases, inputs.labels)
    return backtest.score_backtest(risk_scores(labelled_days))


SCORE_BACKTEST_SQL = f"""{_LABELLED_DAYS_CTE}
SELECT min_score,
       count(*) FILTER (risk_score >= min_score AND is_fraud) AS true_positives,
       count(*) FILTER (risk_score >= min_score AND NOT is_fraud) AS false_positives,
       count(*) FILTER (risk_score < min_score AND is_fraud) AS false_negatives,
       count(*) FILTER (risk_score < min_score AND NOT is_fraud) AS true_negatives,
       {rounded_ratio("100 * true_positives", "(true_positives + false_positives)")} AS precision_pct,
       {rounded_ratio("100 * true_positives", "(true_positives + false_negatives)")} AS recall_pct
FROM (SELECT unnest([10, 20, 30, 40, 50, 75, 100]) AS min_score) LEFT JOIN judged_days ON true
GROUP BY min_score
"""
