"""Detection rules and risk scoring, shared by batch, incremental and streaming jobs.

The expressions read the indicator columns ``tx_count``, ``total_amount`` and ``city_count``; the
score also reads ``error_count`` and ``night_count``.
"""

from pyspark.sql import Column
from pyspark.sql.functions import col, concat, concat_ws, lit, when

from cardrisk.functions.predicates import any_of
from cardrisk.settings import DEFAULT_LIMITS, DEFAULT_WEIGHTS, RuleLimits, ScoreWeights

# Maps each rule to its alert message and the indicator column reported with it.
_REASONS = {
    "count": ("High transaction count", "tx_count"),
    "cities": ("Multiple cities", "city_count"),
    "amount": ("High amount", "total_amount"),
}


def build_rule_conditions(limits: RuleLimits = DEFAULT_LIMITS) -> dict[str, Column]:
    """Return each rule's trigger condition, keyed by rule name."""
    return {
        "count": col("tx_count") > limits.max_tx,
        "cities": col("city_count") > limits.max_cities,
        "amount": col("total_amount") > limits.max_amount,
    }


def is_flagged(limits: RuleLimits = DEFAULT_LIMITS) -> Column:
    """Check whether at least one rule is triggered."""
    return any_of(build_rule_conditions(limits).values())


def format_suspicion_reason(limits: RuleLimits = DEFAULT_LIMITS) -> Column:
    """The rules that fire, with their values: ``Multiple cities (4), High amount (1100.00)``."""
    rules = build_rule_conditions(limits)
    reasons = [
        when(
            rules[name], concat(lit(f"{text} ("), col(column).cast("string"), lit(")"))
        )
        for name, (text, column) in _REASONS.items()
    ]
    return concat_ws(", ", *reasons)


def risk_score(weights: ScoreWeights = DEFAULT_WEIGHTS) -> Column:
    """Return the weighted sum of a card-day's indicators. The score has no upper bound."""
    is_high_amount = col("total_amount") > weights.high_amount_above
    return (
        weights.per_transaction * col("tx_count")
        + weights.per_city * col("city_count")
        + weights.per_error * col("error_count")
        + weights.per_night_transaction * col("night_count")
        + weights.high_amount_bonus * is_high_amount.cast("long")
    )
