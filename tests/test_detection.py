"""Tests for detection rules, risk scores and their reports against hand-calculated results."""

from datetime import date
from decimal import Decimal

import pytest

from cardrisk import RuleLimits, ScoreWeights
from cardrisk.operators import cleaning, cohorts, indicators, rules, scoring
from tests.comparison import collect_rows
from tests.samples import make_payment, purchases, table


def make_payments_in_cities(
    num_rows: int, num_cities: int, errors: int = 0, **overrides
) -> list[dict]:
    return [
        make_payment(merchant_city=f"city {i % num_cities}", errors=error, **overrides)
        for i, error in enumerate(["Bad PIN"] * errors + [""] * (num_rows - errors))
    ]


def at(*times: str, **overrides) -> list[dict]:
    return [make_payment(date=f"2024-01-15 {time}", **overrides) for time in times]


ALL_RULES_PAYMENTS = make_payments_in_cities(10, 4, errors=2, amount="$100.00")
ALL_RULES_PAYMENTS += at("03:00:00", amount="$100.00", merchant_city="city 0")

# Each case is one card-day: (input rows, expected score, expected flag reason).
CARD_DAY_CASES = {
    "one purchase": ([make_payment()], 7, None),
    "no city": ([make_payment(merchant_city=None)], 2, None),
    "at the count limit": (make_payments_in_cities(10, 1), 25, None),
    "over the count limit": (
        make_payments_in_cities(11, 1),
        27,
        "High transaction count (11)",
    ),
    "at the city limit": (make_payments_in_cities(3, 3), 21, None),
    "over the city limit": (make_payments_in_cities(4, 4), 28, "Multiple cities (4)"),
    "at the amount limit": ([make_payment(amount="$1,000.00")], 7, None),
    "over the amount limit": (
        [make_payment(amount="$1,000.01")],
        22,
        "High amount (1000.01)",
    ),
    "ten million": ([make_payment(amount="1e7")], 22, "High amount (10000000.00)"),
    "around the night": (at("00:00:00", "05:59:59", "06:00:00"), 17, None),
    "critical but not flagged": (make_payments_in_cities(5, 2, errors=3), 50, None),
    "with a failed refund": (
        [make_payment(), make_payment(amount="$-5.00", errors="Bad PIN")],
        7,
        None,
    ),
    "undated with an error": ([make_payment(date="pending", errors=" ")], 17, None),
    "everything": (
        ALL_RULES_PAYMENTS,
        80,
        "High transaction count (11), Multiple cities (4), High amount (1100.00)",
    ),
}


@pytest.fixture(scope="module")
def outcomes(spark) -> dict:
    case_names = list(CARD_DAY_CASES)
    rows = [
        row | {"card_id": i}
        for i, name in enumerate(case_names)
        for row in CARD_DAY_CASES[name][0]
    ]
    card_days_df = indicators.card_days(purchases(spark, rows))
    reasons = {
        row.card_id: row.reason for row in rules.suspicious_days(card_days_df).collect()
    }
    scores = scoring.risk_scores(card_days_df).collect()
    return {
        case_names[row.card_id]: (row.risk_score, reasons.get(row.card_id))
        for row in scores
    }


@pytest.mark.parametrize("case", CARD_DAY_CASES)
def test_score_and_reason(outcomes, case):
    assert outcomes[case] == CARD_DAY_CASES[case][1:]


def test_card_day_metrics(spark):
    card_days_df = indicators.card_days(purchases(spark, ALL_RULES_PAYMENTS))
    assert collect_rows(card_days_df) == [
        (1, date(2024, 1, 15), 11, Decimal(1100), 4, 18.18, 1, 2)
    ]


def test_limits_and_weights_are_independent(spark):
    card_days_df = indicators.card_days(purchases(spark, ALL_RULES_PAYMENTS))
    limits = RuleLimits(max_tx=11, max_cities=4, max_amount=Decimal("1099.99"))
    assert (
        rules.suspicious_days(card_days_df, limits).first().reason
        == "High amount (1100.00)"
    )
    weights = ScoreWeights(1, 100, 1_000, 10_000, 7, high_amount_above=1100)
    assert scoring.risk_scores(card_days_df, weights).first().risk_score == 12_411


def test_card_summary_deduplicates_reasons(spark):
    daily_counts = {"01": 11, "02": 12, "03": 11}
    rows = [
        make_payment(date=f"2024-01-{day} 12:00:00")
        for day, n in daily_counts.items()
        for _ in range(n)
    ]
    flagged_df = rules.suspicious_days(indicators.card_days(purchases(spark, rows)))
    reasons = ["High transaction count (11)", "High transaction count (12)"]
    assert collect_rows(rules.suspicious_card_summary(flagged_df)) == [(1, 3, reasons)]


def compare_cohorts(spark, rows: list[dict]) -> list[tuple]:
    cards_df = table(
        spark, "payment_cards", [{"id": 1, "client_id": 9}, {"id": 2, "client_id": 9}]
    )
    holder = {
        "id": 9,
        "credit_score": 700,
        "current_age": 40,
        "yearly_income": "$38,638.40",
    }
    purchases_df = purchases(spark, rows)
    cohorts_df = cohorts.card_cohorts(
        cohorts.totals_with_cohort(purchases_df),
        cleaning.clean_cards(cards_df),
        cleaning.clean_holders(table(spark, "cardholders", [holder])),
    )
    return collect_rows(cohorts.cohort_comparison(cohorts_df))


def test_client_can_be_in_both_cohorts(spark):
    assert compare_cohorts(
        spark, [make_payment(), make_payment(card_id=2, amount="2000")]
    ) == [
        (1.0, 1.0, 1.0, 700.0, 40.0, 38638.4, "Normal"),
        (1.0, 2000.0, 1.0, 700.0, 40.0, 38638.4, "Suspect"),
    ]


def test_null_card_id_is_excluded_from_suspect_cohort(spark):
    assert compare_cohorts(spark, [make_payment(card_id=None, amount="2000")]) == [
        (1.0, 2000.0, 1.0, None, None, None, "Normal"),
        (None, None, None, None, None, None, "Suspect"),
    ]
