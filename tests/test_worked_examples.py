"""Test jobs on a synthetic ledger small enough to verify by hand.

Daily aggregates per card:

====  ==========  ====  =====  ======  =====  ==========
card  day         rows  total  rule    score  label
====  ==========  ====  =====  ======  =====  ==========
1     2024-01-01  1     100            7      legitimate
1     2024-01-02  1     300            20     fraud
1     2024-01-04  2     1200   amount  24     fraud
2     2024-03-01  4     40     cities  38     legitimate
3     2024-01-01  1     50             2
null  null        1     2000   amount  22     legitimate
====  ==========  ====  =====  ======  =====  ==========
"""

from datetime import date, datetime
from itertools import product
from math import sqrt

import pytest

from cardrisk.catalog import discover_table_jobs
from cardrisk.inputs import ParquetInputs
from cardrisk.operators.category_limits import find_category_limit_alerts
from cardrisk.operators.exposure import common_points_of_purchase
from cardrisk.operators.replay import simulate_card_blocks
from tests.comparison import assert_same_rows, collect_rows
from tests.samples import assign_ids, make_payment, purchases, table, write_tables

FIRST = datetime(2024, 1, 1, 12)
SECOND = datetime(2024, 1, 2, 3)
THIRD = datetime(2024, 1, 4, 12)
LAST = datetime(2024, 3, 1, 12)

EXPECTED = {
    "rule_backtest": [
        ("count", 0, 0, 2, 3),
        ("cities", 0, 1, 2, 2),
        ("amount", 1, 1, 1, 2),
        ("any", 1, 2, 1, 1),
    ],
    "score_backtest": [
        (10, 2, 2, 0, 1, 50.0, 100.0),
        (20, 2, 2, 0, 1, 50.0, 100.0),
        (30, 0, 1, 2, 2, 0.0, 0.0),
        *[(min_score, 0, 0, 2, 3, None, 0.0) for min_score in (40, 50, 75, 100)],
    ],
    "rule_limit_sweep": [
        (
            max_tx,
            max_cities,
            max_amount,
            *[2 * (max_amount < 2000) + (max_cities < 4)] * 2,
        )
        for max_tx, max_cities, max_amount in product(
            (5, 10, 20), (2, 3, 5), (500, 1000, 2000)
        )
    ],
    "card_watchlist": [(1, True, 1, 0, 24), (2, False, 1, 1, 38)],
    "spending_breaks": [(1, date(2024, 1, 4), 1200, 2, 200.0, 6.0)],
    "card_indicator_table": [
        (1, 2, 2, 0.25, sqrt(60_000), 1, 2, (1 / 3 + 1 / 6) / 2),
        (2, 4, 4, 0.25, 0.0, 0, 1, 1 / 6),
        (3, 1, 0, 0.0, None, 0, 1, None),
    ],
    "client_monthly_history": [
        (10, date(2024, 1, 1), 4, 1600, 1, 1, None, 1600),
        (10, date(2024, 3, 1), 4, 40, 1, 1, None, 1640),
        (20, date(2024, 1, 1), 1, 50, 1, 0, None, 50),
    ],
    "new_category_purchases": [
        (10, "Tea", 1, FIRST, 100, 0),
        (10, "Ferries", 3, THIRD, 600, 2),
    ],
    "category_risk_profile": [
        ("Tea", 2, 200.0, 50.0, 0.0),
        ("Ferries", 6, 206.67, 16.67, 100.0),
        ("Unknown", 2, 1025.0, 0.0, 50.0),
    ],
    "merchant_risk_history": [
        (1, 3, 1, 33.33, 33.33),
        (2, 6, 2, 16.67, 100.0),
        (None, 1, 1, 0.0, 0.0),
    ],
    "unmatched_key_audit": [
        ("transaction_card", 13, 1, 3, 1),
        ("transaction_mcc", 13, 1, 1, 1),
        ("card_holder", 4, 1, 1, 1),
    ],
    "redelivered_transactions": [(3, 1, 2, 600), (10, 9, 3, 0)],
    "point_in_time_indicators": [
        (1, 1, FIRST, 0, 0, 0, None, None, 0, None),
        (2, 1, SECOND, 0, 1, 0, 0.0, None, 1, 0.0),
        (3, 1, THIRD, 0, 1, 1, 0.5, sqrt(20_000), 0, None),
        *[(tx_id, 2, LAST, 0, 0, 0, None, None, 0, 0.0) for tx_id in (4, 5, 6, 7)],
        (8, 3, FIRST, 0, 0, 0, None, None, 0, None),
    ],
}


@pytest.fixture(scope="module")
def ledger_dir(tmp_path_factory) -> str:
    ferry_fields = {"merchant_id": 2, "mcc": 1002}
    trip_fields = ferry_fields | {"card_id": 2, "date": str(LAST), "amount": "10"}
    rows = [
        make_payment(id=1, date=str(FIRST), amount="100"),
        make_payment(id=2, date=str(SECOND), amount="300", errors="Bad PIN"),
        *[
            make_payment(
                id=3,
                date=str(THIRD),
                amount="600",
                merchant_city="Brookvale",
                **ferry_fields,
            )
        ]
        * 2,
        make_payment(id=4, errors=" ", **trip_fields),
        *[
            make_payment(id=tx_id, merchant_city=f"Port {tx_id}", **trip_fields)
            for tx_id in (5, 6, 7)
        ],
        {"id": 8, "card_id": 3, "date": str(FIRST), "amount": "50", "mcc": 9999},
        make_payment(id=9, card_id=None, date=None, amount="2000", mcc=None),
        *[make_payment(id=10, card_id=9, amount="-5")] * 3,
    ]
    labels = {1: False, 2: True, 3: True, 4: False, 5: None, 9: False}
    return write_tables(
        tmp_path_factory.mktemp("ledger"),
        card_transactions=rows,
        payment_cards=[
            {"id": 1, "client_id": 10, "card_on_dark_web": "Yes"},
            {"id": 2, "client_id": 10},
            {"id": 3, "client_id": 20, "card_on_dark_web": "YES"},
            {"id": 4, "card_on_dark_web": "Yes"},
        ],
        cardholders=[{"id": 10}],
        mcc_codes=[
            {"code": "1001", "label": "Tea"},
            {"code": "1002", "label": "Ferries"},
        ],
        fraud_labels=[
            {"transaction_id": tx_id, "is_fraud": is_fraud}
            for tx_id, is_fraud in labels.items()
        ],
    )


@pytest.mark.parametrize("name", EXPECTED)
def test_job_returns_expected_rows(spark, ledger_dir, name):
    assert_same_rows(
        collect_rows(discover_table_jobs()[name](spark, ledger_dir)), EXPECTED[name]
    )


def test_card_block_affects_only_subsequent_purchases(spark, ledger_dir):
    tables = ParquetInputs(spark, ledger_dir)
    blocks_df = simulate_card_blocks(tables.purchases, tables.labels, min_score=20)
    assert sorted(collect_rows(blocks_df)) == [
        (1, SECOND, 20, 2, 1200, 1200, 0),
        (2, LAST, 38, 0, 0, 0, 0),
    ]


def test_category_limit_uses_exact_percentiles_and_strict_comparison(spark, ledger_dir):
    # Of 41 amounts, the 21st is the median and the 39th is the 95th percentile.
    purchases_df = purchases(
        spark, [make_payment(amount=str(n)) for n in [*range(1, 40), 117, "117.01"]]
    )
    (alert,) = find_category_limit_alerts(
        purchases_df, ParquetInputs(spark, ledger_dir).categories
    ).collect()
    assert (alert.id, alert.merchant_category, *alert[-2:]) == (40, "Tea", 21, 117)


def test_flags_small_compromised_merchant_but_not_large_uncompromised_merchant(spark):
    # 10 of 200 cards have fraud. All 200 were used at merchant 1, and 5 of the 10 at merchant 2.
    merchant_cards = {1: range(200), 2: range(5), None: range(10)}
    rows = [
        make_payment(card_id=n, date="2024-01-20 12:00:00", merchant_id=None)
        for n in range(10)
    ]
    labels = [
        {"transaction_id": row["id"], "is_fraud": True} for row in assign_ids(rows)
    ]
    rows += [
        make_payment(card_id=c, merchant_id=merchant)
        for merchant, cards in merchant_cards.items()
        for c in cards
    ]
    result_df = common_points_of_purchase(
        purchases(spark, rows), table(spark, "fraud_labels", labels)
    )
    assert_same_rows(collect_rows(result_df), [(2, 5, 5, 100.0, 7.32, 205 / 15)])
