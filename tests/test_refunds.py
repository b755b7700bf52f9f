"""Test refund matching against a sequential reference implementation."""

from collections import defaultdict
from datetime import datetime
from random import Random

import pytest

from cardrisk.plans.refunds import refund_matching
from tests.comparison import assert_same_rows, collect_rows
from tests.samples import assign_ids, write_tables


def reference_refund_matches(tables: dict[str, list[dict]]) -> list[tuple]:
    unmatched_purchases = defaultdict(set)
    refunds = set()
    for source, rows in tables.items():
        for row in rows:
            ts = row["date"] and datetime.fromisoformat(row["date"])
            amount = int(row["amount"] or 0)
            key = row["card_id"], row["merchant_id"], abs(amount)
            if amount < 0:
                refunds.add((ts or datetime.min, row["id"], source, ts, key))
            elif (
                amount > 0 and source == "card_transactions" and ts and None not in key
            ):
                unmatched_purchases[key].add((ts, row["id"]))
    matches = []
    for sort_ts, refund_id, source, ts, key in sorted(refunds):
        candidates = [
            purchase for purchase in unmatched_purchases[key] if purchase[0] < sort_ts
        ]
        matched_purchase = max(candidates, default=(None, None))
        unmatched_purchases[key].discard(matched_purchase)
        matches.append(
            (source, refund_id, *key[:2], ts, key[2], *reversed(matched_purchase))
        )
    return matches


@pytest.mark.usefixtures("no_broadcasts")
def test_hot_keys_with_ties_nulls_and_duplicates(spark, configure, tmp_path):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rng = Random(12)
    dates = [None, *[f"2024-01-{day:02} 12:00:00" for day in range(1, 29)]]

    def make_rows(count: int, amounts: list[str | None]) -> list[dict]:
        rows = assign_ids(
            {
                "date": rng.choice(dates),
                "card_id": rng.choice([None, 1, 1, 1, 2, rng.randrange(99)]),
                "merchant_id": rng.choice([None, 1, 1, 1, 2]),
                "amount": rng.choice(amounts),
            }
            for _ in range(count)
        )
        return rows + rng.choices(rows, k=50)

    tables = {
        "card_transactions": make_rows(1_500, ["5", "5", "5", "7", "-5", "0", None]),
        "card_refunds": make_rows(800, ["-5", "-5", "-7", "5"]),
    }
    matches = refund_matching(spark, write_tables(tmp_path, **tables))
    assert_same_rows(collect_rows(matches), reference_refund_matches(tables))


def test_empty_tables_have_no_refunds(spark, empty_dir):
    assert collect_rows(refund_matching(spark, empty_dir)) == []
