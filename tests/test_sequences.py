"""Test per-card time series operators against brute-force results and worked examples."""

import random
from collections import defaultdict
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql.functions import spark_partition_id

from cardrisk import RuleLimits
from cardrisk.inputs import ParquetInputs
from cardrisk.operators import bursts, card_behaviour, travel, velocity
from tests.comparison import assert_same_rows, get_physical_plan, collect_rows
from tests.samples import make_payment, purchases

DAY = timedelta(hours=24)


@pytest.fixture(scope="module")
def history() -> list[tuple[int, datetime, int, str | None]]:
    """Generate (card, timestamp, amount, city) rows, many 24 hours apart +/- one second."""
    rng = random.Random(11)

    def random_timestamp() -> datetime:
        offset = timedelta(
            hours=6 * rng.randrange(100), seconds=rng.choice([-1, 0, 0, 1])
        )
        return datetime(1969, 12, 20) + offset

    cities = [None, *"abcde"]
    return [
        (
            rng.choice([1, 1, 1, 2, 3]),
            random_timestamp(),
            rng.randint(1, 400),
            rng.choice(cities),
        )
        for _ in range(700)
    ]


def make_purchases_df(spark, history):
    rows = [
        make_payment(
            card_id=card_id, date=str(ts), amount=str(amount), merchant_city=city
        )
        for card_id, ts, amount, city in history
    ]
    return purchases(spark, rows)


@pytest.mark.parametrize("busy_rows", [0, 200, velocity.HOT_KEY_THRESHOLD])
def test_trailing_metrics_match_brute_force(spark, history, busy_rows):
    expected = []
    for card_id, ts in {row[:2] for row in history}:
        window = [
            row for row in history if row[0] == card_id and ts - DAY < row[1] <= ts
        ]
        cities = {row[3] for row in window} - {None}
        expected.append(
            (card_id, ts, len(window), sum(row[2] for row in window), len(cities))
        )
    result_df = velocity.trailing_24h_metrics(
        make_purchases_df(spark, history), busy_rows
    )
    assert_same_rows(collect_rows(result_df), expected)


@pytest.mark.parametrize("busy_rows", [0, velocity.HOT_KEY_THRESHOLD])
def test_trailing_metrics_handle_duplicates_nulls_and_empty_strings(spark, busy_rows):
    # Synthetic edge-case payments.
    rows = [
        *[make_payment(id=99)] * 2,
        make_payment(merchant_city=""),
        make_payment(merchant_city=None),
        make_payment(date="2024-01-16 12:00:00", merchant_city=None),
        make_payment(card_id=None),
        make_payment(date=None),
        make_payment(amount=""),
    ]
    result_df = velocity.trailing_24h_metrics(purchases(spark, rows), busy_rows)
    assert [dtype for _, dtype in result_df.dtypes[2:]] == [
        "bigint",
        "decimal(28,2)",
        "bigint",
    ]
    assert sorted(collect_rows(result_df)) == [
        (1, datetime(2024, 1, 15, 12), 4, 4, 2),
        (1, datetime(2024, 1, 16, 12), 1, 1, 0),
    ]


def test_trailing_metrics_shuffle_once_without_skew(spark, small_dir):
    plan = get_physical_plan(
        velocity.rolling_24h_velocity(ParquetInputs(spark, small_dir).purchases)
    )
    assert plan.count("Exchange") == 1


def test_trailing_metrics_distribute_hot_key_across_partitions(
    spark, configure, history
):
    configure("spark.sql.adaptive.enabled", "false")
    single_card_df = make_purchases_df(spark, [(1, *row[1:]) for row in history])
    result_df = velocity.trailing_24h_metrics(single_card_df, busy_rows=200)
    partition_sizes = [
        row["count"]
        for row in result_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < sum(partition_sizes) / 2


@pytest.mark.parametrize("every_hours", [4, 6, 24])
def test_velocity_windows_match_brute_force(spark, history, every_hours):
    windows = defaultdict(list)
    for card_id, ts, amount, _ in history:
        for hours_back in range(24):
            start = ts.replace(minute=0, second=0) - timedelta(hours=hours_back)
            if start.hour % every_hours == 0:
                windows[card_id, start].append(amount)
    expected = [
        (*key, len(v), sum(v))
        for key, v in windows.items()
        if len(v) > 4 or sum(v) > 700
    ]
    limits = RuleLimits(max_tx=4, max_amount=700)
    result_df = velocity.velocity_windows(
        make_purchases_df(spark, history), limits, every_hours
    )
    assert_same_rows(collect_rows(result_df), expected)


def test_burst_allows_gap_of_exactly_ten_minutes(spark):
    attempts = {
        "2023-12-31 23:49:00": 1,
        "2023-12-31 23:59:00": None,
        "2024-01-01 00:09:00": 1,
        "2024-01-01 00:19:01": 2,
        "2024-01-01 00:20:00": 3,
    }
    rows = [
        make_payment(date=ts, merchant_id=merchant, errors="Bad CVV")
        for ts, merchant in attempts.items()
    ]
    rows.append(make_payment(date="2024-01-01 00:15:00", errors="Timeout"))
    bursts_df = bursts.detect_bursts(
        bursts.filter_credential_failures(purchases(spark, rows))
    )
    assert collect_rows(bursts_df) == [
        (1, datetime(2023, 12, 31, 23, 49), datetime(2024, 1, 1, 0, 9), 3, 1)
    ]


def test_streaks_span_year_boundary(spark):
    days = ["2023-12-31", "2024-01-01", "2024-01-01", "2024-01-03"]
    purchases_df = purchases(
        spark, [make_payment(date=f"{day} 12:00:00") for day in days]
    )
    assert sorted(collect_rows(card_behaviour.active_day_streaks(purchases_df))) == [
        (1, date(2023, 12, 31), date(2024, 1, 1), 2, 3),
        (1, date(2024, 1, 3), date(2024, 1, 3), 1, 1),
    ]


def test_city_changes_ignore_case_whitespace_and_online_purchases(spark):
    events = [
        ("2024-01-15 23:40:00", "Ashby"),
        ("2024-01-15 23:45:00", "ASHBY "),
        ("2024-01-15 23:50:00", "ONLINE"),
        ("2024-01-16 00:15:00", "Brookvale"),
        ("2024-01-16 00:45:01", "Ashby"),
        ("2024-01-16 09:00:00", "Ashby"),
        ("2024-01-16 09:00:00", "Corvin"),
    ]
    purchases_df = purchases(
        spark, [make_payment(date=ts, merchant_city=city) for ts, city in events]
    )
    assert sorted(collect_rows(travel.rapid_city_changes(purchases_df))) == [
        (1, datetime(2024, 1, 16, 0, 15), "ASHBY", "BROOKVALE", 1800),
        (1, datetime(2024, 1, 16, 9), "ASHBY", "CORVIN", 0),
    ]


def test_city_changes_ignore_unicode_normalization_form(spark):
    events = [
        ("12:00:00", "R\u00e9v"),
        ("12:05:00", "Re\u0301v"),
        ("12:05:00", "R\u00e9v"),
    ]
    rows = [
        make_payment(date=f"2024-01-15 {time}", merchant_city=city)
        for time, city in events
    ]
    assert collect_rows(travel.rapid_city_changes(purchases(spark, rows))) == []


@pytest.mark.parametrize(("later", "other"), [("ASHBY", "CORVIN"), ("CORVIN", "ASHBY")])
def test_city_change_is_detected_for_either_city_after_timestamp_tie(
    spark, later, other
):
    events = [("12:00:00", "Ashby"), ("12:00:00", "Corvin"), ("12:05:00", later)]
    rows = [
        make_payment(date=f"2024-01-15 {time}", merchant_city=city)
        for time, city in events
    ]
    changes = sorted(collect_rows(travel.rapid_city_changes(purchases(spark, rows))))
    assert [change[2:] for change in changes] == [
        ("ASHBY", "CORVIN", 0),
        (other, later, 300),
    ]


def test_duplicate_micro_payments_do_not_form_burst(spark):
    rows = [make_payment(id=9)] * 3 + [make_payment(card_id=2)] * 3
    bursts_df = bursts.detect_bursts(
        bursts.filter_micro_payments(purchases(spark, rows))
    )
    assert collect_rows(bursts_df.select("card_id", "attempt_count")) == [(2, 3)]
