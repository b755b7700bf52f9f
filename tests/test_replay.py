"""Test point-in-time indicators for each purchase, using synthetic payments."""

import re
from random import Random

import pytest
from pyspark.sql.functions import udf

from cardrisk.inputs import ParquetInputs
from cardrisk.operators import replay
from cardrisk.operators.replay import point_in_time_indicators
from cardrisk.plans.replay import POINT_IN_TIME_INDICATORS_SQL
from cardrisk.sources.workspace import materialize
from tests.comparison import (
    assert_matches_sql,
    assert_same_rows,
    get_physical_plan,
    collect_rows,
)
from tests.samples import assign_ids, make_payment, purchases, write_tables


@pytest.mark.parametrize("busy_rows", [0, 150, 1_000])
def test_splitting_hot_keys_preserves_indicators(spark, tmp_path, busy_rows):
    choice = Random(3).choice
    days = [
        "1969-12-31",
        "1970-01-01",
        "2024-02-28",
        "2024-02-29",
        "2024-03-01",
        "2024-03-10",
    ]
    times = ["00:00:00", "02:30:00", "05:59:59", "06:00:00", "06:00:01", "23:59:59"]
    rows = assign_ids(
        make_payment(
            date=f"{choice(days)} {choice(times)}",
            card_id=choice([1, 1, 2, None, choice(range(3, 20))]),
            merchant_id=choice([1, 1, 2, None, choice(range(3, 20))]),
            merchant_city=choice([None, "", f"Town {choice(range(60))}"]),
            amount=choice(["$0.10", "$7.77", "$1,200.50"]),
            errors=choice([None, "", "Bad PIN"]),
        )
        for _ in range(500)
    )
    data_dir = write_tables(tmp_path, card_transactions=rows + rows[:50])
    result = point_in_time_indicators(
        ParquetInputs(spark, data_dir).purchases, busy_rows
    )
    assert_matches_sql(result, POINT_IN_TIME_INDICATORS_SQL, data_dir)


def test_purchases_are_shuffled_once_by_merchant_and_once_by_card(spark, small_dir):
    plan = get_physical_plan(
        point_in_time_indicators(ParquetInputs(spark, small_dir).purchases)
    )
    shuffle_keys = re.findall(r"Exchange hashpartitioning\((\w+)#.*\n.*[\[ ]id#", plan)
    assert shuffle_keys == ["card_id", "merchant_id"]
    assert "SortMergeJoin" not in plan


@pytest.mark.parametrize(("busy_rows", "passes"), [(5, 3), (20, 2)])
@pytest.mark.usefixtures("no_broadcasts")
def test_parsed_purchase_scan_count_including_skew_sampling(
    spark, monkeypatch, busy_rows, passes
):
    reads = spark.sparkContext.accumulator(0)
    count_read = udf(lambda: not reads.add(1), "boolean").asNondeterministic()

    def materialize_with_read_counter(df, purpose):
        materialized = materialize(df, purpose)
        return (
            materialized.filter(count_read())
            if purpose == "purchase-facts"
            else materialized
        )

    monkeypatch.setattr(replay, "materialize", materialize_with_read_counter)
    point_in_time_indicators(
        purchases(spark, [make_payment()] * 20), busy_rows
    ).collect()
    assert reads.value == passes * 20


@pytest.mark.parametrize("busy_rows", [0, 1_000])
def test_duplicates_count_once_and_null_keys_have_no_history(spark, busy_rows):
    rows = [
        *[make_payment(id=1, errors=" ")] * 2,
        make_payment(id=1, amount="$3.00", merchant_id=None, merchant_city=None),
        make_payment(id=2, date="2024-01-16 09:00:00"),
        make_payment(id=3, card_id=None),
        make_payment(id=4, date=""),
    ]
    result = point_in_time_indicators(purchases(spark, rows), busy_rows).drop(
        "card_id", "ts"
    )
    first = (1, 0, 0, 0, None, None, 0, None)
    later = (2, 0, 1, 0, 0.5, 2**0.5, 1, 1.0)
    assert_same_rows(collect_rows(result), [first, first, later])


def test_hot_key_stddev_preserves_precision_for_large_amounts(spark):
    rows = [
        make_payment(
            date=f"2024-01-15 1{hour}:00:00", amount=f"9999999999999999.{cents}"
        )
        for hour, cents in enumerate([97, 97, 94, 99])
    ]
    result = point_in_time_indicators(purchases(spark, rows), busy_rows=0).orderBy("id")
    stddevs = [row.stddev_amount for row in result.collect()]
    assert stddevs == [None, None, 0.0, pytest.approx(0.0003**0.5, rel=1e-12)]
