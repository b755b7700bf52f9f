"""Tests that compare quantiles and distinct counts with exact reference values."""

import math
import random
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql.functions import col, lit

from cardrisk.operators.profiling import monthly_distinct_counts
from cardrisk.operators.quantiles import approximate_quantiles, exact_quantile
from cardrisk.plans.amounts import amount_median_approx
from cardrisk.plans.merchants import category_amount_quantiles_approx
from cardrisk.plans.profiling import monthly_distinct_counts_approx
from cardrisk.plans.terms import COMMON_CTES
from tests.comparison import collect_rows, run_sql
from tests.samples import make_payment, purchases

parametrize_datasets = pytest.mark.parametrize("data", ["medium_dir", "awkward_dir"])


def assert_within_rank_error(
    estimate: Decimal, sorted_values: list[Decimal], quantile: float
) -> None:
    min_rank = max(1, math.floor((quantile - 0.01) * len(sorted_values)))
    assert (
        estimate
        in sorted_values[
            min_rank - 1 : math.ceil((quantile + 0.01) * len(sorted_values))
        ]
    )


@parametrize_datasets
def test_approximate_median(spark, request, data):
    input_dir = request.getfixturevalue(data)
    _, amounts = run_sql(
        f"{COMMON_CTES} SELECT amount_value FROM purchases ORDER BY 1", input_dir
    )
    [(median,)] = collect_rows(amount_median_approx(spark, input_dir))
    assert_within_rank_error(median, [amount for (amount,) in amounts], 0.5)


@parametrize_datasets
def test_category_quantiles(spark, request, data):
    input_dir = request.getfixturevalue(data)
    sql = "SELECT merchant_category, list_sort(list(amount_value)) FROM enriched GROUP BY ALL"
    amounts = dict(run_sql(f"{COMMON_CTES} {sql}", input_dir)[1])
    result = collect_rows(category_amount_quantiles_approx(spark, input_dir))
    assert sorted(row[0] for row in result) == sorted(amounts)
    for category, tx_count, *estimates in result:
        assert tx_count == len(amounts[category])
        assert estimates == sorted(estimates)
        for estimate, quantile in zip(estimates, (0.5, 0.75, 0.95), strict=True):
            assert_within_rank_error(estimate, amounts[category], quantile)


def test_estimates_on_empty_input(spark, empty_dir):
    assert collect_rows(amount_median_approx(spark, empty_dir)) == [(None,)]
    assert collect_rows(category_amount_quantiles_approx(spark, empty_dir)) == []
    assert collect_rows(monthly_distinct_counts_approx(spark, empty_dir)) == []


def test_approximate_quantiles_preserve_decimal_precision(spark):
    amounts = {None: "9999999999999999.99", 1: "1234567890123456.78", 2: "0.07"}
    purchases_df = purchases(
        spark, [make_payment(mcc=mcc, amount=text) for mcc, text in amounts.items()]
    )
    result = approximate_quantiles(purchases_df, {"median": 0.5}, by=["mcc"]).collect()
    assert {row.mcc: str(row.median) for row in result} == amounts


def test_exact_median_is_not_interpolated(spark):
    purchases_df = purchases(spark, [make_payment(amount=text) for text in "4132"])
    assert collect_rows(exact_quantile(purchases_df, Fraction(1, 2), "median")) == [
        (2,)
    ]


@pytest.mark.parametrize(
    "quantile", [Fraction(0), Fraction(1, 2), Fraction(9, 10), Fraction(1)]
)
def test_exact_quantiles_across_full_amount_range(spark, quantile):
    rng = random.Random(3)
    cents = [rng.randrange(1, 10 ** rng.randint(1, 18)) for _ in range(2_000)] + [
        500
    ] * 1_000
    amounts = sorted(Decimal(value).scaleb(-2) for value in cents)
    purchases_df = purchases(
        spark, [make_payment(amount=str(amount)) for amount in amounts]
    )
    expected = amounts[max(1, math.ceil(quantile * len(amounts))) - 1]
    assert collect_rows(exact_quantile(purchases_df, quantile, "value")) == [
        (expected,)
    ]


@parametrize_datasets
def test_monthly_distinct_counts(spark, request, data):
    input_dir = request.getfixturevalue(data)
    sql = """SELECT date_trunc('month', ts)::DATE, count(*), count(DISTINCT card_id),
                    count(DISTINCT merchant_id) FROM parsed GROUP BY ALL"""
    exact_counts = {
        month: counts
        for month, *counts in run_sql(f"{COMMON_CTES} {sql}", input_dir)[1]
    }
    result = collect_rows(monthly_distinct_counts_approx(spark, input_dir))
    assert len(result) == len(exact_counts)
    for month, tx_count, *estimates in result:
        assert tx_count == exact_counts[month][0]
        assert estimates == pytest.approx(exact_counts[month][1:], rel=0.05, abs=2)


def test_distinct_estimates_are_unaffected_by_duplicates_and_partitioning(spark):
    df = spark.range(200_000, numPartitions=1).select(
        lit("2024-01-15 12:00:00").alias("date"),
        col("id").alias("card_id"),
        lit(None).cast("long").alias("merchant_id"),
    )
    baseline = monthly_distinct_counts(df).first()
    with_duplicates = monthly_distinct_counts(df.union(df).repartition(5)).first()
    assert (
        baseline.card_count
        == with_duplicates.card_count
        == pytest.approx(200_000, rel=0.05)
    )
    assert baseline.merchant_count == with_duplicates.merchant_count == 0
