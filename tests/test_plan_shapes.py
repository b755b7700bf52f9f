"""Test the physical plan properties that determine whether a job scales."""

import re

import pytest

from cardrisk.catalog import discover_table_jobs
from tests.comparison import get_physical_plan

JOBS = discover_table_jobs()


@pytest.fixture
def plan(spark, configure, small_dir):
    configure("spark.sql.maxMetadataStringLength", "1000")
    return lambda name: get_physical_plan(JOBS[name](spark, small_dir))


def transaction_scans(plan_text: str) -> list[set[str]]:
    """Return the columns read by each scan of the transactions table."""
    schemas = re.findall(
        r"card_transactions\.parquet.*ReadSchema: struct<(.*)>", plan_text
    )
    return [set(re.findall(r"(\w+):", schema)) for schema in schemas]


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("volume_summary", "merchant_id"),
        ("quality_summary", "amount mcc errors"),
        ("type_audit", "date amount merchant_city zip errors"),
        (
            "missing_profile",
            "id date card_id amount merchant_id merchant_city zip mcc errors",
        ),
        ("amount_stats", "amount"),
        ("night_share", "amount date"),
        ("top_categories_by_amount", "amount mcc"),
        ("credit_band_error_rates", "amount card_id errors"),
        ("rule_limit_sweep", "amount card_id date merchant_city"),
        ("high_risk_days", "amount card_id date merchant_city errors"),
        ("cohort_comparison", "amount card_id date merchant_city"),
        ("new_category_purchases", "id amount card_id date mcc"),
    ],
)
@pytest.mark.usefixtures("no_broadcasts")
def test_single_scan_with_column_pruning(plan, name, columns):
    assert transaction_scans(plan(name)) == [set(columns.split())]


@pytest.mark.parametrize(
    ("name", "passes"),
    [
        ("card_cohorts", 1),
        ("common_points_of_purchase", 1),
        ("card_indicator_table", 2),
        ("fraud_model_scores", 2),
        ("fraud_model_comparison", 2),
    ],
)
@pytest.mark.usefixtures("no_broadcasts")
def test_transaction_scan_count_including_skew_sampling(
    spark, small_dir, rows_read, name, passes
):
    JOBS[name](spark, small_dir).collect()
    row_count = spark.read.parquet(f"{small_dir}/card_transactions.parquet").count()
    assert rows_read["card_transactions"].value == passes * row_count


@pytest.mark.parametrize(
    "name", ["high_risk_days", "active_day_streaks", "rapid_city_changes"]
)
def test_amount_and_timestamp_are_parsed_once(plan, name):
    plan_text = plan(name)
    assert (plan_text.count("RLIKE(amount#"), plan_text.count("RLIKE(date#")) == (1, 1)


def test_high_risk_days_avoids_joins_and_global_sort(plan):
    plan_text = plan("high_risk_days")
    assert "TakeOrderedAndProject" in plan_text
    assert not re.search("Join|Sort|rangepartitioning", plan_text)


@pytest.mark.usefixtures("no_broadcasts")
@pytest.mark.parametrize(
    "name", ["card_type_stats", "client_monthly_history", "mcc_code_stats"]
)
def test_purchases_are_aggregated_before_lookup_join(plan, name):
    plan_above_scan = plan(name).split("card_transactions.parquet")[0]
    assert plan_above_scan.rindex("HashAggregate") > plan_above_scan.rindex("Join")


@pytest.mark.parametrize(
    "name",
    [
        "volume_summary",
        "rule_limit_sweep",
        "cohort_comparison",
        "rolling_24h_velocity",
        "load_transaction_files",
    ],
)
def test_no_cross_joins_python_udfs_or_collect_aggregates(plan, name):
    assert not re.search(
        "Cartesian|NestedLoop|Python|Pandas|Arrow|collect_", plan(name)
    )
