"""Tests for jobs that process whole source files. The malformed lines are synthetic."""

import json
from collections import defaultdict
from decimal import Decimal

import pytest

from cardrisk.plans.analysis import complete_analysis_run
from cardrisk.plans.loading import delivered_column_profile, transaction_intake
from cardrisk.sources import schemas
from tests.comparison import assert_same_rows, collect_rows
from tests.samples import make_payment, write_tables

LINES = {
    '2,"$1,200.50",937.0': "accepted",
    "+002,$5,": "duplicate",
    "1,$5,": "duplicate",
    "3,-$5,": "invalid",
    '"3",$4.125,"a ""b"""': "accepted",
    '4,$5,"cut': "malformed",
    '4,$5,5"': "malformed",
    '4,"$5"x,': "malformed",
    "4,$5": "malformed",
    "4,$5,,": "malformed",
    " 4,$5,": "malformed",
    "9223372036854775808,$5,": "malformed",
}
FILES = {
    "B.csv": "\r\n".join(["id,amount,zip", "", *LINES]),
    "a.csv": '\namount,Zip,id,id\n$9,$1,3,7\n$1,"",5,1\n',
    "empty.csv": "",
    "header.csv": "terminal\n",
    "no_id.csv": "amount\nn/a\n",
}


@pytest.fixture(scope="module")
def delivered_dir(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("delivered"),
        card_transactions=[make_payment(id=1)] * 2,
        transaction_files=[
            {"file_name": name, "content": text} for name, text in FILES.items()
        ],
    )


def test_ingestion_is_idempotent_and_accounts_for_every_line(
    spark, configure, delivered_dir, tmp_path
):
    for threshold in ("10MB", "-1"):
        configure("spark.sql.autoBroadcastJoinThreshold", threshold)
        assert sorted(
            collect_rows(transaction_intake(spark, delivered_dir, str(tmp_path)))
        ) == [
            ("B.csv", 12, 7, 1, 2, 2, Decimal("1204.63")),
            ("a.csv", 2, 0, 0, 1, 1, 1),
            ("empty.csv", 0, 0, 0, 0, 0, 0),
            ("header.csv", 0, 0, 0, 0, 0, 0),
            ("no_id.csv", 1, 1, 0, 0, 0, 0),
        ]
    history_df = spark.read.parquet(f"{tmp_path}/transaction_history.parquet")
    assert history_df.schema == schemas.TRANSACTIONS
    expected = [(1, "00937"), (1, "00937"), (2, "937.0"), (3, 'a "b"'), (5, None)]
    assert_same_rows(collect_rows(history_df.select("id", "zip")), expected)

    line_outcomes = [
        ("B.csv", n, outcome, line)
        for n, (line, outcome) in enumerate(LINES.items(), 1)
    ]
    line_outcomes += [
        ("a.csv", 1, "duplicate", "$9,$1,3,7"),
        ("no_id.csv", 1, "malformed", "n/a"),
    ]
    quarantine_df = spark.read.parquet(f"{tmp_path}/quarantine.parquet")
    assert_same_rows(
        collect_rows(quarantine_df),
        [row for row in line_outcomes if row[2] != "accepted"],
    )


def test_profile_includes_columns_from_all_headers(spark, delivered_dir, empty_dir):
    assert sorted(collect_rows(delivered_column_profile(spark, delivered_dir))) == [
        ("Zip", 1, 2, 14, 93.33, 1, 0),
        ("amount", 3, 15, 0, 0.0, 14, 0),
        ("id", 2, 14, 1, 6.67, 0, 0),
        ("terminal", 1, 0, 15, 100.0, 0, 0),
        ("zip", 1, 12, 11, 73.33, 0, 1),
    ]
    assert collect_rows(delivered_column_profile(spark, empty_dir)) == []


def test_complete_analysis_scans_once_and_reports_undeclared_columns(
    spark, delivered_dir, rows_read, tmp_path
):
    summary = complete_analysis_run(spark, delivered_dir, str(tmp_path)).first()
    assert summary == (15, 5, 12, 0, 1, 1, 1, 1, 0)
    assert rows_read["transaction_files"].value == len(FILES)
    assert len(list(tmp_path.iterdir())) == 5
    enriched_df = spark.read.parquet(f"{tmp_path}/transactions_enriched.parquet")
    assert "undeclared" not in enriched_df.columns

    records = defaultdict(list)
    for row in spark.read.parquet(f"{tmp_path}/reports.parquet").collect():
        records[row.report].append(json.loads(row.record))
    missing_counts = {
        r["column_name"]: r["missing_count"] for r in records["missing_profile"]
    }
    assert (
        missing_counts["zip"],
        missing_counts["Zip"],
        missing_counts["terminal"],
    ) == (11, 14, 15)
    assert [
        r["currency_count"] for r in records["type_audit"] if r["position"] > 9
    ] == [1, 0]
    undeclared_columns = {
        tuple(r["undeclared"]) for r in records["preview_transactions"]
    }
    assert undeclared_columns == {("Zip", "terminal")}
