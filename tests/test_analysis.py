"""End-to-end tests for the analysis pipelines on a raw export."""

import json
from collections import defaultdict
from datetime import date
from decimal import Decimal

import pytest
from py4j.protocol import Py4JJavaError

from cardrisk import ExportLayout
from cardrisk.inputs import RawExportInputs
from cardrisk.operators import joins
from cardrisk.operators.cleaning import RepeatedKeyError
from cardrisk.plans import exports
from cardrisk.plans.analysis import run_analysis, run_complete_analysis
from cardrisk.plans.cards import COMPROMISED_CARD_COUNT_SQL
from cardrisk.plans.detection import SUSPICIOUS_COUNTS_SQL
from cardrisk.plans.report_set import run_report_set
from tests.comparison import (
    assert_matches_sql,
    assert_same_rows,
    has_order_by,
    run_sql,
    get_sql_specifications,
)
from tests.samples import make_edge_case_tables, assign_ids, make_payment, write_export

MULTILINE_LAYOUT = ExportLayout(multiline=True)

# CSV does not distinguish empty strings from nulls.
DATASET_QUERIES = {
    "transactions_enriched": f"""
        SELECT * REPLACE (nullif(date, '') AS date, nullif(errors, '') AS errors)
        FROM ({exports.ENRICHED_TRANSACTIONS_SQL})""",
    "risk_scores": exports.RISK_SCORES_SQL,
    "suspicious_cards": exports.SUSPICIOUS_DAYS_SQL,
    "indicators_global": exports.CARD_TOTALS_SQL,
}


@pytest.fixture(scope="module")
def export_dir(tmp_path_factory) -> str:
    return write_export(tmp_path_factory.mktemp("export"), **make_edge_case_tables())


def test_run_overwrites_previous_output(spark, export_dir, awkward_dir, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "risk_scores.parquet"))
    (tmp_path / "suspicious_cards.parquet" / "_temporary").mkdir(parents=True)

    summary = run_analysis(
        spark, export_dir, str(tmp_path), layout=MULTILINE_LAYOUT
    ).first()

    assert {path.stem for path in tmp_path.iterdir()} == set(DATASET_QUERIES)
    for name, sql in DATASET_QUERIES.items():
        assert_matches_sql(
            spark.read.parquet(f"{tmp_path}/{name}.parquet"), sql, awkward_dir
        )
    assert summary == (
        len(make_edge_case_tables()["card_transactions"]),
        *[len(run_sql(sql, awkward_dir)[1]) for sql in DATASET_QUERIES.values()],
        run_sql(SUSPICIOUS_COUNTS_SQL, awkward_dir)[1][0][1],
        run_sql(COMPROMISED_CARD_COUNT_SQL, awkward_dir)[1][0][0],
    )


def test_unbalanced_quotes_keep_all_rows_in_one_parallel_scan(
    spark, configure, rows_read, tmp_path
):
    # Synthetic input with malformed lines.
    lines = [f"{n},2024-01-15 12:00:00,1,$1.00," for n in range(1_001)]
    lines[1], lines[-1] = '2,2024-01-15 12:00:00,1,"$1,2', f'{lines[-1]}screen 5"'
    input_dir = write_export(tmp_path / "in")
    text = "\n".join(["id,date,card_id,amount,errors", *lines])
    (tmp_path / "in" / "transactions.csv").write_text(text)
    configure("spark.sql.files.maxPartitionBytes", "8192")
    summary = run_analysis(spark, input_dir, str(tmp_path)).first()
    assert (
        summary.tx_count
        == summary.enriched_rows
        == rows_read["transactions.csv"].value
        == 1_001
    )
    assert len(list(tmp_path.glob("transactions_enriched.parquet/part-*"))) > 3


def test_joins_category_lookup_above_broadcast_limit(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", 100_000)
    codes = [{"code": str(code), "label": f"Kind {code}"} for code in range(10_001)]
    input_dir = write_export(
        tmp_path / "in", card_transactions=[make_payment(mcc=10_000)], mcc_codes=codes
    )
    run_analysis(spark, input_dir, str(tmp_path))
    enriched_df = spark.read.parquet(f"{tmp_path}/transactions_enriched.parquet")
    assert [row.merchant_category for row in enriched_df.collect()] == ["Kind 10000"]


@pytest.mark.usefixtures("no_broadcasts")
def test_datasets_and_reports_share_one_scan(
    spark, export_dir, awkward_dir, rows_read, tmp_path
):
    inputs = RawExportInputs(spark, export_dir, MULTILINE_LAYOUT)
    summary = run_complete_analysis(inputs, str(tmp_path)).first()
    tables = make_edge_case_tables()
    assert summary.tx_count == len(tables["card_transactions"])
    assert rows_read["transactions.csv"].value == summary.tx_count
    assert rows_read["cards.csv"].value == len(tables["payment_cards"])
    for name, sql in DATASET_QUERIES.items():
        assert_matches_sql(
            spark.read.parquet(f"{tmp_path}/{name}.parquet"), sql, awkward_dir
        )
    reports_df = spark.read.parquet(f"{tmp_path}/reports.parquet").filter(
        "record LIKE '%batch%'"
    )
    expected_reports = {"missing_profile", "type_audit", "preview_transactions"}
    assert {row.report for row in reports_df.collect()} == expected_reports


@pytest.mark.usefixtures("no_broadcasts")
def test_large_export_join_scales_up_shuffle_partitions(spark, configure, tmp_path):
    configure("spark.sql.shuffle.partitions", "1")
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    configure("spark.sql.files.maxPartitionBytes", "16384")
    rows = assign_ids(make_payment(card_id=n) for n in range(2_000))
    input_dir = write_export(tmp_path / "in", card_transactions=rows)
    assert run_analysis(spark, input_dir, str(tmp_path)).first().enriched_rows == 2_000
    enriched_df = spark.read.parquet(f"{tmp_path}/transactions_enriched.parquet")
    partition_sizes = enriched_df.groupBy("_metadata.file_name").count().collect()
    assert max(row["count"] for row in partition_sizes) < 1_000
    assert spark.conf.get("spark.sql.shuffle.partitions") == "1"


def test_summary_does_not_rescan_large_datasets(spark, tmp_path):
    input_dir = write_export(
        tmp_path / "in", card_transactions=assign_ids([make_payment()])
    )
    summary_df = run_analysis(spark, input_dir, str(tmp_path / "out"))
    scanned_datasets = {file.split("/")[-2] for file in summary_df.inputFiles()}
    assert scanned_datasets.isdisjoint(
        {"transactions_enriched.parquet", "risk_scores.parquet"}
    )


def test_summary_with_duplicates_null_keys_and_unused_cards(spark, tmp_path):
    # Synthetic payments and cards.
    rows = [
        *[make_payment(id=99, amount="$600.00")] * 2,
        make_payment(date=None, merchant_city=None),
        make_payment(card_id=None, amount="$2,000.00"),
        make_payment(card_id=2, amount="-$5.00"),
        make_payment(card_id=4),
        make_payment(card_id=5),
    ]
    cards = [
        {"id": card_id, "card_on_dark_web": "Yes"} for card_id in (None, 1, 2, 3)
    ] + [{"id": 4}]
    input_dir = write_export(
        tmp_path / "in", card_transactions=assign_ids(rows), payment_cards=cards
    )
    summary_df = run_analysis(spark, input_dir, str(tmp_path / "out"))
    assert {data_type for _, data_type in summary_df.dtypes} == {"bigint"}
    assert summary_df.first().asDict() == {
        "tx_count": 7,
        "enriched_rows": 6,
        "risk_score_rows": 5,
        "suspicious_day_rows": 2,
        "card_total_rows": 4,
        "suspicious_card_count": 2,
        "compromised_card_count": 1,
    }


def test_empty_export_returns_zero_counts(spark, tmp_path):
    summary = run_analysis(
        spark, write_export(tmp_path / "in"), str(tmp_path / "out")
    ).first()
    assert summary == (0,) * 7


@pytest.mark.parametrize(
    "lookup",
    [
        {"payment_cards": [{"id": 1}, {"id": 1}]},
        {"cardholders": [{"id": 1}, {"id": 1}]},
        {
            "mcc_codes": [
                {"code": "0937", "label": "Tea"},
                {"code": "937", "label": "Tea"},
            ]
        },
    ],
    ids=lambda lookup: next(iter(lookup)),
)
def test_duplicate_lookup_key_fails_before_writing(spark, tmp_path, lookup):
    input_dir = write_export(
        tmp_path / "in", card_transactions=assign_ids([make_payment()]), **lookup
    )
    with pytest.raises(RepeatedKeyError):
        run_analysis(spark, input_dir, str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_write_error_fails_job(spark, small_dir, tmp_path):
    (tmp_path / "out").write_text("a file where the folder should be")
    with pytest.raises(Py4JJavaError):
        exports.export_card_totals(spark, small_dir, str(tmp_path / "out"))


def test_report_set_matches_individual_reports(
    spark, export_dir, awkward_dir, tmp_path
):
    records, sections = defaultdict(list), set()
    for row in run_report_set(
        spark, export_dir, str(tmp_path), layout=MULTILINE_LAYOUT
    ).collect():
        sections.add(row.section)
        records[row.report].append(json.loads(row.record))
        assert row.row_number == len(records[row.report])
    assert len(sections) == 10
    for name in ("missing_profile", "type_audit"):
        assert records[name].pop(9)["column_name"] == "batch"

    queries = {job.__name__: sql for job, sql in get_sql_specifications()}
    reports_to_compare = (records.keys() & queries.keys()) - {"preview_transactions"}
    assert len(reports_to_compare) >= 29
    for name in reports_to_compare:
        columns, rows = run_sql(queries[name], awkward_dir)
        assert list(records[name][0]) == columns
        actual = [tuple(record.values()) for record in records[name]]
        assert_same_rows(
            actual, [to_json_values(row) for row in rows], has_order_by(queries[name])
        )


def to_json_values(row: tuple) -> tuple:
    converters = {Decimal: float, date: str}
    return tuple(converters.get(type(value), lambda x: x)(value) for value in row)
