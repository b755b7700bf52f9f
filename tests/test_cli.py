"""Tests for the command-line interface."""

import pytest

from cardrisk.catalog import discover_table_jobs
from cardrisk.cli import main
from cardrisk.settings import DEFAULT_LAYOUT
from cardrisk.streaming.refresh import RiskScoreStore
from tests.samples import assign_ids, make_payment, write_export


def test_list_describes_every_job(capsys):
    main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(discover_table_jobs())
    assert all(line.endswith(".") for line in lines)


def test_run_accepts_limits_weights_and_file_names(spark, tmp_path):
    input_dir = write_export(
        tmp_path / "in", card_transactions=assign_ids([make_payment()])
    )
    (tmp_path / "in" / DEFAULT_LAYOUT.transactions).rename(
        tmp_path / "in" / "march.csv"
    )
    options = "--max-amount 0.99 --per-city 40 --transactions march.csv --no-multiline"
    main(["run", input_dir, str(tmp_path), *options.split()])
    flagged_df = spark.read.parquet(f"{tmp_path}/suspicious_cards.parquet")
    assert flagged_df.first().reason == "High amount (1.00)"
    assert (
        spark.read.parquet(f"{tmp_path}/risk_scores.parquet").first().risk_score == 42
    )


@pytest.mark.usefixtures("spark")
def test_duplicate_key_exits_with_error_message(tmp_path):
    input_dir = write_export(tmp_path / "in", payment_cards=[{"id": 4}, {"id": 4}])
    with pytest.raises(SystemExit, match="card_ref_id must be unique"):
        main(["run", input_dir, str(tmp_path / "out")])


def test_job_prints_and_writes_result(spark, small_dir, tmp_path, capsys):
    main(["job", "amount_band_counts", small_dir, "--output-dir", str(tmp_path)])
    assert "10-50" in capsys.readouterr().out
    assert spark.read.parquet(f"{tmp_path}/amount_band_counts.parquet").count() == 4


def test_batches_are_applied_and_compacted(spark, tmp_path, capsys):
    rows = assign_ids(
        [
            make_payment(),
            make_payment(card_id=2),
            make_payment(date="2024-01-16 12:00:00"),
        ]
    )
    input_dir = write_export(tmp_path / "in", card_transactions=rows)
    store_dir = str(tmp_path / "store")
    batch_path = f"{input_dir}/{DEFAULT_LAYOUT.transactions}"
    for batch_name in ("monday", "tuesday"):
        main(["refresh", store_dir, batch_name, batch_path, "--format", "csv"])
    main(["compact", f"{store_dir}/table"])
    assert capsys.readouterr().out.split() == [
        f"{store_dir}/table/changes/version={n}" for n in (0, 1)
    ]
    assert [
        row.risk_score for row in RiskScoreStore(spark, store_dir).scores().collect()
    ] == [9, 9, 9]
