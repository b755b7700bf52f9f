"""Test incremental risk score updates, including duplicate batches and interrupted runs."""

from datetime import date

import pytest
from pyspark.sql.functions import asc_nulls_last

from cardrisk.inputs import ParquetInputs
from cardrisk.plans.terms import COMMON_CTES
from cardrisk.sources.folders import Folder
from cardrisk.streaming.refresh import RiskScoreStore
from tests.comparison import assert_matches_sql, collect_rows
from tests.samples import make_payment, transactions


def test_incremental_batches_match_full_recompute(spark, awkward_dir, tmp_path):
    df = ParquetInputs(spark, awkward_dir).transactions
    filters = {
        "a": "id < 700",
        "empty": "false",
        "b": "id BETWEEN 700 AND 710",
        "c": "id > 710",
    }
    for batch_name, condition in filters.items():
        RiskScoreStore(spark, tmp_path).apply(batch_name, df.filter(condition))
    expected_sql = (
        f"{COMMON_CTES} SELECT * EXCLUDE (error_pct, flagged) FROM scored_days"
    )
    assert_matches_sql(
        RiskScoreStore(spark, tmp_path).scores(), expected_sql, awkward_dir
    )


def test_late_arriving_row_updates_only_its_card_day(spark, tmp_path):
    store = RiskScoreStore(spark, tmp_path)
    store.apply("007", transactions(spark, [make_payment(), make_payment(card_id=2)]))
    store.apply("7", transactions(spark, [make_payment()]))
    store.apply("007", transactions(spark, [make_payment(), make_payment(card_id=2)]))

    assert store.table.versions() == [0, 1]
    changes = spark.read.parquet(str(tmp_path / "table" / "changes" / "version=1"))
    assert collect_rows(changes) == [(1, date(2024, 1, 15), 2, 2, 1, 0, 0, 9)]
    assert dict(collect_rows(store.scores().select("card_id", "risk_score"))) == {
        1: 9,
        2: 7,
    }


@pytest.mark.parametrize("failing_marker", ["_RECEIVED", "_COMMITTED", "_SCORED"])
def test_recovers_from_failure_at_any_step(spark, tmp_path, failing_marker):
    store = RiskScoreStore(spark, tmp_path)
    original_mark = Folder.mark
    failed_batch = transactions(
        spark, [make_payment(), make_payment(card_id=None, date=None)]
    )

    def failing_mark(folder: Folder, marker: str) -> None:
        if marker == failing_marker:
            raise OSError("stopped for the test")
        original_mark(folder, marker)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        OSError, match="for the test"
    ):
        patch.setattr(Folder, "mark", failing_mark)
        store.apply("first", failed_batch)
    store.apply("second", transactions(spark, [make_payment()]))
    store.apply("first", failed_batch)
    scores = store.scores().orderBy(asc_nulls_last("card_id"))
    assert collect_rows(scores.select("card_id", "tx_count", "city_count")) == [
        (1, 2, 1),
        (None, 1, 1),
    ]


@pytest.mark.parametrize("name", ["", "../elsewhere", "a/b", "a*"])
def test_rejects_empty_or_path_like_batch_names(spark, tmp_path, name):
    with pytest.raises(ValueError, match="delivery name"):
        RiskScoreStore(spark, tmp_path).apply(name, transactions(spark, []))
