"""Test that streams match batch results regardless of micro-batch boundaries or restarts."""

import time
from collections.abc import Callable
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from cardrisk import ScoreWeights
from cardrisk.inputs import ParquetInputs
from cardrisk.models import features
from cardrisk.models.supervised import DEFAULT_CUTOFF, ModelStore
from cardrisk.operators import joins
from cardrisk.operators.cleaning import split_by_date
from cardrisk.plans import streams
from cardrisk.sources.versioned import VersionFolders
from cardrisk.streaming import monitors
from cardrisk.streaming.arrivals import read_transaction_stream
from cardrisk.streaming.lookups import MaterializedLookup
from tests.comparison import (
    assert_matches_sql,
    assert_same_rows,
    get_physical_plan,
    roc_area,
    collect_rows,
)
from tests.samples import SCHEMAS, make_arrow_table, assign_ids, make_payment

STREAMS = [
    name.removesuffix("_SQL").lower() for name in vars(streams) if name.endswith("_SQL")
]


@pytest.fixture(autouse=True)
def few_state_partitions(configure):
    """Limit state partitions, since reopening them on every restart is slow for so little data."""
    configure("spark.sql.shuffle.partitions", "2")


def setup_incremental_source(
    source_dir: str, target_dir: Path, parts: int
) -> Callable[[int], None]:
    """Copy the lookup tables and return a function that writes one part of the transactions."""
    landing_dir = target_dir / "card_transactions.parquet"
    landing_dir.mkdir(parents=True)
    for name in SCHEMAS.keys() - {"card_transactions"}:
        pq.write_table(
            pq.read_table(f"{source_dir}/{name}.parquet"),
            target_dir / f"{name}.parquet",
        )
    transactions = pq.read_table(f"{source_dir}/card_transactions.parquet")
    return lambda part: pq.write_table(
        transactions[part::parts], landing_dir / f"{part}.parquet"
    )


def inject_write_failure(patch: pytest.MonkeyPatch, after_commit: bool) -> None:
    """Make the next micro-batch fail after writing its data files."""
    original_write = VersionFolders.write

    def failing_write(table: VersionFolders, df, version: int) -> None:
        if after_commit:
            original_write(table, df, version)
        else:
            df.write.parquet(*table.paths([version]))
        raise OSError("stopped for the test")

    patch.setattr(VersionFolders, "write", failing_write)


def fail_before_and_after_commit(run_job: Callable[[], object]) -> None:
    """Fail the next micro-batch before it commits, then fail its retry after it commits."""
    for after_commit in (False, True):
        with pytest.MonkeyPatch.context() as patch:
            inject_write_failure(patch, after_commit)
            with pytest.raises(StreamingQueryException, match="stopped for the test"):
                run_job()


@pytest.mark.parametrize("name", STREAMS)
def test_restarted_stream_has_exactly_once_output(spark, awkward_dir, tmp_path, name):
    job = getattr(streams, name)
    input_dir = str(tmp_path / "in")
    output_dir = str(tmp_path / "out")
    write_part = setup_incremental_source(awkward_dir, Path(input_dir), parts=2)
    write_part(0)
    job(spark, input_dir, output_dir)
    write_part(1)
    fail_before_and_after_commit(lambda: job(spark, input_dir, output_dir))
    sql = getattr(streams, f"{name.upper()}_SQL")
    assert_matches_sql(job(spark, input_dir, output_dir), sql, awkward_dir)


def test_lookups_are_read_at_startup_not_per_batch(
    spark, awkward_dir, rows_read, tmp_path
):
    write_part = setup_incremental_source(awkward_dir, tmp_path, parts=3)
    for part in range(3):
        write_part(part)
    tables = ParquetInputs(spark, str(tmp_path))
    stream_df = read_transaction_stream(
        spark, f"{tmp_path}/card_transactions.parquet", "parquet", 1
    )
    lookups = tables.categories, tables.cards, tables.holders
    job = monitors.enriched_transactions(stream_df, tmp_path / "out", *lookups)
    initial_counts = {name: counter.value for name, counter in rows_read.items()}
    assert_matches_sql(
        job.catch_up(), streams.STREAM_ENRICHED_TRANSACTIONS_SQL, awkward_dir
    )
    assert job.table.versions() == [0, 1, 2]
    assert {
        name: counter.value for name, counter in rows_read.items()
    } == initial_counts


def test_large_lookup_is_not_shuffled_for_small_batch(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", 1_000)
    lookup = MaterializedLookup(spark.range(10_000).toDF("listed"), {"id": "listed"})
    joined_df = lookup.join(spark.range(9_995, 10_005))
    assert "SortMergeJoin" not in get_physical_plan(joined_df)
    assert (joined_df.count(), joined_df.dropna().count()) == (10, 5)


def test_lookup_join_distributes_hot_key_across_partitions(
    spark, configure, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", 0)
    configure("spark.sql.adaptive.enabled", "false")
    configure("spark.sql.shuffle.partitions", "64")
    lookup = MaterializedLookup(
        spark.range(0, 1_000, 2).toDF("listed"), {"card_id": "listed"}
    )
    joined_df = lookup.join(
        spark.range(6_400, numPartitions=64).selectExpr("id % 1 AS card_id")
    )
    assert (
        joined_df.selectExpr("spark_partition_id()", "listed").distinct().count() > 32
    )
    assert lookup.sieve(spark.range(1_000).toDF("card_id")).count() == 500


def test_alert_is_emitted_immediately_and_updated(spark, tmp_path):
    landing_dir = tmp_path / "arrivals"
    landing_dir.mkdir()
    job = monitors.suspicious_days(
        read_transaction_stream(spark, str(landing_dir)), tmp_path / "out"
    )
    query = job.start("100 milliseconds")

    def ingest_and_get_reasons(amount: str) -> list[str]:
        staging_path = landing_dir / ".arriving"
        pq.write_table(
            make_arrow_table(
                "card_transactions", assign_ids([make_payment(amount=amount)])
            ),
            staging_path,
        )
        staging_path.rename(landing_dir / f"{amount}.parquet")
        file_count = len(list(landing_dir.iterdir()))
        deadline = time.monotonic() + 120
        while len(job.table.versions()) < file_count and time.monotonic() < deadline:
            query.processAllAvailable()
        return [alert.reason for alert in job.table.read().collect()]

    try:
        assert ingest_and_get_reasons("1000") == []
        assert ingest_and_get_reasons("1") == ["High amount (1001.00)"]
        assert ingest_and_get_reasons("2") == ["High amount (1003.00)"]
    finally:
        query.stop()


def test_csv_backlog_is_processed_in_multiple_batches(spark, tmp_path):
    landing_dir = tmp_path / "arrivals"
    landing_dir.mkdir()
    header = ",".join(SCHEMAS["card_transactions"].names)
    for tx_id, city in enumerate(["Ashby", "Brookvale", "Ashby"]):
        line = f'{tx_id},2024-01-15 12:00:00,1,"$1,000.00",n/a,{city},00937,1001,'
        (landing_dir / f"{tx_id}.csv").write_text(f"{header}\n{line}\n")
    stream_df = read_transaction_stream(
        spark, str(landing_dir), "csv", max_batch_bytes=1
    )
    job = monitors.card_totals(stream_df, tmp_path / "out")
    assert collect_rows(job.catch_up()) == [(1, 3, 3000, 2, 1)]
    assert job.table.versions() == [0, 1, 2]


def test_empty_source_returns_empty_table_and_preserves_session_conf(spark, tmp_path):
    (tmp_path / "arrivals").mkdir()
    original_conf = spark.conf.getAll
    stream_df = read_transaction_stream(spark, str(tmp_path / "arrivals"))
    totals_df = monitors.card_totals(stream_df, tmp_path / "out").catch_up()
    assert (totals_df.columns[0], totals_df.count()) == ("card_id", 0)
    assert spark.conf.getAll == original_conf


def test_negative_score_weights_are_rejected(spark, tmp_path):
    stream_df = read_transaction_stream(spark, str(tmp_path))
    with pytest.raises(ValueError, match="negative"):
        monitors.high_risk_days(
            stream_df, tmp_path / "out", ScoreWeights(per_transaction=-1)
        )


def test_streaming_scores_match_saved_model_batch_scores(
    spark, configure, medium_dir, tmp_path
):
    input_dir = str(tmp_path / "in")
    output_dir = str(tmp_path / "out")
    write_part = setup_incremental_source(medium_dir, Path(input_dir), parts=2)
    write_part(0)
    streams.stream_model_scores(spark, input_dir, output_dir)
    write_part(1)
    fail_before_and_after_commit(
        lambda: streams.stream_model_scores(spark, input_dir, output_dir)
    )
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    stream_scores_df = streams.stream_model_scores(spark, input_dir, output_dir)

    tables = ParquetInputs(spark, medium_dir)
    _, recent_df = split_by_date(tables.purchases, DEFAULT_CUTOFF)
    card_features_df = features.build_card_features(tables.cards, tables.holders)
    examples_df = features.build_realtime_examples(
        recent_df, tables.categories, card_features_df, tables.labels
    )
    batch_scores_df = (
        ModelStore(spark, f"{output_dir}/model_scores/models")
        .latest()
        .score(examples_df)
    )
    assert_same_rows(
        collect_rows(stream_scores_df),
        collect_rows(batch_scores_df.select(stream_scores_df.columns)),
    )
    assert (
        roc_area(
            collect_rows(
                batch_scores_df.select("fraud_probability", "is_fraud").dropna()
            )
        )
        >= 0.8
    )


def test_untrained_model_emits_null_scores(spark, empty_dir, tmp_path):
    setup_incremental_source(empty_dir, tmp_path, parts=1)
    rows = [make_payment(id=1, date="2024-03-01 00:00:00")] * 2 + [
        make_payment(id=2),
        make_payment(id=3, date=""),
    ]
    path = tmp_path / "card_transactions.parquet" / "0.parquet"
    pq.write_table(make_arrow_table("card_transactions", rows), path)
    assert collect_rows(streams.stream_model_scores(spark, str(tmp_path))) == [
        (1, 1, None)
    ]
