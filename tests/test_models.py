"""Test the ML jobs for holdout accuracy, label leakage and handling of degenerate input."""

import shutil
from collections import defaultdict
from datetime import date

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import Observation
from pyspark.sql.functions import count, udf

from cardrisk.inputs import ParquetInputs
from cardrisk.models import risk_weights, supervised
from cardrisk.models.anomalies import score_card_day_anomalies
from cardrisk.models.supervised import ModelStore
from cardrisk.operators.backtest import label_card_days
from cardrisk.operators.indicators import card_days
from cardrisk.plans import learning
from cardrisk.plans.terms import COMMON_CTES
from tests.comparison import (
    assert_matches_sql,
    assert_same_rows,
    roc_area,
    collect_rows,
    run_sql,
)
from tests.samples import (
    make_arrow_table,
    assign_ids,
    make_payment,
    purchases,
    write_tables,
)

EXAMPLES_CTE = f"""{COMMON_CTES},
examples AS (
    SELECT DISTINCT id, card_id, is_fraud, day >= '2024-03-01' AS is_later
    FROM purchases LEFT JOIN fraud_labels ON id = transaction_id WHERE ts IS NOT NULL
)"""
HOLDOUT_EXAMPLES_SQL = (
    f"{EXAMPLES_CTE} SELECT id, card_id, is_fraud FROM examples WHERE is_later"
)


@pytest.fixture(scope="module", autouse=True)
def observed_session(spark):
    """Run an Observation first, which breaks any model that holds a reference to the session."""
    spark.range(1).observe(Observation(), count("*")).collect()


@pytest.fixture(scope="module")
def trained(spark, medium_dir, tmp_path_factory):
    """Train on the sample tables and return the scores and the model directory."""
    model_dir = str(tmp_path_factory.mktemp("model"))
    return learning.fraud_model_scores(spark, medium_dir, model_dir), model_dir


@pytest.fixture(scope="module")
def honest_past_dir(tmp_path_factory) -> str:
    """Write tables whose only fraudulent transaction falls in the holdout period."""
    rows = assign_ids([make_payment(), *[make_payment(date="2024-03-01 00:00:00")] * 2])
    labels = [{"transaction_id": i, "is_fraud": i == 2} for i in range(3)]
    data_dir = tmp_path_factory.mktemp("honest")
    return write_tables(data_dir, card_transactions=rows, fraud_labels=labels)


def test_holdout_scores_meet_auc_threshold(spark, trained, medium_dir):
    scores, model_dir = trained
    assert_matches_sql(
        scores.drop("fraud_probability"), HOLDOUT_EXAMPLES_SQL, medium_dir
    )
    assert all(0 <= row.fraud_probability <= 1 for row in scores.collect())
    assert (
        roc_area(collect_rows(scores.select("fraud_probability", "is_fraud").dropna()))
        >= 0.85
    )
    assert ModelStore(spark, f"{model_dir}/fraud_models").latest().is_trained


def test_holdout_labels_and_partitioning_do_not_affect_scores(
    spark, configure, trained, medium_dir, tmp_path
):
    data_dir = shutil.copytree(
        medium_dir, tmp_path / "tables", copy_function=shutil.copyfile
    )
    sql = (
        f"{EXAMPLES_CTE} SELECT id, if(is_later, NOT is_fraud, is_fraud) FROM examples"
    )
    labels = [
        {"transaction_id": i, "is_fraud": fraud}
        for i, fraud in run_sql(sql, medium_dir)[1]
    ]
    pq.write_table(
        make_arrow_table("fraud_labels", labels), data_dir / "fraud_labels.parquet"
    )
    configure("spark.sql.shuffle.partitions", "3")
    rescored = learning.fraud_model_scores(spark, str(data_dir))
    assert_same_rows(
        collect_rows(rescored.drop("is_fraud")),
        collect_rows(trained[0].drop("is_fraud")),
    )


@pytest.mark.usefixtures("no_broadcasts")
def test_edge_case_rows_are_all_scored(spark, awkward_dir):
    scores = learning.fraud_model_scores(spark, awkward_dir)
    assert_matches_sql(
        scores.drop("fraud_probability"), HOLDOUT_EXAMPLES_SQL, awkward_dir
    )
    assert all(0 <= row.fraud_probability <= 1 for row in scores.collect())


def test_both_classifiers_detect_holdout_fraud(spark, medium_dir):
    sql = f"""{EXAMPLES_CTE}
        SELECT count(is_fraud) FILTER (NOT is_later), count(is_fraud) FILTER (is_later),
               count(*) FILTER (is_later AND is_fraud) FROM examples"""
    [counts] = run_sql(sql, medium_dir)[1]
    result = collect_rows(learning.fraud_model_comparison(spark, medium_dir))
    assert [row[:4] for row in result] == [
        ("random_forest", *counts),
        ("boosted_trees", *counts),
    ]
    assert all(0.85 <= row[4] <= 1 for row in result)


def test_model_comparison_prepares_training_data_once(spark, monkeypatch):
    reads = spark.sparkContext.accumulator(0)
    count_read = udf(lambda: not reads.add(1), "boolean").asNondeterministic()
    examples = spark.range(200, numPartitions=1).selectExpr(
        "id", "id AS x", "id < 100 AS is_fraud"
    )
    monkeypatch.setattr(supervised, "materialize", lambda df, purpose: df)
    result = supervised.compare_models(examples.where(count_read()), examples, ["x"])
    assert all(row.roc_auc > 0.95 for row in result.collect())
    # One scan counts the examples, and a second is shared by both models.
    assert reads.value == 2 * 200


def test_training_is_skipped_for_single_class(spark, honest_past_dir, tmp_path):
    scores = learning.fraud_model_scores(spark, honest_past_dir, str(tmp_path))
    assert sorted(collect_rows(scores)) == [(1, 1, False, None), (2, 1, True, None)]
    assert not ModelStore(spark, f"{tmp_path}/fraud_models").latest().is_trained
    assert collect_rows(learning.fraud_model_comparison(spark, honest_past_dir)) == [
        ("random_forest", 1, 2, 1, None),
        ("boosted_trees", 1, 2, 1, None),
    ]


def test_trains_on_one_example_per_class_with_identical_features(spark, tmp_path):
    rows = assign_ids(
        [make_payment()] * 2 + [make_payment(date="2024-03-01 00:00:00")] * 2
    )
    labels = [{"transaction_id": i, "is_fraud": i % 2 == 1} for i in range(4)]
    data_dir = write_tables(tmp_path, card_transactions=rows, fraud_labels=labels)
    assert collect_rows(learning.fraud_model_comparison(spark, data_dir)) == [
        ("random_forest", 2, 2, 1, 0.5),
        ("boosted_trees", 2, 2, 1, 0.5),
    ]


def test_empty_tables_produce_null_weights_and_no_scores(spark, empty_dir):
    weights = collect_rows(learning.fit_risk_weights(spark, empty_dir))
    assert weights == [(term, None) for term in (*risk_weights.TERMS, "intercept")]
    assert collect_rows(learning.fraud_model_scores(spark, empty_dir)) == []
    assert collect_rows(learning.card_day_anomalies(spark, empty_dir)) == []


def assert_near_best_fit(labeled_days) -> None:
    """Assert that the fitted loss is near the coordinate descent optimum over all examples."""
    days = labeled_days.dropna(subset=["card_id", "day"]).drop("day").toPandas()
    days = days.assign(high_amount=days.total_amount > 1000, intercept=1)
    names = [*risk_weights.TERMS, "intercept"]
    features = days[names].to_numpy(float)
    labels = np.where(days.is_fraud, 1, -1)

    def loss(weights: np.ndarray) -> float:
        return (
            np.logaddexp(0, -labels * (features @ weights)).mean()
            + 5e-5 * (weights[:-1] ** 2).sum()
        )

    fitted_weights = dict(collect_rows(risk_weights.fit_risk_weights(labeled_days)))
    best_weights = np.zeros(len(names))
    # Search along decorrelated directions so that plain coordinate descent converges.
    directions = np.linalg.inv(
        np.linalg.cholesky(features.T @ features / len(features) + 1e-9 * np.eye(6))
    )
    deltas = np.concatenate([directions * step for step in 4.0 ** np.arange(-6, 7)])
    for _ in range(30):
        for delta in [*deltas, *-deltas]:
            if loss(best_weights + delta) < loss(best_weights):
                best_weights = best_weights + delta
    assert loss(np.array([fitted_weights[name] for name in names])) <= 1.001 * loss(
        best_weights
    )


def test_risk_weights_converge_on_sample_tables(spark, small_dir):
    tables = ParquetInputs(spark, small_dir)
    assert_near_best_fit(label_card_days(tables.purchases, tables.labels))


@pytest.mark.parametrize("giant_fraud_share", [0.0, 0.5, 1.0])
def test_risk_weights_converge_with_high_volume_outliers(spark, giant_fraud_share):
    rng = np.random.default_rng(2)
    tx_count = np.concatenate(
        [rng.integers(900_000, 1_100_000, 20), 1 + rng.poisson(1, 4_000)]
    )
    days = pd.DataFrame(
        {
            "card_id": np.arange(len(tx_count)),
            "day": date(2024, 1, 15),
            "tx_count": tx_count,
            "city_count": 1 + rng.binomial(np.minimum(tx_count - 1, 5_000), 0.4),
            "error_count": rng.binomial(tx_count, 0.05),
            "night_count": rng.binomial(tx_count, 0.06),
            "total_amount": tx_count * rng.lognormal(4, 1.3, len(tx_count)),
        }
    )
    fraud_prob = 0.01 + 0.3 * (days.error_count > 0) + 0.3 * (days.total_amount > 1000)
    days["is_fraud"] = rng.random(len(days)) < np.where(
        tx_count > 1000, giant_fraud_share, fraud_prob
    )
    assert_near_best_fit(spark.createDataFrame(days))


def test_unsupervised_anomaly_scores_detect_rule_flagged_days(spark, medium_dir):
    result = learning.card_day_anomalies(spark, medium_dir)
    features_sql = f"{COMMON_CTES} SELECT * EXCLUDE (error_pct) FROM card_days"
    assert_matches_sql(result.drop("anomaly_score"), features_sql, medium_dir)

    scores_by_features = defaultdict(set)
    labeled_scores = []
    for day in result.collect():
        scores_by_features[day[2:7]].add(day.anomaly_score)
        flagged = day.tx_count > 10 or day.city_count > 3 or day.total_amount > 1000
        labeled_scores.append((day.anomaly_score, flagged))
    assert all(len(scores) == 1 for scores in scores_by_features.values())
    assert roc_area(labeled_scores) >= 0.9


def test_anomaly_scores_are_finite_with_zero_variance(spark):
    days = card_days(
        purchases(spark, [make_payment(card_id=card) for card in (1, 2, None)])
    )
    scores = [day.anomaly_score for day in score_card_day_anomalies(days).collect()]
    assert scores == pytest.approx([0, 0, 0], abs=1e-3)
