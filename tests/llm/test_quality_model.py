"""Test boosted trees against a recursive reference traversal and on held-out labels."""

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, when

from cardrisk.llm import jobs
from cardrisk.llm.boosting import BoostingConfig, fit_trees
from cardrisk.llm.quality_model import score_quality, train_quality_model, with_features
from tests.comparison import roc_area, collect_rows
from tests.llm.corpora import documents, generate_prose


@pytest.fixture(scope="module")
def ring():
    """Fit trees on half of a dataset with a circular class boundary; return the model and held-out half."""
    features = np.random.default_rng(0).normal(size=(4_000, 3))
    labels = (np.hypot(features[:, 0], features[:, 1]) < 1.2).astype(int)
    return (
        fit_trees(features[:2_000], labels[:2_000], BoostingConfig()),
        features[2_000:],
        labels[2_000:],
    )


def test_trees_learn_nonlinear_decision_boundary(ring):
    model, features, labels = ring
    assert np.mean((model.predict(features) > 0.5) == labels) > 0.96


def test_flat_traversal_matches_recursive_traversal(ring):
    model, features, _ = ring

    def traverse(tree: int, row: np.ndarray, node: int = 0) -> float:
        if node >= model.features.shape[1]:
            return model.leaves[tree, node - model.features.shape[1]]
        is_right = row[model.features[tree, node]] > model.thresholds[tree, node]
        return traverse(tree, row, 2 * node + 1 + is_right)

    leaf_sums = np.array(
        [
            sum(traverse(t, row) for t in range(len(model.leaves)))
            for row in features[:40]
        ]
    )
    assert model.predict(features[:40]) == pytest.approx(
        1 / (1 + np.exp(-model.prior_log_odds - leaf_sums))
    )


def test_predicts_held_out_labels_without_leakage(spark, medium_dir, tmp_path):
    labels_df = jobs.read_table(spark, medium_dir, "labels")
    scores_df = jobs.quality_scores(spark, medium_dir)
    held_out_df = scores_df.filter("held_out").join(labels_df, "doc_id")
    assert (
        roc_area(collect_rows(held_out_df.select("score", col("quality") == 1))) > 0.95
    )
    assert (
        held_out_df.filter("predicted = quality").count() > 0.95 * held_out_df.count()
    )

    flipped_label = when(col("held_out"), 1 - col("quality")).otherwise(col("quality"))
    labels_df = labels_df.join(scores_df, "doc_id").select(
        "doc_id", flipped_label.alias("quality")
    )
    labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    documents_df = jobs.read_table(spark, medium_dir).repartition(3)
    documents_df.write.parquet(str(tmp_path / "documents.parquet"))
    assert sorted(collect_rows(jobs.quality_scores(spark, str(tmp_path)))) == sorted(
        collect_rows(scores_df)
    )


def test_training_respects_max_rows(spark):
    features_df = with_features(
        documents(spark, [(n, generate_prose(n, 9)) for n in range(200)])
    )
    model = train_quality_model(features_df.withColumn("quality", lit(1)), max_rows=9)
    assert model.prior_log_odds == pytest.approx(np.log(10))


def test_model_trained_without_labels_scores_every_row_one_half(
    odd_documents, no_documents
):
    features_df = with_features(odd_documents)
    model = train_quality_model(
        features_df.withColumn("quality", lit(None).cast("int"))
    )
    assert (
        collect_rows(score_quality(features_df, model).select("score"))
        == [(0.5,)] * features_df.count()
    )
    assert score_quality(with_features(no_documents), model).collect() == []
