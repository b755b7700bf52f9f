"""Machine learning jobs for fraud classification, risk weight fitting and anomaly detection."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cardrisk.inputs import ParquetInputs
from cardrisk.models import anomalies, features, risk_weights, supervised
from cardrisk.models.supervised import DEFAULT_CUTOFF
from cardrisk.operators.backtest import label_card_days
from cardrisk.operators.cleaning import drop_missing_timestamp
from cardrisk.operators.indicators import card_days
from cardrisk.sources.workspace import resolve_output_folder


def fraud_model_scores(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = DEFAULT_CUTOFF,
) -> DataFrame:
    """Train a random forest on pre-cutoff purchases and predict fraud probabilities for the rest.

    The model is added to ``fraud_models`` in the output directory.
    """
    train_df, test_df = _split_examples_at_cutoff(
        ParquetInputs(spark, data_dir), cutoff
    )
    training_set = supervised.LabelledExamples(train_df, features.END_OF_DAY_FEATURES)
    model = training_set.train(supervised.random_forest())
    supervised.ModelStore(
        spark, f"{resolve_output_folder(spark, output_dir)}/fraud_models"
    ).save(model)
    return model.score(test_df).select("id", "card_id", "is_fraud", "fraud_probability")


def fraud_model_comparison(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Evaluate a random forest and boosted trees from the cutoff onward, for model selection."""
    train_df, test_df = _split_examples_at_cutoff(
        ParquetInputs(spark, data_dir), cutoff
    )
    return supervised.compare_models(train_df, test_df, features.END_OF_DAY_FEATURES)


def fit_risk_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the weights of the five risk score terms to the fraud labels."""
    tables = ParquetInputs(spark, data_dir)
    return risk_weights.fit_risk_weights(
        label_card_days(tables.purchases, tables.labels)
    )


def card_day_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each card-day with an unsupervised anomaly model fitted on all card-days."""
    return anomalies.score_card_day_anomalies(
        card_days(ParquetInputs(spark, data_dir).purchases)
    )


def _split_examples_at_cutoff(
    tables: ParquetInputs, cutoff: date
) -> tuple[DataFrame, DataFrame]:
    """Split examples into a training set (before the cutoff) and a test set (on or after it).

    No feature uses data from after the day of the purchase.
    """
    card_features = features.build_card_features(tables.cards, tables.holders)
    examples = features.build_end_of_day_examples(
        drop_missing_timestamp(tables.purchases),
        tables.categories,
        card_features,
        tables.labels,
    )
    return examples.filter(col("day") < cutoff), examples.filter(col("day") >= cutoff)
