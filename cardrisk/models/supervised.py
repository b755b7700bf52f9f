"""Tree ensembles trained on fraud labels.

Models are always evaluated with a time-based train/test split. A random split would leak purchases
from the same card-day into both sets and inflate the metrics.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import date, datetime, timezone

from pyspark import StorageLevel
from pyspark.ml import Estimator, PipelineModel
from pyspark.ml.classification import GBTClassifier, RandomForestClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit

from cardrisk.operators.reshaping import create_literal_df
from cardrisk.sources.folders import Folder
from cardrisk.sources.workspace import materialize

DEFAULT_CUTOFF = date(2024, 3, 1)

_SAVED = "_SAVED"
_SEED = 1
_BASE_TASKS = 8
_ROWS_PER_FURTHER_TASK = 1_000_000

# Without this label metadata, MLlib makes an extra pass over the data to count the classes.
_TWO_CLASSES = {"ml_attr": {"type": "nominal", "num_vals": 2}}


def random_forest() -> Estimator:
    """Create the default classifier. Its trees train in parallel, in about one pass per level."""
    return RandomForestClassifier(
        numTrees=16, maxDepth=6, impurity="entropy", minInstancesPerNode=5, seed=_SEED
    )


def boosted_trees() -> Estimator:
    """Create a GBT classifier. Its trees train sequentially, so they are kept few and shallow."""
    return GBTClassifier(
        maxIter=6, maxDepth=4, stepSize=0.3, minInstancesPerNode=5, seed=_SEED
    )


@dataclass(frozen=True)
class FraudModel:
    """A fitted pipeline. It has no stages if either class was missing from the training data."""

    pipeline: PipelineModel

    @property
    def is_trained(self) -> bool:
        """Whether the pipeline has any fitted stages."""
        return bool(self.pipeline.stages)

    def score(self, examples: DataFrame) -> DataFrame:
        """Add ``fraud_probability``, which is null for an untrained model."""
        if not self.is_trained:
            return examples.withColumn("fraud_probability", lit(None).cast("double"))
        probability = vector_to_array(col("probability"))[1].alias("fraud_probability")
        return self.pipeline.transform(examples).select(*examples.columns, probability)


class ModelStore:
    """A directory of versioned models. A failed save cannot corrupt earlier versions."""

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Folder(spark, path)

    def save(self, model: FraudModel) -> None:
        """Save a model in MLlib format to a new timestamped subdirectory."""
        version_dir = self._folder / datetime.now(timezone.utc).strftime(
            "%Y%m%dT%H%M%S.%f"
        )
        model.pipeline.save(version_dir.path)
        version_dir.mark(_SAVED)

    def latest(self) -> FraudModel | None:
        """Load the most recently saved model, or return ``None`` if there is none."""
        versions = self._folder.marked_children(_SAVED)
        return (
            FraudModel(PipelineModel.load((self._folder / versions[-1]).path))
            if versions
            else None
        )


class LabelledExamples:
    """Examples with a fraud label, materialized once for training or evaluation."""

    def __init__(self, examples: DataFrame, feature_names: Sequence[str]):
        self._feature_names = list(feature_names)
        label = col("is_fraud").cast("double").alias("label")
        labelled_df = examples.filter(col("is_fraud").isNotNull()).select(
            "id", label, *feature_names
        )
        self._rows = materialize(labelled_df, "judged-examples")
        counts = self._rows.agg(count("*"), count_if(col("label") == 1))
        self.count, self.fraud_count = counts.first()

    @property
    def has_both_classes(self) -> bool:
        """Whether both legitimate and fraudulent examples are present."""
        return 0 < self.fraud_count < self.count

    def train(self, classifier: Estimator) -> FraudModel:
        """Fit a classifier to all the examples."""
        (model,) = self.train_each([classifier])
        return model

    def train_each(self, classifiers: Iterable[Estimator]) -> list[FraudModel]:
        """Fit each classifier to all the examples, preparing the training data only once."""
        if not self.has_both_classes:
            return [FraudModel(PipelineModel([])) for _ in classifiers]
        # Bagging samples by row position. Deterministic partitioning and ordering make the model
        # reproducible across clusters and task retries.
        num_partitions = _BASE_TASKS + self.count // _ROWS_PER_FURTHER_TASK
        partitioned_df = self._rows.repartition(
            num_partitions, "id"
        ).sortWithinPartitions("id")
        assembler = VectorAssembler(inputCols=self._feature_names, outputCol="features")
        label = col("label").alias("label", metadata=_TWO_CLASSES)
        # Persist to avoid repeating the shuffle, sort and vector assembly on every MLlib pass.
        # Disk-only storage leaves memory for the binned copy that MLlib caches itself.
        vectors = assembler.transform(partitioned_df).select(label, "features")
        vectors.persist(StorageLevel.DISK_ONLY)
        try:
            # Copying drops the training summary, which holds the session and cannot be serialized.
            pipelines = [
                PipelineModel([assembler, clf.fit(vectors)]).copy()
                for clf in classifiers
            ]
        finally:
            vectors.unpersist()
        return [FraudModel(pipeline) for pipeline in pipelines]

    def roc_area(self, model: FraudModel) -> float | None:
        """Return the model's exact ROC AUC on these examples, or ``None`` if it is undefined."""
        if not (model.is_trained and self.has_both_classes):
            return None
        evaluator = BinaryClassificationEvaluator(
            rawPredictionCol="fraud_probability", numBins=0
        )
        return evaluator.evaluate(model.score(self._rows))


def compare_models(
    train_df: DataFrame, test_df: DataFrame, feature_names: Sequence[str]
) -> DataFrame:
    """Train both classifiers on ``train_df`` and evaluate them on the later ``test_df``."""
    training = LabelledExamples(train_df, feature_names)
    test = LabelledExamples(test_df, feature_names)
    classifiers = {"random_forest": random_forest(), "boosted_trees": boosted_trees()}
    models = zip(classifiers, training.train_each(classifiers.values()), strict=True)
    counts = training.count, test.count, test.fraud_count
    return create_literal_df(
        train_df.sparkSession,
        [(name, *counts, test.roc_area(model)) for name, model in models],
        "model string, train_count long, test_count long, test_fraud_count long, roc_auc double",
    )
