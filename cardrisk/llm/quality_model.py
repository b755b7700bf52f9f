"""Score document quality with gradient-boosted trees trained on text statistics.

Spark computes the statistics, so texts never leave the JVM. Only a small feature vector per
document is passed to the model.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, arrow_udf, col

from cardrisk.llm.arrays import matrix
from cardrisk.llm.boosting import BoostedTrees, BoostingConfig, fit_trees
from cardrisk.llm.columns import with_optimizer_barrier, let, text_or_empty
from cardrisk.llm.rows import bounded_sample, hash_uniform
from cardrisk.llm.text_statistics import MEASURES, measure, compute_text_counts

DEFAULT_BOOSTING_CONFIG = BoostingConfig()
MAX_TRAINING_ROWS = 100_000


def with_features(documents: DataFrame) -> DataFrame:
    """Add a ``features`` array in ``text_statistics.MEASURES`` order. Empty texts get all zeros."""

    def build_features(counts: Column) -> Column:
        return array(*[measure(counts, name) for name in MEASURES])

    return documents.withColumn(
        "features", let(build_features, compute_text_counts(text_or_empty()))
    )


def train_quality_model(
    examples: DataFrame,
    config: BoostingConfig = DEFAULT_BOOSTING_CONFIG,
    max_rows: int = MAX_TRAINING_ROWS,
) -> BoostedTrees:
    """Train the model on rows with ``doc_id``, ``features`` and a ``quality`` label of 0 or 1.

    At most ``max_rows`` rows are collected to the driver, sampled by a hash of the id so that the
    model does not depend on partitioning. Rows with a null or any other label are ignored, and
    duplicate rows each count. With no training examples, the model always predicts 0.5.
    """
    labelled = examples.filter(col("quality").isin(0, 1)).select(
        "doc_id", "features", "quality"
    )
    sample = bounded_sample(labelled, hash_uniform("doc_id"), max_rows).toArrow()
    features = (
        matrix(sample["features"]) if len(sample) else np.zeros((0, len(MEASURES)))
    )
    return fit_trees(features, sample["quality"].to_numpy(), config)


def score_quality(documents: DataFrame, model: BoostedTrees) -> DataFrame:
    """Add ``score``, the probability that ``quality`` is 1, to the output of :func:`with_features`."""

    @arrow_udf("double")
    def predict(features: pa.Array) -> pa.Array:
        return pa.array(model.predict(matrix(features)))

    return with_optimizer_barrier(documents, "features").withColumn(
        "score", predict("features")
    )
