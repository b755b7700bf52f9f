"""Learn the risk score's term weights from fraud labels instead of setting them by hand."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from cardrisk.operators.indicators import CARD_DAY_KEYS
from cardrisk.operators.reshaping import create_literal_df
from cardrisk.settings import DEFAULT_WEIGHTS
from cardrisk.sources.workspace import materialize

TERMS = ("tx_count", "city_count", "error_count", "night_count", "high_amount")


def fit_risk_weights(
    labelled_days: DataFrame, l2_penalty: float = 0.00005
) -> DataFrame:
    """Fit a logistic fraud model on card-days with non-null keys and return ``(term, weight)``.

    The fit minimises the mean log loss plus ``l2_penalty`` times the sum of squared weights. Terms
    are not standardized, so each weight is directly comparable to the risk score's points per unit.
    All weights are null unless both legitimate and fraudulent days are present.
    """
    high_amount = col("total_amount") > DEFAULT_WEIGHTS.high_amount_above
    # The terms are small counts, so there are few distinct examples. Weighting each one by its
    # frequency gives the same loss at a fraction of the cost per iteration.
    weighted_examples = (
        labelled_days.dropna(subset=CARD_DAY_KEYS)
        .withColumn("high_amount", high_amount.cast("int"))
        .groupBy(*TERMS, col("is_fraud").cast("int").alias("label"))
        .count()
    )
    weighted_examples = materialize(weighted_examples, "risk-patterns")

    weights = [None] * (len(TERMS) + 1)
    if weighted_examples.agg(F.min("label") < F.max("label")).first()[0]:
        regression = LogisticRegression(
            weightCol="count",
            regParam=2 * l2_penalty,
            standardization=False,
            maxIter=500,
            tol=1e-8,
        )
        assembler = VectorAssembler(inputCols=list(TERMS), outputCol="features")
        model = regression.fit(assembler.transform(weighted_examples))
        weights = [*model.coefficients.toArray().tolist(), model.intercept]
    rows = zip([*TERMS, "intercept"], weights, strict=True)
    return create_literal_df(
        labelled_days.sparkSession, rows, "term string, weight double"
    )
