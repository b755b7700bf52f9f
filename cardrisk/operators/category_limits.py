"""Detection of outlier purchase amounts within each merchant category."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from cardrisk.functions.parsing import MONEY_TOTAL_TYPE
from cardrisk.operators.enrichment import with_category
from cardrisk.operators.joins import lookup_join
from cardrisk.operators.running_sums import with_prior_sums
from cardrisk.sources.workspace import ScratchSpace, materialize

DEFAULT_QUANTILE = Fraction(95, 100)

_CATEGORY = "merchant_category"

# Amounts in cents fit in 60 bits, so these widths limit each window partition to 2^24 rows.
_BUCKET_WIDTHS_CENTS = (2**12, 2**36)


def category_limits(
    categorized: DataFrame, quantile: Fraction = DEFAULT_QUANTILE, factor: int = 3
) -> DataFrame:
    """Compute each category's exact ``median_amount`` and a limit of ``factor`` times its quantile.

    Quantiles use the nearest-rank method: the amount at rank ``ceil(quantile * n)``. They are
    computed from counts per distinct amount to avoid sorting or collecting a category's purchases.
    """

    def amount_at_quantile(q: Fraction) -> Column:
        cumulative_count = col("count_before") + col("count")
        reaches_quantile = (
            cumulative_count * q.denominator >= col("total") * q.numerator
        )
        return F.min(when(reaches_quantile, col("amount_value")))

    with ScratchSpace() as scratch:
        counts = categorized.groupBy(_CATEGORY, "amount_value").count()
        counts = counts.withColumn("cents", (col("amount_value") * 100).cast("long"))
        counts = scratch.materialize(counts, "amount-counts")
        totals = counts.groupBy(col(_CATEGORY).alias("of")).agg(
            F.sum("count").alias("total")
        )
        cumulative = with_prior_sums(
            counts, _CATEGORY, "cents", ["count"], _BUCKET_WIDTHS_CENTS
        )
        cumulative = lookup_join(
            cumulative, totals, {_CATEGORY: "of"}, skewed_like=counts
        )
        limits = cumulative.groupBy(_CATEGORY).agg(
            amount_at_quantile(Fraction(1, 2)).alias("median_amount"),
            (factor * amount_at_quantile(quantile))
            .cast(MONEY_TOTAL_TYPE)
            .alias("limit_amount"),
        )
        return materialize(limits, "category-limits")


def find_category_limit_alerts(
    purchases: DataFrame,
    categories: DataFrame,
    quantile: Fraction = DEFAULT_QUANTILE,
    factor: int = 3,
) -> DataFrame:
    """Return purchases that exceed their category's limit, with the category median and limit."""
    categorized = with_category(purchases, categories)
    limits = category_limits(categorized, quantile, factor).withColumnRenamed(
        _CATEGORY, "of"
    )
    projected = categorized.select(
        "id", "card_id", "merchant_id", _CATEGORY, "amount_value"
    )
    joined = lookup_join(projected, limits, {_CATEGORY: "of"}, "inner")
    return joined.filter(col("amount_value") > col("limit_amount")).drop("of")
