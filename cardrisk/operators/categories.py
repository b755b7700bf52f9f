"""Volume and spending per merchant category, from ``activity.code_activity``."""

from pyspark.sql import DataFrame

from cardrisk.operators.activity import avg_amount, activity_rollup_aggregates
from cardrisk.operators.enrichment import summaries_with_category
from cardrisk.operators.ranking import top_n


def compute_category_stats(
    code_activity: DataFrame, categories: DataFrame, *by: str
) -> DataFrame:
    """Compute the purchase count and mean amount by ``merchant_category``, ``mcc_code`` or both.

    Codes that share a label are aggregated together unless ``mcc_code`` is a grouping key.
    """
    categorized = summaries_with_category(code_activity, categories)
    return (
        categorized.groupBy(*by)
        .agg(*activity_rollup_aggregates())
        .select(*by, "tx_count", avg_amount())
    )


def top_categories_by_volume(
    code_activity: DataFrame,
    categories: DataFrame,
    n: int = 10,
    by: str = "merchant_category",
) -> DataFrame:
    """Return the top ``n`` categories by purchase count."""
    volumes = compute_category_stats(code_activity, categories, by).drop("avg_amount")
    return top_n(volumes, n, "tx_count", [by])


def top_categories_by_amount(
    code_activity: DataFrame,
    categories: DataFrame,
    n: int = 10,
    by: str = "merchant_category",
    min_tx: int = 101,
) -> DataFrame:
    """Return the top ``n`` categories by mean amount, requiring at least ``min_tx`` purchases."""
    stats = compute_category_stats(code_activity, categories, by)
    return top_n(stats.filter(stats.tx_count >= min_tx), n, "avg_amount", [by])
