"""Deterministic sorting and top-N selection."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, desc


def sort_by_metric(df: DataFrame, metric: str, keys: Sequence[str]) -> DataFrame:
    """Sort by ``metric`` descending, breaking ties by ``keys`` ascending with nulls last."""
    return df.orderBy(desc(metric), *[asc_nulls_last(key) for key in keys])


def top_n(df: DataFrame, n: int, metric: str, keys: Sequence[str]) -> DataFrame:
    """Return the first ``n`` rows of :func:`sort_by_metric`.

    Each task keeps only its top ``n`` rows, which avoids a full sort.
    """
    return sort_by_metric(df, metric, keys).limit(n)


def preview(df: DataFrame, n: int = 10, order_by: Sequence[str] = ()) -> DataFrame:
    """Return the first ``n`` rows by ``order_by`` ascending, or any ``n`` if no order is given.

    The cutoff is computed from the first sort column alone, so that a Parquet scan can skip the
    other columns in nearly all row groups.
    """
    if not order_by:
        return df.limit(n)
    leading_col = col(order_by[0])
    lowest_values = (
        df.select(leading_col).orderBy(leading_col.asc_nulls_last()).limit(n)
    )
    candidates = df.filter(
        leading_col.isNull()
        | (leading_col <= lowest_values.agg(F.max(leading_col)).scalar())
    )
    return candidates.orderBy(*[asc_nulls_last(name) for name in order_by]).limit(n)
