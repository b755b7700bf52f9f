"""Small helpers for assembling reports from aggregates."""

from collections.abc import Iterable, Mapping
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, inline, lit, struct
from pyspark.sql.types import StructType


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def combine_summaries(*summaries: DataFrame) -> DataFrame:
    """Combine the columns of several single-row summaries into one row."""
    unioned = union_all(summaries)
    return unioned.agg(*[F.max(name).alias(name) for name in unioned.columns])


def aggregate_into_rows(
    df: DataFrame, row_specs: Iterable[Mapping[str, Any]]
) -> DataFrame:
    """Build one row per mapping of column names to constants or aggregates, in a single pass.

    The rows are returned even if ``df`` is empty.
    """
    structs = [
        struct(*[lit(value).alias(name) for name, value in spec.items()])
        for spec in row_specs
    ]
    return df.agg(array(*structs).alias("rows")).select(inline("rows"))


def create_literal_df(
    spark: SparkSession, rows: Iterable[tuple], schema: str
) -> DataFrame:
    """Create a small DataFrame from literal rows.

    Unlike ``createDataFrame``, this does not start Python workers.
    """
    row_type = StructType.fromDDL(schema)
    structs = [struct(*map(lit, row)).cast(row_type) for row in rows]
    return spark.range(1, numPartitions=1).select(inline(array(*structs)))
