"""Row numbers within groups that may be too large for one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    monotonically_increasing_id,
    shiftleft,
    shiftright,
    spark_partition_id,
)

from cardrisk.operators.joins import lookup_join
from cardrisk.sources.workspace import ScratchSpace

# monotonically_increasing_id() stores the row index within a partition in this many low bits,
# and the partition id in the bits above.
_ROW_BITS = 33


def with_global_row_number(
    df: DataFrame,
    order_by: Sequence[str | Column],
    output_col: str,
    scratch: ScratchSpace,
) -> DataFrame:
    """Add a zero-based global row number. Tied rows are numbered consecutively in arbitrary order.

    The table is range-partitioned, sorted and materialized once. A row's number is its index within
    its partition plus the sizes of all preceding partitions, so the single-task window processes
    only one row per partition.
    """
    # Using the input partition id as the last sort key lets Spark split long runs of ties.
    ordered = df.withColumn(output_col, spark_partition_id()).orderBy(
        *order_by, output_col
    )
    indexed = scratch.materialize(
        ordered.withColumn(output_col, monotonically_increasing_id()), "ranks"
    )
    preceding_count = F.sum("count").over(Window.orderBy("_range")) - col("count")
    partition_sizes = indexed.groupBy(
        shiftright(output_col, _ROW_BITS).alias("_range")
    ).count()
    offsets = partition_sizes.select(
        "_range", (preceding_count - shiftleft("_range", _ROW_BITS)).alias("_shift")
    )
    joined = indexed.join(
        broadcast(offsets), shiftright(output_col, _ROW_BITS) == col("_range")
    )
    return joined.withColumn(output_col, col(output_col) + col("_shift")).drop(
        "_range", "_shift"
    )


def with_group_row_number(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str | Column],
    output_col: str,
    scratch: ScratchSpace,
) -> DataFrame:
    """Add a zero-based row number within each group. Null keys form groups too."""
    numbered = with_global_row_number(df, [*group_by, *order_by], output_col, scratch)
    join_keys = {key: f"_group_{key}" for key in group_by}
    offsets = (
        numbered.groupBy(*group_by)
        .agg(F.min(output_col))
        .toDF(*join_keys.values(), "_first")
    )
    joined = lookup_join(
        numbered, scratch.materialize(offsets, "firsts"), join_keys, match_nulls=True
    )
    return joined.withColumn(output_col, col(output_col) - col("_first")).drop(
        *offsets.columns
    )
