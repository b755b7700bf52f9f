"""Running sums for hot keys with too many rows for a single window partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, zeroifnull

from cardrisk.functions.clock import round_down


def with_prior_sums(
    df: DataFrame,
    key: str,
    order_col: str,
    measures: Sequence[str],
    block_sizes: Sequence[int],
) -> DataFrame:
    """Add ``<measure>_before``, each measure's sum over the key's earlier rows, or 0 if none.

    ``df`` must have one row per non-null key and integer ``order_col`` value, and should be cheap
    to read twice. ``block_sizes`` must be ascending, each a multiple of the previous one. Sums are
    computed within each block and then recursively over the block totals, so a block's window has
    at most as many rows as its size divided by the previous block size.
    """

    def prior_sum(measure: str, *partition_cols: str) -> Column:
        window = Window.partitionBy(*partition_cols).orderBy(order_col)
        return zeroifnull(
            F.sum(measure).over(window.rowsBetween(Window.unboundedPreceding, -1))
        )

    if not block_sizes:
        return df.withColumns({f"{m}_before": prior_sum(m, key) for m in measures})
    block_col = f"block_{block_sizes[0]}"
    with_block = df.withColumn(block_col, round_down(col(order_col), block_sizes[0]))
    block_totals = with_block.groupBy(key, block_col).agg(
        *[F.sum(m).alias(m) for m in measures]
    )
    block_offsets = with_prior_sums(
        block_totals, key, block_col, measures, block_sizes[1:]
    ).drop(*measures)
    sums = {
        f"{m}_before": col(f"{m}_before") + prior_sum(m, key, block_col)
        for m in measures
    }
    return (
        with_block.join(block_offsets, [key, block_col])
        .withColumns(sums)
        .drop(block_col)
    )
