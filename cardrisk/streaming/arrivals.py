"""Streaming file sources for transactions."""

from typing import Literal

from pyspark.sql import DataFrame, SparkSession

from cardrisk.sources import schemas

MAX_BATCH_BYTES = 64 * 1024**3


def read_transaction_stream(
    spark: SparkSession,
    path: str,
    file_format: Literal["parquet", "csv"] = "parquet",
    max_batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Stream transactions from the files that arrive in a folder or match a glob pattern.

    A backlog is processed in micro-batches of at most ``max_batch_bytes``, or one file if that is
    larger. CSV headers must match the schema's columns in order; a mismatch fails the stream.
    """
    reader = spark.readStream.format(file_format).schema(schemas.TRANSACTIONS)
    if file_format == "csv":
        reader = reader.options(header=True, enforceSchema=False, escape='"')
    # By default, Spark ignores files modified more than a week before the newest file.
    return reader.options(maxBytesPerTrigger=max_batch_bytes, maxFileAge="36500d").load(
        path
    )


def read_table_as_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the existing and newly added rows of ``card_transactions`` in ``data_dir``."""
    # Spark needs a glob pattern to stream a table that may be either a single file or a folder.
    return read_transaction_stream(spark, f"{data_dir}/{{card_transactions.parquet}}")
