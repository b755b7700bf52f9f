"""Reconciliation of card refunds against purchases."""

from pyspark.sql import DataFrame, SparkSession

from cardrisk.inputs import ParquetInputs
from cardrisk.operators.refunds import match_refunds


def refund_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each refund to its original purchase; unmatched refunds should be reviewed."""
    tables = ParquetInputs(spark, data_dir)
    sources = {"card_transactions": tables.transactions, "card_refunds": tables.refunds}
    return match_refunds(tables.purchases, sources)
