"""Graph analysis of cards linked by shared merchants."""

from pyspark.sql import DataFrame, SparkSession

from cardrisk.inputs import ParquetInputs
from cardrisk.operators import rings
from cardrisk.operators.bursts import filter_credential_failures
from cardrisk.operators.propagation import propagate_risk


def card_testing_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of cards connected by PIN or CVV failures at the same merchant and hour."""
    return rings.find_card_testing_rings(
        filter_credential_failures(ParquetInputs(spark, data_dir).purchases)
    )


def merchant_risk_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propagate risk from dark-web cards to their merchants, then to other cards used there."""
    tables = ParquetInputs(spark, data_dir)
    return propagate_risk(tables.purchases, tables.cards)
