"""Parquet output datasets of the batch analysis."""

from pyspark.sql import DataFrame

ENRICHED_TRANSACTIONS = "transactions_enriched"
SUSPICIOUS_DAYS = "suspicious_cards"
RISK_SCORES = "risk_scores"
CARD_TOTALS = "indicators_global"
REPORTS = "reports"
TRANSACTION_HISTORY = "transaction_history"
QUARANTINE = "quarantine"


def save_dataset(df: DataFrame, output_dir: str, name: str) -> DataFrame:
    """Overwrite ``<output_dir>/<name>.parquet`` and read it back. Write errors propagate."""
    path = f"{output_dir.rstrip('/')}/{name}.parquet"
    df.write.parquet(path, mode="overwrite")
    return df.sparkSession.read.schema(df.schema).parquet(path)
