"""Export jobs that each write a single dataset.

Each job overwrites its Parquet dataset in ``output_dir`` and returns the saved rows. Without an
output directory, the dataset is temporary and lasts only for the lifetime of the application.
"""

from pyspark.sql import DataFrame, SparkSession

from cardrisk.inputs import ParquetInputs
from cardrisk.operators.enrichment import enrich_purchases
from cardrisk.operators.indicators import card_days, card_totals
from cardrisk.operators.rules import suspicious_days
from cardrisk.operators.scoring import risk_scores
from cardrisk.plans.sizing import shuffles_sized_for
from cardrisk.plans.terms import COMMON_CTES
from cardrisk.settings import DEFAULT_LIMITS, DEFAULT_WEIGHTS, RuleLimits, ScoreWeights
from cardrisk.sources import datasets
from cardrisk.sources.datasets import save_dataset
from cardrisk.sources.workspace import resolve_output_folder


def export_enriched_transactions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save all purchases enriched with date/time, category, card and cardholder columns."""
    tables = ParquetInputs(spark, data_dir)
    output_folder = resolve_output_folder(spark, output_dir)
    with shuffles_sized_for(tables.transactions):
        enriched = enrich_purchases(
            tables.purchases, tables.categories, tables.cards, tables.holders
        )
        return save_dataset(enriched, output_folder, datasets.ENRICHED_TRANSACTIONS)


ENRICHED_TRANSACTIONS_SQL = (
    f"{COMMON_CTES} SELECT * EXCLUDE (day, failed) FROM enriched"
)


def export_suspicious_days(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    limits: RuleLimits = DEFAULT_LIMITS,
) -> DataFrame:
    """Save the card-days that trigger a rule, with their flag reasons."""
    flagged_days = suspicious_days(
        card_days(ParquetInputs(spark, data_dir).purchases), limits
    )
    return save_dataset(
        flagged_days, resolve_output_folder(spark, output_dir), datasets.SUSPICIOUS_DAYS
    )


SUSPICIOUS_DAYS_SQL = f"{COMMON_CTES} SELECT * FROM suspicious_days"


def export_risk_scores(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    weights: ScoreWeights = DEFAULT_WEIGHTS,
) -> DataFrame:
    """Save the indicators and the risk score of every card-day."""
    scores = risk_scores(card_days(ParquetInputs(spark, data_dir).purchases), weights)
    return save_dataset(
        scores, resolve_output_folder(spark, output_dir), datasets.RISK_SCORES
    )


RISK_SCORES_SQL = f"{COMMON_CTES} SELECT * EXCLUDE (flagged) FROM scored_days"


def export_card_totals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save the lifetime indicators of every card."""
    totals = card_totals(ParquetInputs(spark, data_dir).purchases)
    return save_dataset(
        totals, resolve_output_folder(spark, output_dir), datasets.CARD_TOTALS
    )


CARD_TOTALS_SQL = f"{COMMON_CTES} SELECT * FROM card_totals"
