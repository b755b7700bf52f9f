"""End-to-end detection pipeline, from raw input files to four published datasets and reports."""

from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, zeroifnull

from cardrisk.inputs import IncrementalInputs, CsvInputs, RawExportInputs
from cardrisk.operators.cards import compromised_cards
from cardrisk.operators.cleaning import with_amount_value, with_time_parts
from cardrisk.operators.enrichment import enrich_purchases
from cardrisk.operators.indicators import card_days, card_totals
from cardrisk.operators.reshaping import combine_summaries
from cardrisk.operators.rules import suspicious_card_ids, suspicious_days
from cardrisk.operators.scoring import risk_scores
from cardrisk.plans.report_set import build_reports_from_tables, save_reports
from cardrisk.plans.sizing import shuffles_sized_for
from cardrisk.settings import (
    DEFAULT_LAYOUT,
    DEFAULT_LIMITS,
    DEFAULT_WEIGHTS,
    ExportLayout,
    RuleLimits,
    ScoreWeights,
)
from cardrisk.sources import datasets
from cardrisk.sources.datasets import save_dataset
from cardrisk.sources.workspace import resolve_output_folder

_ROW_COUNT_METRICS = {
    "enriched_rows": datasets.ENRICHED_TRANSACTIONS,
    "risk_score_rows": datasets.RISK_SCORES,
    "suspicious_day_rows": datasets.SUSPICIOUS_DAYS,
    "card_total_rows": datasets.CARD_TOTALS,
}


class _PublishedDatasets(NamedTuple):
    totals: DataFrame
    scores: DataFrame
    flagged: DataFrame
    sizes: dict[str, int]


def run_analysis(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    limits: RuleLimits = DEFAULT_LIMITS,
    weights: ScoreWeights = DEFAULT_WEIGHTS,
    layout: ExportLayout = DEFAULT_LAYOUT,
) -> DataFrame:
    """Enrich, score and flag an export, save the four datasets and return summary metrics.

    A duplicate card, holder or category key fails the run before anything is written. Every dataset
    is overwritten, so a failed or interrupted run is safe to retry. Transactions are parsed once:
    each downstream step reads the columns it needs from a previously saved dataset.
    """
    inputs = RawExportInputs(spark, input_dir, layout)
    parsed = with_time_parts(with_amount_value(inputs.transactions))
    with shuffles_sized_for(inputs.transactions):
        enriched = enrich_purchases(
            parsed, inputs.categories, inputs.cards, inputs.holders
        )
        # Count rows in the write stage, where Spark records each task's metrics exactly once.
        observation = Observation()
        enriched = enriched.observe(observation, count("*").alias("rows")).filter(
            "amount_value > 0"
        )
        published = _publish_datasets(enriched, output_dir, limits, weights)
    tx_count = lit(observation.get["rows"]).cast("long").alias("tx_count")
    return _row_counts(published, inputs.cards).select(tx_count, "*")


def run_complete_analysis(
    inputs: CsvInputs,
    output_dir: str,
    limits: RuleLimits = DEFAULT_LIMITS,
    weights: ScoreWeights = DEFAULT_WEIGHTS,
) -> DataFrame:
    """Save the four datasets and all reports, and return summary metrics.

    The transaction files are read once, and the reports reuse the saved card-days and totals.
    """
    lookups = inputs.categories, inputs.cards, inputs.holders
    scan = inputs.read_once()
    with shuffles_sized_for(scan.parsed):
        published = _publish_datasets(
            enrich_purchases(scan.purchases, *lookups), output_dir, limits, weights
        )
    totals, scores, flagged, _ = published
    save_reports(
        build_reports_from_tables(inputs, scan, totals, scores, flagged), output_dir
    )
    return combine_summaries(
        scan.transactions.agg(count("*").alias("tx_count")),
        scores.agg(zeroifnull(F.sum("night_count")).alias("night_count")),
        _row_counts(published, inputs.cards),
    ).select(
        "tx_count",
        lit(len(scan.column_names)).cast("long").alias("column_count"),
        "enriched_rows",
        "night_count",
        "card_total_rows",
        "risk_score_rows",
        "suspicious_day_rows",
        "suspicious_card_count",
        "compromised_card_count",
    )


def complete_analysis_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    limits: RuleLimits = DEFAULT_LIMITS,
    weights: ScoreWeights = DEFAULT_WEIGHTS,
) -> DataFrame:
    """Save the four datasets and all reports from a single scan of the input files."""
    resolved_dir = resolve_output_folder(spark, output_dir)
    return run_complete_analysis(
        IncrementalInputs(spark, data_dir), resolved_dir, limits, weights
    )


def _publish_datasets(
    enriched: DataFrame, output_dir: str, limits: RuleLimits, weights: ScoreWeights
) -> _PublishedDatasets:
    """Save the four datasets, recording each row count in its write stage."""
    row_counts = {}

    def save_and_count(df: DataFrame, name: str) -> DataFrame:
        observation = Observation()
        saved = save_dataset(
            df.observe(observation, count("*").alias("rows")), output_dir, name
        )
        row_counts[name] = observation.get["rows"]
        return saved

    enriched = save_and_count(enriched, datasets.ENRICHED_TRANSACTIONS)
    totals = save_and_count(card_totals(enriched), datasets.CARD_TOTALS)
    scores = save_and_count(
        risk_scores(card_days(enriched), weights), datasets.RISK_SCORES
    )
    flagged = save_and_count(suspicious_days(scores, limits), datasets.SUSPICIOUS_DAYS)
    return _PublishedDatasets(totals, scores, flagged, row_counts)


def _row_counts(published: _PublishedDatasets, cards: DataFrame) -> DataFrame:
    """Return one row with the dataset row counts and the flagged and compromised card counts."""
    totals, _, flagged, row_counts = published
    # The totals have one row for each card with a purchase.
    join_condition = col("card_id") == col("card_ref_id")
    cards_by_metric = {
        "suspicious_card_count": suspicious_card_ids(flagged),
        "compromised_card_count": totals.join(
            compromised_cards(cards), join_condition, "left_semi"
        ),
    }
    card_counts = [
        df.agg(count("*").alias(name)) for name, df in cards_by_metric.items()
    ]
    row_count_columns = [
        lit(row_counts[dataset]).cast("long").alias(name)
        for name, dataset in _ROW_COUNT_METRICS.items()
    ]
    return combine_summaries(*card_counts).select(*row_count_columns, "*")
