"""Run all analysis reports on a card system export in a single job."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    create_map,
    lit,
    monotonically_increasing_id,
    struct,
    to_json,
)

from cardrisk.inputs import CsvInputs, RawExportInputs, Inputs, ParsedTransactions
from cardrisk.operators import (
    activity,
    amounts,
    cards,
    categories,
    cohorts,
    errors,
    indicators,
    profiling,
    rules,
    scoring,
    timing,
)
from cardrisk.operators.quantiles import approximate_quantiles
from cardrisk.operators.ranking import preview
from cardrisk.operators.reshaping import union_all
from cardrisk.settings import (
    DEFAULT_LAYOUT,
    DEFAULT_LIMITS,
    DEFAULT_WEIGHTS,
    ExportLayout,
    RuleLimits,
    ScoreWeights,
)
from cardrisk.sources import datasets
from cardrisk.sources.csv_files import UNDECLARED_COLUMN
from cardrisk.sources.workspace import materialize

Reports = dict[str, dict[str, DataFrame]]


def run_report_set(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    limits: RuleLimits = DEFAULT_LIMITS,
    weights: ScoreWeights = DEFAULT_WEIGHTS,
    layout: ExportLayout = DEFAULT_LAYOUT,
) -> DataFrame:
    """Build and save all reports for an export, and return them sorted by report and row number."""
    reports = build_reports(RawExportInputs(spark, input_dir, layout), limits, weights)
    return save_reports(reports, output_dir)


def save_reports(reports: Reports, output_dir: str) -> DataFrame:
    """Write the reports to ``reports.parquet`` and return them sorted by report and row number."""
    saved_df = datasets.save_dataset(
        union_reports(reports), output_dir, datasets.REPORTS
    )
    return saved_df.orderBy("report_number", "row_number")


def build_reports(
    inputs: CsvInputs,
    limits: RuleLimits = DEFAULT_LIMITS,
    weights: ScoreWeights = DEFAULT_WEIGHTS,
) -> Reports:
    """Build the report DataFrames, keyed by section and name, reading the transactions once."""
    parsed = inputs.read_once()
    totals = materialize(indicators.card_totals(parsed.purchases), "card-totals")
    card_days = materialize(indicators.card_days(parsed.purchases), "card-days")
    scores = scoring.risk_scores(card_days, weights)
    flagged = rules.suspicious_days(card_days, limits)
    return build_reports_from_tables(inputs, parsed, totals, scores, flagged)


def build_reports_from_tables(
    inputs: Inputs,
    parsed: ParsedTransactions,
    totals: DataFrame,
    scores: DataFrame,
    flagged: DataFrame,
) -> Reports:
    """Build the reports from precomputed card tables. Shared aggregates are computed once."""
    all_cards = inputs.cards
    holders = inputs.holders
    category_lookup = inputs.categories
    purchases = parsed.purchases
    card_days = scores.drop("risk_score")
    transactions = profiling.with_labelled_columns(
        parsed.transactions, parsed.undeclared
    )
    transactions = transactions.drop(UNDECLARED_COLUMN)
    map_args = [
        arg for name, value in parsed.undeclared.items() for arg in (lit(name), value)
    ]
    undeclared_map = create_map(*map_args).cast("map<string, string>")
    preview_df = preview(parsed.transactions, order_by=["id"])

    card_activity = materialize(activity.card_activity(purchases), "card-activity")
    mcc_activity = materialize(activity.code_activity(purchases), "code-activity")
    credit_errors = errors.compute_client_credit_error_rates(
        card_activity, all_cards, holders
    )
    compromised = cards.summarize_compromised_cards(card_activity, all_cards)
    raw_tables = {
        "card_transactions": transactions,
        "payment_cards": inputs.raw_cards,
        "cardholders": inputs.raw_holders,
    }

    return {
        "volume": {
            "volume_summary": profiling.volume_summary(
                transactions, all_cards, holders
            ),
            "preview_transactions": preview_df.withColumn(
                UNDECLARED_COLUMN, undeclared_map
            ),
            "preview_cards": preview(inputs.raw_cards, order_by=["id"]),
            "preview_holders": preview(inputs.raw_holders, order_by=["id"]),
            "preview_categories": preview(category_lookup, order_by=["mcc_code"]),
        },
        "quality": {
            "type_audit": profiling.type_audit(raw_tables),
            "missing_profile": profiling.missing_profile(transactions),
            "quality_summary": profiling.quality_summary(transactions),
        },
        "amounts": {
            "amount_stats": amounts.amount_stats(purchases),
            "amount_median_approx": approximate_quantiles(
                purchases, {"median_amount": 0.5}
            ),
            "amount_band_counts": amounts.amount_band_counts(purchases),
            "high_amount_share": amounts.high_amount_share(purchases),
        },
        "time": {
            "hourly_counts": timing.hourly_counts(purchases),
            "peak_hour": timing.peak_hour(purchases),
            "weekday_counts": timing.weekday_counts(purchases),
            "night_share": timing.night_share(purchases),
        },
        "categories": {
            "top_categories_by_volume": categories.top_categories_by_volume(
                mcc_activity, category_lookup
            ),
            "top_categories_by_amount": categories.top_categories_by_amount(
                mcc_activity, category_lookup
            ),
            "card_type_stats": cards.card_type_stats(card_activity, all_cards),
        },
        "errors": {
            "top_error_types": errors.top_error_types(purchases),
            "top_cards_by_error_rate": errors.top_cards_by_error_rate(
                errors.compute_card_error_rates(card_activity)
            ),
            "top_clients_by_error_rate": errors.top_clients_by_error_rate(
                errors.compute_client_error_rates(card_activity, all_cards)
            ),
            "credit_band_error_rates": errors.credit_band_error_rates(credit_errors),
            "credit_error_correlation": errors.credit_error_correlation(credit_errors),
        },
        "compromised_cards": {
            "compromised_card_count": cards.compromised_card_count(compromised),
            "top_compromised_cards": cards.top_compromised_cards(compromised),
        },
        "flags": {
            "busiest_card_days": indicators.busiest_card_days(card_days),
            "busiest_cards": indicators.busiest_cards(totals),
            "suspicious_counts": rules.suspicious_counts(flagged),
            "top_suspicious_days": rules.top_suspicious_days(flagged),
            "top_suspicious_cards": rules.top_suspicious_cards(flagged),
        },
        "scores": {
            "risk_band_counts": scoring.risk_band_counts(scores),
            "high_risk_days": scoring.high_risk_days(scores),
        },
        "cohorts": {
            "cohort_comparison": cohorts.cohort_comparison(
                cohorts.card_cohorts(
                    cohorts.with_cohort(totals, flagged), all_cards, holders
                )
            ),
        },
    }


def union_reports(reports: Reports) -> DataFrame:
    """Union all reports, numbering each row and serializing its columns to JSON in ``record``.

    Combining the reports into one plan lets them run in parallel. Each is already a small summary
    or ranking, so its rows can be numbered in a single partition.
    """
    flattened_reports = [
        (section, name, report)
        for section, section_reports in reports.items()
        for name, report in section_reports.items()
    ]
    return union_all(
        report.coalesce(1).select(
            lit(section).alias("section"),
            lit(name).alias("report"),
            lit(report_number).alias("report_number"),
            (monotonically_increasing_id() + 1).alias("row_number"),
            to_json(struct("*"), {"ignoreNullFields": "false"}).alias("record"),
        )
        for report_number, (section, name, report) in enumerate(flattened_reports, 1)
    )
