"""Streaming jobs that process all available data in the transactions table and then stop.

Each job returns its output table. A rerun with the same ``output_dir`` processes only the files
added since the previous run. For continuously running jobs, see ``streaming.monitors``.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cardrisk.inputs import ParquetInputs
from cardrisk.models import features, supervised
from cardrisk.models.supervised import DEFAULT_CUTOFF
from cardrisk.operators.cleaning import split_by_date
from cardrisk.plans.terms import COMMON_CTES
from cardrisk.sources.workspace import resolve_output_folder
from cardrisk.streaming import monitors
from cardrisk.streaming.arrivals import read_table_as_stream


def stream_enriched_transactions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Enrich new purchases with category, card and cardholder data and append them to a dataset."""
    inputs = ParquetInputs(spark, data_dir)
    stream, job_dir = _get_source_and_output_dir(
        spark, data_dir, output_dir, "enriched_transactions"
    )
    return monitors.enriched_transactions(
        stream, job_dir, inputs.categories, inputs.cards, inputs.holders
    ).catch_up()


STREAM_ENRICHED_TRANSACTIONS_SQL = f"""{COMMON_CTES}
SELECT id, card_id, merchant_id, amount_value, ts, merchant_category, card_client_id, card_type,
       card_brand, card_on_dark_web, credit_score
FROM enriched
"""


def stream_compromised_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Emit one alert per purchase on a card found on the dark web, deduplicating redeliveries."""
    stream, job_dir = _get_source_and_output_dir(
        spark, data_dir, output_dir, "compromised_alerts"
    )
    return monitors.compromised_alerts(
        stream, job_dir, ParquetInputs(spark, data_dir).cards
    ).catch_up()


STREAM_COMPROMISED_ALERTS_SQL = f"""{COMMON_CTES}
SELECT DISTINCT id, card_id, card_client_id, ts, amount_value, merchant_id
FROM enriched WHERE card_on_dark_web = 'Yes'
"""


def stream_suspicious_days(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flag card-days as soon as a rule fires, without waiting for the day to end."""
    stream, job_dir = _get_source_and_output_dir(
        spark, data_dir, output_dir, "suspicious_days"
    )
    return monitors.suspicious_days(stream, job_dir).catch_up()


STREAM_SUSPICIOUS_DAYS_SQL = (
    f"{COMMON_CTES} SELECT * EXCLUDE (error_pct) FROM suspicious_days"
)


def stream_high_risk_days(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain a table of the card-days with a high or critical risk score."""
    stream, job_dir = _get_source_and_output_dir(
        spark, data_dir, output_dir, "high_risk_days"
    )
    return monitors.high_risk_days(stream, job_dir).catch_up()


STREAM_HIGH_RISK_DAYS_SQL = f"""{COMMON_CTES}
SELECT * EXCLUDE (error_pct, flagged), if(risk_score >= 50, 'critical', 'high') AS band
FROM scored_days WHERE risk_score >= 30
"""


def stream_card_totals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update each card's lifetime indicators."""
    stream, job_dir = _get_source_and_output_dir(
        spark, data_dir, output_dir, "card_totals"
    )
    return monitors.card_totals(stream, job_dir).catch_up()


STREAM_CARD_TOTALS_SQL = f"{COMMON_CTES} SELECT * FROM card_totals"


def stream_velocity_windows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flag 24-hour windows, sliding every six hours, that exceed the count or amount limit."""
    stream, job_dir = _get_source_and_output_dir(
        spark, data_dir, output_dir, "velocity_windows"
    )
    return monitors.velocity_windows(stream, job_dir).catch_up()


STREAM_VELOCITY_WINDOWS_SQL = f"""{COMMON_CTES}
SELECT card_id, day + to_hours(hour // 6 * 6 - hours_back) AS window_start, count(*) AS tx_count,
       sum(amount_value) AS total_amount
FROM (SELECT *, unnest([0, 6, 12, 18]) AS hours_back FROM traceable)
GROUP BY ALL HAVING tx_count > 10 OR total_amount > 1000
"""


def stream_hourly_quality(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Monitor hourly volume, invalid amounts, missing category codes and errors."""
    stream, job_dir = _get_source_and_output_dir(
        spark, data_dir, output_dir, "hourly_quality"
    )
    return monitors.hourly_quality(stream, job_dir).catch_up()


STREAM_HOURLY_QUALITY_SQL = f"""{COMMON_CTES}
SELECT date_trunc('hour', ts) AS hour_start, count(*) AS tx_count,
       count(*) FILTER (coalesce(amount_value, 0) <= 0) AS invalid_amount_count,
       count(*) FILTER (mcc IS NULL) AS missing_mcc_count,
       count(*) FILTER (errors <> '') AS error_count
FROM parsed GROUP BY ALL
"""


def stream_model_scores(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = DEFAULT_CUTOFF,
) -> DataFrame:
    """Score incoming transactions with a fraud model trained on data from before the cutoff.

    The model is trained and saved only on the first call, so scores are consistent across restarts.
    """
    inputs = ParquetInputs(spark, data_dir)
    stream, job_dir = _get_source_and_output_dir(
        spark, data_dir, output_dir, "model_scores"
    )
    card_features = features.build_card_features(inputs.cards, inputs.holders)
    store = supervised.ModelStore(spark, f"{job_dir}/models")
    model = store.latest()
    if model is None:
        train_df, _ = split_by_date(inputs.purchases, cutoff)
        examples = features.build_realtime_examples(
            train_df, inputs.categories, card_features, inputs.labels
        )
        training_set = supervised.LabelledExamples(examples, features.REALTIME_FEATURES)
        store.save(training_set.train(supervised.random_forest()))
        model = store.latest()
    job = monitors.model_scores(
        stream, job_dir, model, inputs.categories, card_features, since=cutoff
    )
    return job.catch_up()


def _get_source_and_output_dir(
    spark: SparkSession, data_dir: str, output_dir: str | None, name: str
) -> tuple[DataFrame, str]:
    """Return a job's source stream and its output subdirectory."""
    return (
        read_table_as_stream(spark, data_dir),
        f"{resolve_output_folder(spark, output_dir)}/{name}",
    )
