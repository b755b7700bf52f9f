"""Transaction ingestion, validation and cleaning."""

from pyspark.sql import DataFrame, SparkSession

from cardrisk.inputs import ParquetInputs
from cardrisk.operators import cleaning, intake
from cardrisk.operators.reshaping import union_all
from cardrisk.plans.terms import COMMON_CTES
from cardrisk.sources import datasets, schemas
from cardrisk.sources.csv_files import UNDECLARED_COLUMN, file_lines, parse_csv_files
from cardrisk.sources.datasets import save_dataset
from cardrisk.sources.workspace import ScratchSpace, materialize, resolve_output_folder


def load_transaction_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw CSV files with differing headers into one typed DataFrame, dropping no rows."""
    return parse_csv_files(
        ParquetInputs(spark, data_dir).transaction_files, schemas.TRANSACTIONS
    )


def transaction_intake(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Add valid new records from the source files to the history and return a per-file summary.

    ``transaction_history`` and ``quarantine`` are overwritten in the output directory, so an
    interrupted run is safe to retry. All other lines are quarantined verbatim, each with its
    outcome and its ``position`` among the file's non-empty lines after the header.
    """
    tables = ParquetInputs(spark, data_dir)
    output_folder = resolve_output_folder(spark, output_dir)
    lines = file_lines(tables.transaction_files, schemas.TRANSACTIONS).drop(
        UNDECLARED_COLUMN
    )
    with ScratchSpace() as scratch:
        validated = intake.validate_lines(lines, tables.transactions, scratch)
        is_accepted = validated.outcome == intake.ACCEPTED
        position = validated.line_number
        accepted = validated.filter(is_accepted).select(tables.transactions.columns)
        rejected = validated.filter(~is_accepted).withColumn("position", position)
        rejected = rejected.select("file_name", "position", "outcome", "line")
        save_dataset(rejected, output_folder, datasets.QUARANTINE)
        save_dataset(
            tables.transactions.union(accepted),
            output_folder,
            datasets.TRANSACTION_HISTORY,
        )
        outcomes_with_all_files = union_all(
            [validated, tables.transaction_files.select("file_name")]
        )
        return materialize(
            intake.intake_account(outcomes_with_all_files), "intake-account"
        )


def delivered_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each source file column for missing values, currency strings and malformed codes."""
    files = ParquetInputs(spark, data_dir).transaction_files
    return intake.profile_source_columns(file_lines(files, schemas.TRANSACTIONS))


def clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return positive-amount transactions with the parsed amount and date/time columns."""
    return ParquetInputs(spark, data_dir).purchases


CLEAN_TRANSACTIONS_SQL = f"{COMMON_CTES} SELECT * FROM cleaned"


def invalid_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transactions excluded from analysis: refunds and zero or unparseable amounts."""
    return cleaning.filter_invalid_transactions(
        ParquetInputs(spark, data_dir).transactions
    )


INVALID_TRANSACTIONS_SQL = f"""{COMMON_CTES}
SELECT * EXCLUDE (ts) FROM parsed WHERE amount_value IS NULL OR amount_value <= 0
"""
