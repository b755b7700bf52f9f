"""Fraud analytics for payment-card transactions."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from dataclasses import fields
from decimal import Decimal, InvalidOperation

from pyspark.sql import DataFrame, SparkSession

from cardrisk.catalog import discover_table_jobs
from cardrisk.inputs import RawExportInputs
from cardrisk.operators.cleaning import RepeatedKeyError
from cardrisk.plans.analysis import run_analysis, run_complete_analysis
from cardrisk.plans.report_set import build_reports, run_report_set
from cardrisk.settings import ExportLayout, RuleLimits, ScoreWeights
from cardrisk.sources import schemas
from cardrisk.sources.csv_files import read_csv
from cardrisk.sources.datasets import save_dataset
from cardrisk.sources.versioned import open_table
from cardrisk.streaming.refresh import RiskScoreStore

_EXPORT_SETTINGS = (RuleLimits, ScoreWeights, ExportLayout)
_MAX_DISPLAY_ROWS = 40


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command. The master and all other Spark settings come from the launcher."""
    arguments = _build_parser().parse_args(argv)
    try:
        arguments.command(arguments)
    except RepeatedKeyError as error:
        raise SystemExit(f"cardrisk: {error}") from error


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="cardrisk", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, *settings_types: type
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        for settings_type in settings_types:
            _add_options(subparser, settings_type)
        return subparser

    run = add_command("run", _run, *_EXPORT_SETTINGS)
    run.add_argument(
        "input_dir", help="folder with the three CSV datasets and the JSON lookup"
    )
    run.add_argument("output_dir")
    run.add_argument("--reports", action="store_true", help="also save every report")

    report = add_command("report", _report, *_EXPORT_SETTINGS)
    report.add_argument(
        "input_dir", help="folder with the three CSV datasets and the JSON lookup"
    )
    report.add_argument(
        "--output-dir", help="save the reports there instead of printing them"
    )

    add_command("list", _list)

    job = add_command("job", _job)
    job.add_argument(
        "name", choices=sorted(discover_table_jobs()), metavar="name", help="see 'list'"
    )
    job.add_argument("data_dir", help="folder with the Parquet tables")
    job.add_argument(
        "--output-dir", help="where to save the result and any state to resume from"
    )

    refresh = add_command("refresh", _refresh, ScoreWeights)
    refresh.add_argument("store_dir", help="folder of the stored scores")
    refresh.add_argument("name", help="unique name of the delivery")
    refresh.add_argument("path", help="the delivery's file or folder")
    refresh.add_argument("--format", choices=["parquet", "csv"], default="parquet")

    compact = add_command("compact", _compact)
    compact.add_argument(
        "table_dir", help="the 'table' folder of a stream or of stored scores"
    )
    return parser


def _add_options(parser: argparse.ArgumentParser, cls: type) -> None:
    """Add a CLI option for each field of a settings dataclass."""
    group = parser.add_argument_group(cls.__name__, inspect.getdoc(cls))
    kwargs_by_type = {
        int: {"type": int, "metavar": "N"},
        int | Decimal: {"type": _amount, "metavar": "AMOUNT"},
        str: {"metavar": "NAME"},
        bool: {"action": argparse.BooleanOptionalAction},
    }
    for field in fields(cls):
        flag = f"--{field.name.replace('_', '-')}"
        group.add_argument(
            flag,
            default=field.default,
            help="default: %(default)s",
            **kwargs_by_type[field.type],
        )


def _amount(text: str) -> Decimal:
    try:
        return Decimal(text)
    except InvalidOperation:
        raise argparse.ArgumentTypeError(f"{text!r} is not a number") from None


def _build_settings(arguments: argparse.Namespace, cls: type):
    return cls(**{field.name: getattr(arguments, field.name) for field in fields(cls)})


def _get_spark_session() -> SparkSession:
    # DataFrame debugging records every column's Python call site, which slows plan construction.
    builder = SparkSession.builder.config(
        "spark.python.sql.dataFrameDebugging.enabled", False
    )
    return builder.appName("cardrisk").getOrCreate()


def _show(df: DataFrame) -> None:
    df.show(_MAX_DISPLAY_ROWS, truncate=100)


def _run(arguments: argparse.Namespace) -> None:
    """Enrich, score and flag an export, and save the four datasets."""
    spark = _get_spark_session()
    limits, weights, layout = [
        _build_settings(arguments, cls) for cls in _EXPORT_SETTINGS
    ]
    if arguments.reports:
        inputs = RawExportInputs(spark, arguments.input_dir, layout)
        _show(run_complete_analysis(inputs, arguments.output_dir, limits, weights))
    else:
        paths = arguments.input_dir, arguments.output_dir
        _show(run_analysis(spark, *paths, limits, weights, layout))


def _report(arguments: argparse.Namespace) -> None:
    """Generate all reports for an export."""
    spark = _get_spark_session()
    limits, weights, layout = [
        _build_settings(arguments, cls) for cls in _EXPORT_SETTINGS
    ]
    if arguments.output_dir:
        run_report_set(
            spark, arguments.input_dir, arguments.output_dir, limits, weights, layout
        )
        return
    inputs = RawExportInputs(spark, arguments.input_dir, layout)
    for section, reports in build_reports(inputs, limits, weights).items():
        for name, report_df in reports.items():
            print(f"{section}: {name}")
            _show(report_df)


def _list(arguments: argparse.Namespace) -> None:
    """List the jobs that run on Parquet tables."""
    for name, job in discover_table_jobs().items():
        print(f"{name:34}{inspect.getdoc(job).splitlines()[0]}")


def _job(arguments: argparse.Namespace) -> None:
    """Run a job on Parquet tables and show the first rows of its result."""
    job = discover_table_jobs()[arguments.name]
    if "output_dir" in inspect.signature(job).parameters:
        result_df = job(
            _get_spark_session(), arguments.data_dir, output_dir=arguments.output_dir
        )
    else:
        result_df = job(_get_spark_session(), arguments.data_dir)
        if arguments.output_dir:
            result_df = save_dataset(result_df, arguments.output_dir, arguments.name)
    _show(result_df)


def _refresh(arguments: argparse.Namespace) -> None:
    """Apply a batch of transactions to the stored risk scores."""
    spark = _get_spark_session()
    if arguments.format == "csv":
        batch_df = read_csv(
            spark, arguments.path, schemas.TRANSACTIONS, required=["amount"]
        )
    else:
        batch_df = spark.read.schema(schemas.TRANSACTIONS).parquet(arguments.path)
    store = RiskScoreStore(
        spark, arguments.store_dir, _build_settings(arguments, ScoreWeights)
    )
    store.apply(arguments.name, batch_df)


def _compact(arguments: argparse.Namespace) -> None:
    """Compact a versioned table and print the directories that can then be deleted."""
    for path in open_table(_get_spark_session(), arguments.table_dir).compact():
        print(path)
