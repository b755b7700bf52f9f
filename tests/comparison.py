"""Assertions and comparison helpers for job results."""

import inspect
import io
import re
from collections.abc import Callable
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import pandas as pd
import pytest
from pyspark.sql import DataFrame

from cardrisk.catalog import discover_table_jobs
from tests.samples import SCHEMAS


def get_sql_specifications() -> list[tuple[Callable, str]]:
    """Return ``(job, sql)`` for each job with a reference SQL query in its module."""
    specs = []
    for name, job in discover_table_jobs().items():
        constant_name = f"{name.removeprefix('export_').upper()}_SQL"
        if sql := getattr(inspect.getmodule(job), constant_name, None):
            specs.append((job, sql))
    return specs


def run_sql(sql: str, data_dir: str | Path) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query on the tables in ``data_dir`` and return its column names and rows."""
    with duckdb.connect() as conn:
        for table in SCHEMAS:
            path = Path(data_dir, f"{table}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            conn.execute(
                f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{files}')"
            )
        result = conn.execute(sql)
        return [column[0] for column in result.description], result.fetchall()


def has_order_by(sql: str) -> bool:
    """Return whether a query ends with an ``ORDER BY`` clause."""
    return bool(re.search(r"\nORDER BY .*\s*$", sql))


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect the rows as plain tuples."""
    return [tuple(row) for row in df.collect()]


def assert_same_rows(
    actual: list[tuple], expected: list[tuple], ordered: bool = False
) -> None:
    """Assert that the rows match, including duplicates, with a rounding tolerance for floats."""
    if not ordered:
        actual = sorted(actual, key=_row_sort_key)
        expected = sorted(expected, key=_row_sort_key)
    for actual_row, expected_row in zip(actual, expected, strict=False):
        if actual_row != expected_row:
            assert actual_row == tuple(
                _approx_if_float(value) for value in expected_row
            )
    assert len(actual) == len(expected)


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str | Path) -> None:
    """Assert that the columns and rows match the query's, in order if it has an ``ORDER BY``."""
    columns, expected = run_sql(sql, data_dir)
    assert result.columns == columns
    assert_same_rows(collect_rows(result), expected, has_order_by(sql))


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain()
    return buffer.getvalue()


def roc_area(scores_and_labels: list[tuple[float, bool]]) -> float:
    """Compute ROC AUC: the probability that a positive outscores a negative, ties counting half."""
    examples = pd.DataFrame(scores_and_labels, columns=["score", "positive"])
    n_positive = examples.positive.sum()
    n_negative = (~examples.positive).sum()
    rank_sum = examples.score.rank()[examples.positive].sum()
    return (rank_sum - n_positive * (n_positive + 1) / 2) / (n_positive * n_negative)


def _row_sort_key(row: tuple) -> tuple:
    exact_values = [value for value in row if not isinstance(value, float | None)]
    return [value is None for value in row], exact_values


def _approx_if_float(value):
    return (
        pytest.approx(value, rel=1e-9, abs=1e-12) if isinstance(value, float) else value
    )
