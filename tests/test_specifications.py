"""Test that every job with a SQL specification matches the result of that query."""

import inspect

import pytest

from cardrisk.catalog import discover_table_jobs
from tests.comparison import assert_matches_sql, get_sql_specifications

parametrize_jobs = pytest.mark.parametrize(
    ("job", "sql"),
    [pytest.param(job, sql, id=job.__name__) for job, sql in get_sql_specifications()],
)


def test_every_sql_specification_has_a_job():
    modules = {inspect.getmodule(job) for job in discover_table_jobs().values()}
    sql_names = [
        name for module in modules for name in vars(module) if name.endswith("_SQL")
    ]
    assert len(sql_names) == len(get_sql_specifications())


@parametrize_jobs
def test_matches_sql_on_sample_tables_without_ansi_mode(
    spark, configure, medium_dir, job, sql
):
    configure("spark.sql.ansi.enabled", "false")
    assert_matches_sql(job(spark, medium_dir), sql, medium_dir)


@parametrize_jobs
@pytest.mark.usefixtures("no_broadcasts")
def test_matches_sql_on_edge_cases_without_broadcasts(spark, awkward_dir, job, sql):
    assert_matches_sql(job(spark, awkward_dir), sql, awkward_dir)


@parametrize_jobs
def test_matches_sql_on_empty_tables(spark, empty_dir, job, sql):
    assert_matches_sql(job(spark, empty_dir), sql, empty_dir)
