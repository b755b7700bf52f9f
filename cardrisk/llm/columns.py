"""Column expressions shared across operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    explode,
    lit,
    regexp_extract_all,
    struct,
    transform,
)

WHITESPACE = " \t\n\x0b\x0c\r"
WHITESPACE_CHAR_CLASS = r"\x20\x09-\x0D"


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce("text", lit(""))


def words(text: Column) -> Column:
    """Split text into words on ASCII whitespace, preserving order."""
    return regexp_extract_all(text, lit(f"[^{WHITESPACE_CHAR_CLASS}]+"), 0)


def let(body: Callable[..., Column], *values: Column) -> Column:
    """Return ``body(*values)``, evaluating each value only once per row.

    Spark would otherwise re-evaluate a value for every array element in a lambda that uses it.
    """
    names = [f"value_{index}" for index in range(len(values))]
    bindings = struct(
        *[value.alias(name) for value, name in zip(values, names, strict=True)]
    )
    return transform(array(bindings), lambda row: body(*[row[name] for name in names]))[
        0
    ]


def unique_column_name(df: DataFrame, candidate: str) -> str:
    """Return a temporary column name that does not collide with any existing column."""
    existing_names = {name.lower() for name in df.columns}
    while candidate.lower() in existing_names:
        candidate += "_"
    return candidate


def row_struct() -> Column:
    """Pack all columns into a ``row`` struct to avoid collisions with temporary join columns."""
    return struct("*").alias("row")


def with_optimizer_barrier(df: DataFrame, column_name: str) -> DataFrame:
    """Add an optimizer barrier so a Python UDF can safely read the column. Data is unchanged.

    Spark would otherwise inline the column's expression in the UDF call, where nested lambdas fail.
    """
    return df.withColumn(column_name, explode(array(column_name)))
