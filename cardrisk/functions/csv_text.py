"""Expressions for parsing single CSV lines whose schema can vary by row."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    replace,
    split,
    when,
)

_UP_TO_CLOSING_QUOTE = r'(?:[^"]++|"")*+"(?=,|\z)'
_FIELD_AFTER_COMMA = f',("{_UP_TO_CLOSING_QUOTE}|[^,]*+)'
_WELL_QUOTED_FIELDS = rf'^(?:,(?:"{_UP_TO_CLOSING_QUOTE}|[^",]*+))++\z'


def split_fields(line: Column) -> Column:
    """Split a line into fields, preserving quotes. An unclosed quote is treated as a literal."""
    quote_aware = regexp_extract_all(concat(lit(","), line), lit(_FIELD_AFTER_COMMA), 1)
    return when(line.contains('"'), quote_aware).otherwise(split(line, ","))


def unquote_field(field: Column) -> Column:
    """Strip enclosing quotes and unescape inner ones. Empty fields become null."""
    is_quoted = field.startswith('"') & field.endswith('"') & (field != '"')
    unquoted = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return when(field.isin("", '""'), None).when(is_quoted, unquoted).otherwise(field)


def has_unbalanced_quotes(line: Column) -> Column:
    """Check whether the line contains an odd number of quotes."""
    return line.contains('"') & (regexp_count(line, lit('"')) % 2 == 1)


def is_well_quoted(line: Column) -> Column:
    """Check whether every quote either encloses a field or is doubled inside a quoted field."""
    return ~line.contains('"') | concat(lit(","), line).rlike(_WELL_QUOTED_FIELDS)
