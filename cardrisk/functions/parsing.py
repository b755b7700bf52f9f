"""Parsers for string columns in card system exports. Malformed values become null."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    lit,
    replace,
    split,
    transform,
    trim,
    when,
)

MONEY_TYPE = "decimal(18,2)"
MONEY_TOTAL_TYPE = "decimal(28,2)"

# Spark's casts accept more than the export format allows (tabs, non-ASCII digits, ISO timestamps,
# zone offsets), so each value is validated against a regex before casting.
_PLAIN_MONEY_PATTERN = r"^[0-9$,. +-]++\z"
_SCIENTIFIC_NOTATION_PATTERN = r"^ *+[+-]?(?:\d++\.?\d*+|\.\d++)[eE][+-]?\d++ *+\z"
_TIMESTAMP_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"


def parse_money(text: Column) -> Column:
    """Parse an amount such as ``$1,200.50`` or ``-$7.64``, rounding half-up to cents."""
    text = text.cast("string")
    number = replace(replace(text, lit("$")), lit(","))
    # Decimal rounding is very slow for huge exponents, so check the magnitude as a double first.
    magnitude = F.abs(number.try_cast("double"))
    parsed_scientific = when(magnitude < 1e-3, lit(0).cast(MONEY_TYPE)).when(
        magnitude < 1e17, number.try_cast(MONEY_TYPE)
    )
    return when(text.rlike(_PLAIN_MONEY_PATTERN), number.try_cast(MONEY_TYPE)).when(
        number.rlike(_SCIENTIFIC_NOTATION_PATTERN), parsed_scientific
    )


def parse_time(text: Column) -> Column:
    """Parse strict ``yyyy-MM-dd HH:mm:ss`` text as a timezone-naive timestamp."""
    text = text.cast("string")
    return when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def split_error_kinds(errors: Column) -> Column:
    """Split a comma-separated string into distinct, trimmed, non-empty error types."""
    error_types = transform(split(errors, ","), lambda error: trim(error))
    return array_distinct(array_remove(error_types, ""))
