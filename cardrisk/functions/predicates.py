"""Null-safe column predicates. A null input yields true or false, never null."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit

from cardrisk.settings import NIGHT_HOURS

# Error types that indicate incorrectly entered credentials.
CREDENTIAL_ERRORS = ("Bad PIN", "Bad CVV")


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with logical OR."""
    return reduce(operator.or_, conditions)


def is_missing(value: Column) -> Column:
    """Check for null or empty values. Whitespace and placeholders like ``n/a`` count as present."""
    return value.isNull() | (value.cast("string") == "")


def has_error(errors: Column) -> Column:
    """Check for a non-empty terminal error string. Whitespace alone counts as an error."""
    return ~is_missing(errors)


def is_credential_error(errors: Column) -> Column:
    """Check whether the error string reports an incorrect PIN or CVV."""
    return errors.isNotNull() & any_of(
        errors.contains(error) for error in CREDENTIAL_ERRORS
    )


def is_invalid_amount(amount: Column) -> Column:
    """Check whether the amount is negative (a refund), zero or null (unparseable)."""
    return coalesce(amount <= 0, lit(True))


def is_float_formatted_code(text: Column) -> Column:
    """Check whether a code was coerced to a float, such as postal code 00937 stored as 937.0."""
    return text.isNotNull() & text.endswith(".0") & text.rlike(r"^[0-9]++\.0\z")


def is_night(hour: Column, hours: tuple[int, int] = NIGHT_HOURS) -> Column:
    """Check whether the hour is in ``[start, end)``. Ranges like ``(22, 6)`` wrap past midnight."""
    start, end = hours
    after_start = hour >= start
    before_end = hour < end
    in_range = after_start & before_end if start <= end else after_start | before_end
    return hour.isNotNull() & in_range


def is_on_dark_web(flag: Column) -> Column:
    """Check whether the card's dark web flag is exactly ``Yes``."""
    return flag.eqNullSafe("Yes")
