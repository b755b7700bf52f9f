"""Date and time arithmetic on timezone-naive (``timestamp_ntz``) timestamps.

Built-ins such as ``date_trunc``, ``date_format`` and ``unix_timestamp`` convert through the session
time zone, which shifts timestamps that fall in a DST gap. These helpers avoid that conversion.
"""

from pyspark.sql import Column
from pyspark.sql.functions import get, lit, pmod, to_date, trunc, weekday

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400

# Day names in the order of Spark's ``weekday``.
WEEKDAYS = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)


def _epoch() -> Column:
    return lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def to_seconds(ts: Column) -> Column:
    """Convert a timezone-naive timestamp to whole seconds since the epoch."""
    return (ts - _epoch()).cast("long")


def from_seconds(seconds: Column) -> Column:
    """Convert epoch seconds to a timezone-naive timestamp (the inverse of :func:`to_seconds`)."""
    return _epoch() + seconds.cast("interval second")


def round_down(seconds: Column, step: int) -> Column:
    """Floor ``seconds`` to a multiple of ``step``, including negative (pre-1970) values."""
    return seconds - pmod(seconds, lit(step))


def hour_start(ts: Column) -> Column:
    """Truncate a timestamp to the hour."""
    return from_seconds(round_down(to_seconds(ts), SECONDS_PER_HOUR))


def month_start(ts: Column) -> Column:
    """Return the first day of the calendar month."""
    return trunc(to_date(ts), "month")


def get_weekday_name(ts: Column) -> Column:
    """Return the full English weekday name."""
    return get(lit(list(WEEKDAYS)), weekday(to_date(ts)))
