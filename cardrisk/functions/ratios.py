"""Means and percentages, rounded half-up to two decimal places without floating-point error.

Rankings and alerts compare rounded values, so ties must round deterministically:
23 of 160 is 14.38%, even though floating-point arithmetic gives just under 14.375.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, stddev_samp, when


def percentage(part: Column, whole: Column) -> Column:
    """Return the count ``part`` as a percentage of ``whole``, or null if ``whole`` is zero."""
    hundredths = call_function("div", part.cast("long") * 20_000 + whole, whole * 2)
    return when(whole > 0, hundredths / 100.0)


def ratio(total: Column, count: Column) -> Column:
    """Divide a total with at most two decimal places by a count; return null if the count is zero.

    Ties round away from zero.
    """
    total = total.cast("decimal(30,2)")
    count = count.cast("long")
    numerator = F.abs(total) * 200 + count
    denominator = count * 2
    hundredths = ((numerator - numerator % denominator) / denominator).cast(
        "decimal(31,0)"
    )
    signed = when(total < 0, -hundredths).otherwise(hundredths)
    return when(count > 0, (signed / 100).cast("double"))


def rounded_mean(value: Column) -> Column:
    """Aggregate a group's non-null integers or two-place decimals into a rounded mean."""
    return ratio(F.sum(value), F.count(value))


def sample_stddev(value: Column) -> Column:
    """Return a group's unrounded sample standard deviation, exactly zero for constant values."""
    is_constant = (F.count(value) > 1) & (F.min(value) == F.max(value))
    return when(is_constant, 0.0).otherwise(stddev_samp(value))
