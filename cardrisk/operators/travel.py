"""Impossible travel detection: cards used in two cities within an implausibly short time."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collate,
    explode,
    lag,
    lit,
    nvl2,
    struct,
    to_date,
    trim,
    upper,
    when,
)

from cardrisk.operators.cleaning import drop_missing_card_or_timestamp

ONLINE = "ONLINE"
DEFAULT_TRAVEL_TIME = timedelta(minutes=30)


def rapid_city_changes(
    purchases: DataFrame, max_gap: timedelta = DEFAULT_TRAVEL_TIME
) -> DataFrame:
    """Find timestamps at which a card changes city within ``max_gap`` of its previous use.

    Online purchases have no location and are skipped. City comparison ignores case, surrounding
    spaces and Unicode form, so spelling variants are not reported as travel. Two cities in the same
    second count as a change with a gap of zero, and the next use differs from at least one of them.

    The window is partitioned by card and day, with the end of the previous day replicated into each
    partition. A partition has at most one row per second, even for hot cards.
    """
    if max_gap > timedelta(days=1):
        raise ValueError("within must not exceed one day")
    city_sort_key = struct(_collate_city(col("city")).alias("place"), "city")
    card_events = (
        drop_missing_card_or_timestamp(purchases)
        .withColumn("city", upper(trim("merchant_city")))
        .filter(~col("city").isin("", ONLINE))
        .groupBy("card_id", "ts")
        .agg(
            F.min(city_sort_key).city.alias("first_city"),
            F.max(city_sort_key).city.alias("to_city"),
        )
    )
    event_day = to_date("ts")
    lookahead_day = to_date(col("ts") + lit(max_gap))
    card_day_window = Window.partitionBy("card_id", "day").orderBy("ts")
    lag_columns = {
        f"earlier_{n}": lag(n).over(card_day_window)
        for n in ("ts", "first_city", "to_city")
    }
    origins = [
        _city_if_different(n)
        for n in ("first_city", "earlier_to_city", "earlier_first_city")
    ]
    gap = col("ts") - nvl2(origins[0], col("ts"), col("earlier_ts"))
    return (
        card_events.withColumn(
            "day", explode(array_distinct(array(event_day, lookahead_day)))
        )
        .withColumns(lag_columns)
        .filter(col("day") == event_day)
        .withColumns({"from_city": coalesce(*origins), "gap_seconds": gap.cast("long")})
        .filter(col("gap_seconds") <= max_gap.total_seconds())
        .dropna(subset="from_city")
        .select("card_id", "ts", "from_city", "to_city", "gap_seconds")
    )


def _collate_city(city: Column) -> Column:
    return collate(city, "UNICODE_CI")


def _city_if_different(column_name: str) -> Column:
    """Return the city in ``column_name`` if it differs from ``to_city``, otherwise null.

    Comparing bytes first skips the slower collated comparison for identical strings.
    """
    city = col(column_name)
    to_city = col("to_city")
    return when(
        (city != to_city) & (_collate_city(city) != _collate_city(to_city)), city
    )
