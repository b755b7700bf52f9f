"""Velocity checks that apply the detection rules to sliding 24-hour windows."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    count,
    count_if,
    explode,
    inline,
    lag,
    lead,
    lit,
    struct,
    when,
    zeroifnull,
)

from cardrisk.functions.clock import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    from_seconds,
    round_down,
    to_seconds,
)
from cardrisk.functions.parsing import MONEY_TOTAL_TYPE
from cardrisk.functions.risk import is_flagged, build_rule_conditions
from cardrisk.operators.cleaning import drop_missing_card_or_timestamp
from cardrisk.operators.ranking import top_n
from cardrisk.operators.reshaping import union_all
from cardrisk.settings import DEFAULT_LIMITS, RuleLimits

HOT_KEY_THRESHOLD = 10_000

_MAX_HOT_CARDS = 10_000
_WINDOW_SECONDS = SECONDS_PER_DAY
_PERIOD_SECONDS = 2 * SECONDS_PER_DAY


def velocity_windows(
    purchases: DataFrame, limits: RuleLimits = DEFAULT_LIMITS, slide_hours: int = 6
) -> DataFrame:
    """Return the 24-hour windows in which a card exceeds the count or amount limit.

    Windows start at midnight and every ``slide_hours`` after it. Windows starting on the same day
    are aggregated in one group, so a purchase belongs to at most two groups regardless of overlap.
    In streaming, this needs less than half the state of one group per window.
    """
    time, midnight = col("time"), col("midnight")
    offsets = range(0, SECONDS_PER_DAY, slide_hours * SECONDS_PER_HOUR)

    def aggregate_window(offset: int) -> Column:
        in_window = (time - midnight).between(offset, offset + _WINDOW_SECONDS - 1)
        return struct(
            from_seconds(midnight + offset).alias("window_start"),
            count_if(in_window).alias("tx_count"),
            F.sum(when(in_window, col("amount_value"))).alias("total_amount"),
        )

    rules = build_rule_conditions(limits)
    return (
        _with_epoch_seconds(purchases)
        .withColumn(
            "midnight", _explode_periods(time - offsets[-1], time, SECONDS_PER_DAY)
        )
        .groupBy("card_id", "midnight")
        .agg(array(*map(aggregate_window, offsets)).alias("windows"))
        .select("card_id", inline("windows"))
        .filter(rules["count"] | rules["amount"])
    )


def rolling_24h_velocity(
    purchases: DataFrame, limits: RuleLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Return the timestamps at which a card's trailing 24-hour metrics trigger a rule."""
    return trailing_24h_metrics(purchases).filter(is_flagged(limits))


def trailing_24h_metrics(
    purchases: DataFrame, busy_rows: int = HOT_KEY_THRESHOLD
) -> DataFrame:
    """Compute count, total and distinct cities over ``(ts - 24 hours, ts]`` per card and timestamp.

    Purchases of regular cards are shuffled once, by card. Cards with more than ``busy_rows``
    purchases are pre-aggregated per second and partitioned into two-day periods, with the previous
    day replicated into each, so no single card can cause an oversized task. The threshold only
    affects partition balance, never the result.
    """
    events = _with_epoch_seconds(purchases)
    time = col("time")
    is_hot = col("card_id").isin(_find_hot_cards(purchases, busy_rows))
    regular_events = events.filter(~is_hot).withColumn("payments", lit(1))
    hot_events = _preaggregate_purchases(events.filter(is_hot))
    hot_periods = hot_events.withColumn(
        "period", _explode_periods(time, time + _WINDOW_SECONDS, _PERIOD_SECONDS)
    )
    metric_dfs = [
        _with_trailing_metrics(regular_events, ["card_id"]),
        _with_trailing_metrics(hot_periods, ["card_id", "period"]).filter(
            time >= col("period")
        ),
    ]
    return union_all(metric_dfs).select(
        "card_id",
        from_seconds(time).alias("ts"),
        "tx_count",
        "total_amount",
        "city_count",
    )


def _find_hot_cards(purchases: DataFrame, busy_rows: int) -> list[int]:
    """Return the ids of the top ``_MAX_HOT_CARDS`` cards with more than ``busy_rows`` purchases.

    Any card excluded by the cap accounts for less than 0.01% of all purchases.
    """
    counts = purchases.filter(col("card_id").isNotNull()).groupBy("card_id").count()
    hot_cards = top_n(
        counts.filter(col("count") > busy_rows), _MAX_HOT_CARDS, "count", ["card_id"]
    )
    return [card.card_id for card in hot_cards.collect()]


def _preaggregate_purchases(events: DataFrame) -> DataFrame:
    """Reduce each card's purchases to per-second totals and first and last visits per city and day.

    Any 24-hour window containing an intermediate visit also contains the first or the last, so
    distinct city counts are preserved.
    """
    is_per_second = col("day").isNull()
    first_time = col("first")
    last_time = col("last")
    grouping_sets = [["card_id", "time"], ["card_id", "day", "merchant_city"]]
    return (
        events.withColumn("day", round_down(col("time"), SECONDS_PER_DAY))
        .groupingSets(grouping_sets, "card_id", "time", "day", "merchant_city")
        .agg(
            count("*").alias("payments"),
            F.sum("amount_value").alias("amount_value"),
            F.min("time").alias("first"),
            F.max("time").alias("last"),
        )
        .select(
            "card_id",
            "merchant_city",
            explode(array_distinct(array(first_time, last_time))).alias("time"),
            when(is_per_second, col("payments")).alias("payments"),
            when(is_per_second, col("amount_value")).alias("amount_value"),
        )
    )


def _with_trailing_metrics(events: DataFrame, keys: list[str]) -> DataFrame:
    """Return one row per group and timestamp with its trailing 24-hour metrics.

    A sliding frame would rescan the last day for every row. Instead, each metric is a running sum
    minus the running sum 24 hours earlier, which takes linear time.
    """
    time_window = Window.partitionBy(keys).orderBy("time")
    expired_window = time_window.rangeBetween(
        Window.unboundedPreceding, -_WINDOW_SECONDS
    )

    def trailing_sum(added_col: str, removed_col: str) -> Column:
        return F.sum(added_col).over(time_window) - zeroifnull(
            F.sum(removed_col).over(expired_window)
        )

    metrics = {
        "tx_count": trailing_sum("payments", "payments"),
        "total_amount": trailing_sum("amount_value", "amount_value").cast(
            MONEY_TOTAL_TYPE
        ),
        "city_count": trailing_sum("arrivals", "departures"),
        "next_time": lead("time").over(time_window),
    }
    # Both sorts share one shuffle. Without an explicit partition count, Spark would coalesce
    # partitions based on their compressed size.
    num_partitions = int(events.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sessionized = _mark_city_sessions(events.repartition(num_partitions, *keys), keys)
    return sessionized.withColumns(metrics).filter("next_time IS DISTINCT FROM time")


def _mark_city_sessions(events: DataFrame, keys: list[str]) -> DataFrame:
    """Flag the start and end of each session, a run of visits to a city less than 24 hours apart.

    A city is counted from the session start until 24 hours after its end. The next session cannot
    start before then, so a city is never double-counted.
    """
    time = col("time")
    city_window = Window.partitionBy(*keys, "merchant_city").orderBy("time")

    def is_session_boundary(adjacent_time: Column) -> Column:
        has_gap = coalesce(
            F.abs(adjacent_time.over(city_window) - time) >= _WINDOW_SECONDS, lit(True)
        )
        return (col("merchant_city").isNotNull() & has_gap).cast("int")

    flags = {
        "arrivals": is_session_boundary(lag(time)),
        "departures": is_session_boundary(lead(time)),
    }
    return events.withColumns(flags)


def _with_epoch_seconds(purchases: DataFrame) -> DataFrame:
    return drop_missing_card_or_timestamp(purchases).withColumn(
        "time", to_seconds(col("ts"))
    )


def _explode_periods(
    start_time: Column, end_time: Column, period_seconds: int
) -> Column:
    """Emit a row with the period start of each timestamp, or a single row if they share a period."""
    first_period = round_down(start_time, period_seconds)
    last_period = round_down(end_time, period_seconds)
    return explode(
        when(first_period == last_period, array(last_period)).otherwise(
            array(first_period, last_period)
        )
    )
