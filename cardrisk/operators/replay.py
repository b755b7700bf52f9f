"""Point-in-time indicators for each purchase, and simulation of score-based card blocking.

No window partition holds the full history of a hot card or merchant: the block simulation uses
per-second aggregates, and the indicators partition hot keys by hour. Running distinct city counts
are computed by flagging the first occurrence of each city.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    explode,
    first,
    greatest,
    lag,
    lit,
    min_by,
    pmod,
    rank,
    sqrt,
    try_divide,
    when,
    xxhash64,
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
from cardrisk.functions.predicates import has_error, is_night
from cardrisk.functions.risk import risk_score
from cardrisk.operators.cleaning import drop_missing_card_or_timestamp
from cardrisk.operators.indicators import DAILY_METRICS
from cardrisk.operators.joins import KeyCounts, lookup_join
from cardrisk.operators.reshaping import union_all
from cardrisk.operators.running_sums import with_prior_sums
from cardrisk.settings import CRITICAL_RISK_SCORE, DEFAULT_WEIGHTS, ScoreWeights
from cardrisk.sources.workspace import ScratchSpace, materialize

BUSY_ROWS = 200_000

_BUCKETS_PER_BUSY_ROWS = 10


class _HotKeyAggregates(NamedTuple):
    """Purchase aggregates for hot keys. A city's ``period`` is the hour of the card's first visit."""

    merchant_hours: DataFrame
    card_hours: DataFrame
    card_cities: DataFrame


def simulate_card_blocks(
    purchases: DataFrame,
    labels: DataFrame,
    weights: ScoreWeights = DEFAULT_WEIGHTS,
    min_score: int = CRITICAL_RISK_SCORE,
) -> DataFrame:
    """Simulate blocking each card the first time its running daily score reaches ``min_score``.

    Returns the block time and the later spending it would have prevented, split by fraud label.
    """
    with ScratchSpace() as scratch:
        facts = scratch.materialize(
            _build_purchase_facts(purchases).drop("merchant_id"), "purchase-facts"
        )
        blocks = scratch.materialize(
            _find_first_threshold_crossings(facts, weights, min_score), "blocks"
        )
        return materialize(
            _aggregate_blocked_spending(facts, blocks, labels), "block-replay"
        )


def point_in_time_indicators(
    purchases: DataFrame, busy_rows: int = BUSY_ROWS
) -> DataFrame:
    """Compute card and merchant indicators per transaction id from strictly earlier purchases.

    Purchases are shuffled once to deduplicate, once by merchant and once by card. Keys with more
    than ``busy_rows`` rows are partitioned by hour, and each hour is seeded with the totals of all
    earlier hours. The threshold only affects partition balance, never the result.
    """
    deduplicated = _build_purchase_facts(purchases).drop("midnight").distinct()
    observation = Observation()
    facts = materialize(
        deduplicated.observe(observation, count("*").alias("rows")), "purchase-facts"
    )
    with ScratchSpace() as scratch:
        candidates = _filter_hot_key_candidates(
            facts, observation.get["rows"], busy_rows
        )
        candidates = scratch.materialize(candidates, "possibly-busy")
        hot_merchants, hot_cards = _find_hot_keys(candidates, busy_rows)
        aggregates = _aggregate_hot_keys(candidates, hot_merchants, hot_cards)
    return _with_card_history(
        _with_merchant_risk(facts, hot_merchants, aggregates), hot_cards, aggregates
    ).select(
        "id",
        "card_id",
        from_seconds(col("time")).alias("ts"),
        "day_tx_count",
        "city_count",
        "night_count",
        "error_share",
        "stddev_amount",
        "streak_days",
        "merchant_risk",
    )


def _build_purchase_facts(purchases: DataFrame) -> DataFrame:
    epoch_seconds = to_seconds(col("ts"))
    return drop_missing_card_or_timestamp(purchases).select(
        "id",
        "card_id",
        "merchant_id",
        "merchant_city",
        "amount_value",
        epoch_seconds.alias("time"),
        round_down(epoch_seconds, SECONDS_PER_DAY).alias("midnight"),
        has_error(col("errors")).alias("failed"),
        is_night(col("hour")).alias("at_night"),
    )


def _aggregate_card_seconds(facts: DataFrame, cities_within: list[str]) -> DataFrame:
    """Aggregate ``DAILY_METRICS`` per card and second.

    A city is counted only at its first occurrence in each ``cities_within`` group.
    """
    first_visits = (
        facts.dropna(subset="merchant_city")
        .groupBy(*cities_within, "merchant_city")
        .agg(F.min("time").alias("time"))
        .withColumn("midnight", round_down(col("time"), SECONDS_PER_DAY))
    )
    return (
        union_all([facts.drop("merchant_city"), first_visits])
        .groupBy("card_id", "midnight", "time")
        .agg(
            count("amount_value").alias("tx_count"),
            F.sum("amount_value").alias("total_amount"),
            count("merchant_city").alias("city_count"),
            count_if("at_night").alias("night_count"),
            count_if("failed").alias("error_count"),
        )
    )


def _find_first_threshold_crossings(
    facts: DataFrame, weights: ScoreWeights, min_score: int
) -> DataFrame:
    card_day_window = Window.partitionBy("card_id", "midnight").orderBy("time")
    return (
        _aggregate_card_seconds(facts, cities_within=["card_id", "midnight"])
        .withColumns(
            {metric: F.sum(metric).over(card_day_window) for metric in DAILY_METRICS}
        )
        .withColumn("risk_score", risk_score(weights))
        .filter(col("risk_score") >= min_score)
        .groupBy(col("card_id").alias("blocked_card"))
        .agg(
            F.min("time").alias("block_time"),
            min_by("risk_score", "time").alias("risk_score"),
        )
    )


def _aggregate_blocked_spending(
    facts: DataFrame, blocks: DataFrame, labels: DataFrame
) -> DataFrame:
    blocked = lookup_join(facts, blocks, {"card_id": "blocked_card"}, "inner")
    # Keep the purchases that triggered the block so cards with no later purchases still get a row.
    blocked = blocked.filter(col("time") >= col("block_time"))
    is_after_block = col("time") > col("block_time")

    def sum_blocked_amount(condition: Column | bool) -> Column:
        amount = when(is_after_block & condition, col("amount_value"))
        return zeroifnull(F.sum(amount)).cast(MONEY_TOTAL_TYPE)

    return (
        lookup_join(blocked, labels.dropna(), {"id": "transaction_id"})
        .groupBy(
            "card_id", from_seconds(col("block_time")).alias("block_ts"), "risk_score"
        )
        .agg(
            count_if(is_after_block).alias("stopped_count"),
            sum_blocked_amount(True).alias("stopped_amount"),
            sum_blocked_amount(col("is_fraud")).alias("fraud_amount"),
            sum_blocked_amount(~col("is_fraud")).alias("honest_amount"),
        )
    )


def _filter_hot_key_candidates(
    facts: DataFrame, row_count: int, busy_rows: int
) -> DataFrame:
    """Keep purchases whose merchant or card may be a hot key, and null out keys that cannot be.

    Counting by hash bucket shuffles far less than counting by key. A bucket has at least as many
    purchases as any of its keys, so no hot key is missed.
    """
    keys = ["merchant_id", "card_id"]
    bucket_count = 1 + _BUCKETS_PER_BUSY_ROWS * row_count // max(1, busy_rows)
    buckets = {key: pmod(xxhash64(lit(key), key), lit(bucket_count)) for key in keys}
    by_bucket = facts.select(explode(array(*buckets.values())).alias("bucket")).groupBy(
        "bucket"
    )
    hot_buckets = [
        row.bucket
        for row in by_bucket.count().filter(col("count") > busy_rows).collect()
    ]
    candidate_keys = {
        key: when(bucket.isin(hot_buckets), col(key)) for key, bucket in buckets.items()
    }
    return facts.withColumns(candidate_keys).dropna(how="all", subset=keys)


def _find_hot_keys(facts: DataFrame, busy_rows: int) -> tuple[DataFrame, DataFrame]:
    """Return the hot merchants, and the hot cards with an amount from their earliest timestamp.

    Each result has at most one key per ``busy_rows`` purchases, so it is small enough to broadcast.
    """
    is_card = col("is_card")
    key = when(is_card, col("card_id")).otherwise(col("merchant_id")).alias("key")
    first_amount = min_by("amount_value", when(is_card, col("time"))).alias(
        "first_amount"
    )
    counts = (
        facts.withColumn("is_card", explode(lit([False, True])))
        .groupBy("is_card", key)
        .agg(count("*").alias("count"), first_amount)
        .dropna(subset="key")
    )
    hot_keys = materialize(counts.filter(col("count") > busy_rows), "busy-keys")
    return (
        hot_keys.filter(~is_card).withColumnRenamed("key", "merchant_id"),
        hot_keys.filter(is_card).withColumnRenamed("key", "card_id"),
    )


def _aggregate_hot_keys(
    facts: DataFrame, hot_merchants: DataFrame, hot_cards: DataFrame
) -> _HotKeyAggregates:
    """Compute the aggregates needed for the hourly opening state of hot keys in a single pass."""
    hot_merchants = hot_merchants.select(col("merchant_id").alias("merchant"))
    hot_cards = hot_cards.select(col("card_id").alias("card"), "first_amount")
    hot_facts = (
        facts.join(
            broadcast(hot_merchants), col("merchant_id") == col("merchant"), "left"
        )
        .join(broadcast(hot_cards), col("card_id") == col("card"), "left")
        .dropna(how="all", subset=["merchant", "card"])
        .withColumn("hour", round_down(col("time"), SECONDS_PER_HOUR))
    )
    grouping_sets = [["merchant", "hour"], ["card", "hour"], ["card", "merchant_city"]]
    aggregates = (
        hot_facts.groupingSets(
            grouping_sets, "merchant", "card", "hour", "merchant_city"
        )
        .agg(
            F.min("hour").alias("period"),
            F.min("first_amount").alias("first_amount"),
            *[F.sum(value).alias(name) for name, value in _card_measures().items()],
        )
        .dropna(how="all", subset=["merchant", "card"])
        .withColumnsRenamed({"merchant": "merchant_id", "card": "card_id"})
    )
    aggregates = materialize(aggregates, "busy-sums")
    return _HotKeyAggregates(
        aggregates.filter("merchant_id IS NOT NULL"),
        aggregates.filter("card_id IS NOT NULL AND hour IS NOT NULL"),
        aggregates.filter("hour IS NULL"),
    )


def _with_period(rows: DataFrame, key: str, hot_keys: DataFrame) -> DataFrame:
    """Add ``period``: the start of the hour for hot or null keys, and 0 for all other keys."""
    is_hot_or_null = col("count").isNotNull() | col(key).isNull()
    period = when(is_hot_or_null, round_down(col("time"), SECONDS_PER_HOUR)).otherwise(
        0
    )
    with_counts = rows.join(broadcast(hot_keys.select(key, "count")), key, "left")
    return with_counts.withColumn("period", period).drop("count")


def _with_opening_state(
    rows: DataFrame, key: str, hot_keys: DataFrame, opening_state: DataFrame
) -> DataFrame:
    """Repartition by key and period for later windows, and join each period's opening state."""
    partitioned = _with_period(rows, key, hot_keys).repartition(key, "period")
    return partitioned.join(opening_state.hint("shuffle_hash"), [key, "period"], "left")


def _prior_sum(key: str, measure: str) -> Column:
    """Sum a measure over the key's strictly earlier rows, in this period and all previous ones."""
    window = Window.partitionBy(key, "period").orderBy("time")
    period_sum = F.sum(measure).over(window.rangeBetween(Window.unboundedPreceding, -1))
    return coalesce(f"{measure}_before", lit(0)) + coalesce(period_sum, lit(0))


def _opening_sums(hours: DataFrame, key: str, measures: list[str]) -> DataFrame:
    """Replace each measure with ``<measure>_before``, its sum over the key's earlier periods."""
    return with_prior_sums(hours, key, "period", measures, []).drop(*measures)


def _with_merchant_risk(
    facts: DataFrame, hot_merchants: DataFrame, aggregates: _HotKeyAggregates
) -> DataFrame:
    key = "merchant_id"
    measures = {"purchases": lit(1), "error_count": col("failed").cast("int")}
    hourly_totals = aggregates.merchant_hours.select(key, "period", *measures)
    opening_state = _opening_sums(hourly_totals, key, list(measures))
    error_rate = try_divide(
        _prior_sum(key, "error_count"), _prior_sum(key, "purchases")
    )
    risk = when(col(key).isNotNull(), error_rate)
    with_state = _with_opening_state(
        facts, key, hot_merchants, opening_state
    ).withColumns(measures)
    return with_state.select(*facts.drop(key).columns, risk.alias("merchant_risk"))


def _card_measures() -> dict[str, Column]:
    # Shift amounts by the card's first amount, which is part of every history. This avoids
    # precision loss in the sum of squares and gives equal amounts a deviation of exactly zero.
    shifted_amount = (col("amount_value") - col("first_amount")).cast("double")
    return {
        "purchases": col("amount_value").isNotNull().cast("int"),
        "night_count": col("at_night").cast("int"),
        "error_count": col("failed").cast("int"),
        "shift": shifted_amount,
        "square": shifted_amount * shifted_amount,
    }


def _with_card_history(
    rows: DataFrame, hot_cards: DataFrame, aggregates: _HotKeyAggregates
) -> DataFrame:
    """Add the card's point-in-time indicators to each row."""
    first_visits = aggregates.card_cities.select(
        "card_id", "merchant_city", "period"
    ).dropna()
    with_first_visit = lookup_join(
        rows,
        first_visits.toDF("of_card", "of_city", "first_period"),
        {"card_id": "of_card", "merchant_city": "of_city"},
        skewed_like=KeyCounts(aggregates.card_cities, "purchases"),
    )

    city_window = Window.partitionBy("card_id", "period", "merchant_city").orderBy(
        "time"
    )
    is_new_city = (
        col("merchant_city").isNotNull()
        & (F.row_number().over(city_window) == 1)
        & (coalesce("first_period", "period") == col("period"))
    )
    period_window = Window.partitionBy("card_id", "period")
    row_window = period_window.orderBy("time", "amount_value")
    time_window = period_window.orderBy("time")
    first_amount = coalesce("first_amount", first("amount_value").over(row_window))
    day = round_down(col("time"), SECONDS_PER_DAY)
    prior_count = col("purchases")
    gap = day - lag(day).over(row_window)
    row_number = F.row_number().over(row_window)
    day_start_row = F.max(when(~col("gap").eqNullSafe(0), col("place"))).over(
        time_window
    )
    measures = {**_card_measures(), "city_count": col("is_new_city").cast("int")}
    history_columns = {
        **{name: _prior_sum("card_id", name) for name in measures},
        "day_tx_count": coalesce("day_tx_count", lit(0))
        + rank().over(time_window)
        - day_start_row,
        "streak_days": coalesce("streak_days", _streak_days(day, time_window)),
    }
    sum_sq_deviations = greatest(
        col("square") - col("shift") ** 2 / prior_count, lit(0.0)
    )
    return (
        _with_opening_state(
            with_first_visit,
            "card_id",
            hot_cards,
            _compute_card_opening_state(aggregates.card_hours, first_visits),
        )
        .withColumn("is_new_city", is_new_city)
        .withColumns({"first_amount": first_amount, "gap": gap, "place": row_number})
        .withColumns(measures)
        .withColumns(history_columns)
        .withColumn("error_share", try_divide("error_count", prior_count))
        .withColumn(
            "stddev_amount",
            when(prior_count > 1, sqrt(sum_sq_deviations / (prior_count - 1))),
        )
    )


def _compute_card_opening_state(
    card_hours: DataFrame, first_visits: DataFrame
) -> DataFrame:
    """Compute each hot card's cumulative state at the start of each of its active hours."""
    measures = [*_card_measures(), "city_count"]
    increments = union_all([card_hours, first_visits.withColumn("city_count", lit(1))])
    hourly_totals = increments.groupBy("card_id", "period").agg(
        F.min("first_amount").alias("first_amount"),
        *[F.sum(name).alias(name) for name in measures],
    )
    day = round_down(col("period"), SECONDS_PER_DAY)
    prior_count = col("purchases_before")
    card_window = Window.partitionBy("card_id").orderBy("period")
    card_day_window = Window.partitionBy("card_id", day).orderBy("period")
    return (
        _opening_sums(hourly_totals, "card_id", measures)
        .withColumn("gap", day - lag(day).over(card_window))
        .withColumn("streak_days", _streak_days(day, card_window))
        .withColumn(
            "day_tx_count", prior_count - first(prior_count).over(card_day_window)
        )
        .drop("gap")
    )


def _streak_days(day: Column, window: WindowSpec) -> Column:
    """Count the consecutive active days immediately before ``day``.

    Requires a ``gap`` column holding the seconds between ``day`` and the previous row's day.
    """
    streak_start = F.max(
        when(col("gap").isNull() | (col("gap") > SECONDS_PER_DAY), day)
    )
    return ((day - streak_start.over(window)) / SECONDS_PER_DAY).cast("long")
