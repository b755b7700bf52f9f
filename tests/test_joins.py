"""Test that lookup joins match regular joins and keep partitions balanced under skew."""

import pytest
from pyspark.sql.functions import col, expr, lit, nullif, spark_partition_id

from cardrisk.operators import joins
from cardrisk.operators.joins import (
    KeyCounts,
    lookup_join,
    measure_bytes,
    repeated_lookup_join,
)
from tests.comparison import assert_same_rows, get_physical_plan, collect_rows
from tests.samples import make_df

NUM_ROWS = 60_000


@pytest.fixture
def skewed(spark):
    """Return a DataFrame with a third of its rows on one hot key and another third on null keys."""
    key_expr = "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN NULL ELSE id END"
    return spark.range(NUM_ROWS, numPartitions=32).select(expr(key_expr).alias("key"))


@pytest.fixture
def lookup(spark):
    join_key = nullif(col("id").cast("int"), lit(0)).alias("listed")
    return spark.range(0, NUM_ROWS, 7).select(
        join_key, col("id").cast("string").alias("value")
    )


def largest_task_share(df) -> float:
    counts = [
        row["count"] for row in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(counts) / sum(counts)


@pytest.mark.usefixtures("no_broadcasts")
@pytest.mark.parametrize("how", ["left", "inner"])
@pytest.mark.parametrize("match_nulls", [False, True])
def test_salting_does_not_change_the_result(skewed, lookup, how, match_nulls):
    unsalted = skewed.join(
        lookup, expr("key <=> listed" if match_nulls else "key = listed"), how
    )
    salted = lookup_join(
        skewed, lookup, {"key": "listed"}, how, match_nulls=match_nulls
    )
    assert salted.columns == unsalted.columns
    assert_same_rows(collect_rows(salted), collect_rows(unsalted))


@pytest.mark.usefixtures("no_broadcasts")
def test_hot_keys_are_spread_across_partitions(configure, skewed, lookup):
    configure("spark.sql.adaptive.enabled", "false")
    configure("spark.sql.shuffle.partitions", "32")
    assert largest_task_share(skewed.join(lookup, expr("key = listed"), "left")) > 0.33
    assert largest_task_share(lookup_join(skewed, lookup, {"key": "listed"})) < 0.1


@pytest.mark.usefixtures("no_broadcasts")
def test_precomputed_counts_salt_hot_keys_without_sampling(
    configure, monkeypatch, skewed, lookup
):
    configure("spark.sql.adaptive.enabled", "false")
    configure("spark.sql.shuffle.partitions", "32")
    monkeypatch.setattr(joins, "_PROBE_FRACTION", 0.0)
    counts = KeyCounts(skewed.groupBy("key").count(), "count")
    joined = lookup_join(skewed, lookup, {"key": "listed"}, skewed_like=counts)
    assert largest_task_share(joined) < 0.1


def test_lookup_is_broadcast_only_within_size_limit(monkeypatch, skewed, lookup):
    size = measure_bytes(lookup)
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", size)
    assert "BroadcastHashJoin" in get_physical_plan(
        lookup_join(skewed, lookup, {"key": "listed"})
    )
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", size - 1)
    assert "Broadcast" not in get_physical_plan(
        lookup_join(skewed, lookup, {"key": "listed"})
    )


def test_measure_bytes_includes_string_length(spark):
    assert (
        measure_bytes(make_df(spark, [("é" * 50_000,), (None,)], "text string"))
        > 100_000
    )
    assert measure_bytes(make_df(spark, [], "text string")) == 0


@pytest.mark.parametrize(
    ("size", "strategy"), [(1, "BroadcastHashJoin"), (2**40, "SortMergeJoin")]
)
def test_repeated_joins_do_not_shuffle_or_sort_cached_side(
    skewed, lookup, size, strategy
):
    lookup = lookup.withColumn("listed", col("listed").cast("long"))
    expected = collect_rows(skewed.join(lookup, expr("key = listed")))
    with repeated_lookup_join(skewed, {"key": "listed"}, size, ["key"]) as join:
        plan_above_cache = get_physical_plan(join(lookup)).split("InMemoryTableScan")[0]
        assert strategy in plan_above_cache
        assert "Exchange" not in plan_above_cache and "Sort " not in plan_above_cache
        assert_same_rows(collect_rows(join(lookup)), expected)
    assert "InMemoryTableScan" not in get_physical_plan(join(lookup))
