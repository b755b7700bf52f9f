"""Incremental batch refresh of risk scores after each delivery."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, count_if, month, year, zeroifnull

from cardrisk.functions.predicates import is_night
from cardrisk.operators.activity import activity_aggregates, activity_rollup_aggregates
from cardrisk.operators.cleaning import clean_transactions
from cardrisk.operators.indicators import CARD_DAY_KEYS, DAILY_METRICS, with_day
from cardrisk.operators.joins import lookup_join, measure_bytes
from cardrisk.operators.scoring import risk_scores
from cardrisk.settings import DEFAULT_WEIGHTS, ScoreWeights
from cardrisk.sources.folders import Folder
from cardrisk.sources.versioned import UpsertTable

_RECEIVED, _SCORED = "_RECEIVED", "_SCORED"
_DELIVERY_NAME_PATTERN = re.compile(r"[A-Za-z0-9][A-Za-z0-9._-]*")
_VISITS_SCHEMA = (
    "card_id bigint, day date, merchant_city string, tx_count bigint, total_amount decimal(28,2),"
    " error_count bigint, night_count bigint, delivery string, month int"
)


class RiskScoreStore:
    """Persisted risk scores for all card-days, updated when late data arrives for an earlier day.

    Distinct city counts are not additive, so each delivery is also stored as partial aggregates by
    card, day and city. Scores are always recomputed from these aggregates rather than incremented,
    which makes every step idempotent.
    """

    def __init__(
        self,
        spark: SparkSession,
        store_dir: str,
        weights: ScoreWeights = DEFAULT_WEIGHTS,
    ):
        folder = Folder(spark, str(store_dir))
        self._weights = weights
        self._visits = folder / "visits"
        self.table = UpsertTable(folder / "table", CARD_DAY_KEYS)

    def apply(self, name: str, transactions: DataFrame) -> None:
        """Ingest a delivery and upsert the affected card-days.

        ``name`` is the idempotency key: a delivery that was already received is not read again.
        Any call also completes work left unfinished by an interrupted run.
        """
        if not _DELIVERY_NAME_PATTERN.fullmatch(name):
            raise ValueError(
                f"a delivery name must match {_DELIVERY_NAME_PATTERN.pattern}, not {name!r}"
            )
        delivery_folder = self._visits / f"delivery={name}"
        if not delivery_folder.has_mark(_RECEIVED):
            # Force static mode to clear a failed attempt's output, even if the session uses dynamic.
            writer = _aggregate_city_visits(transactions).write.option(
                "partitionOverwriteMode", "static"
            )
            writer.parquet(delivery_folder.path, mode="overwrite", partitionBy="month")
            delivery_folder.mark(_RECEIVED)

        scored = self._visits.marked_children(_SCORED)
        if pending := sorted(
            set(self._visits.marked_children(_RECEIVED)) - set(scored)
        ):
            version = max(self.table.versions(), default=-1) + 1
            self.table.write(self._touched_scores(pending, scored), version)
            for partition in pending:
                (self._visits / partition).mark(_SCORED)

    def scores(self) -> DataFrame:
        """Return the current metrics and risk score for each card-day."""
        return self.table.read()

    def _touched_scores(self, pending: list[str], scored: list[str]) -> DataFrame:
        visits = self._read(pending)
        if scored:
            visits = visits.unionByName(
                _filter_affected_history(self._read(scored), visits)
            )
        card_days = visits.groupBy(CARD_DAY_KEYS).agg(
            *activity_rollup_aggregates(),
            count_distinct("merchant_city").alias("city_count"),
            F.sum("night_count").alias("night_count"),
        )
        return risk_scores(
            card_days.select(*CARD_DAY_KEYS, *DAILY_METRICS), self._weights
        )

    def _read(self, partitions: list[str]) -> DataFrame:
        reader = self._visits.spark.read.schema(_VISITS_SCHEMA).option(
            "basePath", self._visits.path
        )
        return reader.parquet(
            *[(self._visits / partition).path for partition in partitions]
        )


def _aggregate_city_visits(transactions: DataFrame) -> DataFrame:
    """Aggregate by card, day and city, adding ``month`` as a yyyyMM integer, or 0 if undated."""
    return (
        with_day(clean_transactions(transactions))
        .groupBy(*CARD_DAY_KEYS, "merchant_city")
        .agg(
            *activity_aggregates(), count_if(is_night(col("hour"))).alias("night_count")
        )
        .withColumn("month", zeroifnull(year("day") * 100 + month("day")))
    )


def _filter_affected_history(history: DataFrame, new_visits: DataFrame) -> DataFrame:
    """Filter ``history`` to the card-days in ``new_visits``, pruning other month partitions."""
    months = [row.month for row in new_visits.select("month").distinct().collect()]
    affected_keys = new_visits.select(CARD_DAY_KEYS).toDF("touched_card", "touched_day")
    matched_df = lookup_join(
        history.filter(col("month").isin(months)),
        affected_keys.distinct(),
        dict(zip(CARD_DAY_KEYS, affected_keys.columns, strict=True)),
        "inner",
        match_nulls=True,
        lookup_bytes=measure_bytes(affected_keys),
    )
    return matched_df.drop(*affected_keys.columns)
