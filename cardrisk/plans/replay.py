"""Point-in-time replay of transaction history, using only the data available at each timestamp."""

from pyspark.sql import DataFrame, SparkSession

from cardrisk.inputs import ParquetInputs
from cardrisk.operators import replay
from cardrisk.plans.terms import COMMON_CTES


def card_block_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate blocking each card at its first critical score and total the blocked purchases."""
    tables = ParquetInputs(spark, data_dir)
    return replay.simulate_card_blocks(tables.purchases, tables.labels)


CARD_BLOCK_REPLAY_SQL = f"""{COMMON_CTES},
running AS (
    SELECT card_id, ts,
           2 * count(*) OVER today + 5 * count(DISTINCT merchant_city) OVER today
             + 10 * count(*) FILTER (failed) OVER today + 3 * count(*) FILTER (hour < 6) OVER today
             + if(sum(amount_value) OVER today > 1000, 15, 0) AS score
    FROM traceable WINDOW today AS (PARTITION BY card_id, day ORDER BY ts)
),
blocks AS (
    SELECT card_id, min(ts) AS block_ts, arg_min(score, ts) AS risk_score
    FROM running WHERE score >= 50 GROUP BY ALL
)
SELECT b.*, count(id) AS stopped_count, coalesce(sum(amount_value), 0) AS stopped_amount,
       coalesce(sum(amount_value) FILTER (is_fraud), 0) AS fraud_amount,
       coalesce(sum(amount_value) FILTER (NOT is_fraud), 0) AS honest_amount
FROM blocks b
LEFT JOIN traceable t ON t.card_id = b.card_id AND ts > block_ts
LEFT JOIN fraud_labels ON id = transaction_id
GROUP BY ALL
"""


def point_in_time_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute card and merchant indicators as of just before each purchase."""
    return replay.point_in_time_indicators(ParquetInputs(spark, data_dir).purchases)


POINT_IN_TIME_INDICATORS_SQL = f"""{COMMON_CTES},
once AS (
    SELECT *, day - (dense_rank() OVER (PARTITION BY card_id ORDER BY day))::INT AS run,
           epoch(ts)::BIGINT AS second
    FROM (SELECT DISTINCT * FROM traceable)
)
SELECT id, card_id, ts, rank() OVER (PARTITION BY card_id, day ORDER BY ts) - 1 AS day_tx_count,
       count(DISTINCT merchant_city) OVER card AS city_count,
       count(*) FILTER (hour < 6) OVER card AS night_count,
       avg(failed::INT) OVER card AS error_share,
       stddev_samp(amount_value) OVER card AS stddev_amount,
       day - min(day) OVER (PARTITION BY card_id, run) AS streak_days,
       if(merchant_id IS NULL, NULL, avg(failed::INT) OVER shop) AS merchant_risk
FROM once
WINDOW card AS (PARTITION BY card_id ORDER BY second
                RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
       shop AS (PARTITION BY merchant_id ORDER BY second
                RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
"""
