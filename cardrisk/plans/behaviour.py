"""Card and client behaviour patterns that daily aggregates do not capture."""

from pyspark.sql import DataFrame, SparkSession

from cardrisk.inputs import ParquetInputs
from cardrisk.operators import bursts, card_behaviour, client_history, travel, velocity
from cardrisk.plans.terms import COMMON_CTES


def spending_variability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and standard deviation of purchase amounts per card."""
    return card_behaviour.compute_spending_variability(
        ParquetInputs(spark, data_dir).purchases
    )


SPENDING_VARIABILITY_SQL = f"""{COMMON_CTES}
SELECT card_id, count(*) AS tx_count, avg(amount_value) AS mean_amount,
       stddev_samp(amount_value) AS stddev_amount
FROM purchases GROUP BY ALL
"""


def spending_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each card-day total over 1000 with the card's prior mean daily spend."""
    return card_behaviour.spending_breaks(ParquetInputs(spark, data_dir).purchases)


SPENDING_BREAKS_SQL = f"""{COMMON_CTES}
SELECT d.card_id, d.day, d.total_amount, count(earlier.day) AS prior_days,
       avg(earlier.total_amount) AS prior_mean, d.total_amount / prior_mean AS times_usual
FROM card_days d
LEFT JOIN card_days earlier ON earlier.card_id = d.card_id AND earlier.day < d.day
WHERE d.card_id IS NOT NULL AND d.day IS NOT NULL AND d.total_amount > 1000
GROUP BY d.card_id, d.day, d.total_amount
"""


def active_day_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each card's streaks of consecutive active days."""
    return card_behaviour.active_day_streaks(ParquetInputs(spark, data_dir).purchases)


ACTIVE_DAY_STREAKS_SQL = f"""{COMMON_CTES}
SELECT card_id, min(day) AS start_day, max(day) AS end_day, count(DISTINCT day) AS day_count,
       count(*) AS tx_count
FROM (SELECT *, day - (dense_rank() OVER (PARTITION BY card_id ORDER BY day))::INT AS run
      FROM traceable)
GROUP BY card_id, run
"""


def card_indicator_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-card volume, cities, errors, variability, night use, streaks and merchant risk."""
    return card_behaviour.card_indicator_table(ParquetInputs(spark, data_dir).purchases)


CARD_INDICATOR_TABLE_SQL = f"""{COMMON_CTES},
streaks AS ({ACTIVE_DAY_STREAKS_SQL})
SELECT card_id,
       (SELECT coalesce(max(tx_count), 0) FROM card_days d
        WHERE d.card_id = p.card_id AND d.day IS NOT NULL) AS max_daily_tx,
       count(DISTINCT merchant_city) AS city_count, avg(failed::INT) AS error_share,
       stddev_samp(amount_value) AS stddev_amount, count(*) FILTER (hour < 6) AS night_count,
       (SELECT coalesce(max(day_count), 0) FROM streaks s
        WHERE s.card_id = p.card_id) AS longest_streak,
       avg(merchant_share) FILTER (merchant_id IS NOT NULL) AS merchant_risk
FROM (SELECT *, avg(failed::INT) OVER (PARTITION BY merchant_id) AS merchant_share FROM purchases) p
WHERE card_id IS NOT NULL
GROUP BY card_id
"""


def rolling_24h_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the three rules over a rolling 24-hour window to catch bursts that span midnight."""
    return velocity.rolling_24h_velocity(ParquetInputs(spark, data_dir).purchases)


ROLLING_24H_VELOCITY_SQL = f"""{COMMON_CTES}
SELECT DISTINCT card_id, ts, count(*) OVER span AS tx_count,
       sum(amount_value) OVER span AS total_amount,
       count(DISTINCT merchant_city) OVER span AS city_count
FROM traceable
WINDOW span AS (PARTITION BY card_id ORDER BY ts
                RANGE BETWEEN INTERVAL 86399 SECONDS PRECEDING AND CURRENT ROW)
QUALIFY tx_count > 10 OR city_count > 3 OR total_amount > 1000
"""


def credential_error_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect bursts of three or more PIN or CVV failures on a card, at most ten minutes apart."""
    return bursts.detect_bursts(
        bursts.filter_credential_failures(ParquetInputs(spark, data_dir).purchases)
    )


def _build_bursts_sql(attempts_sql: str) -> str:
    return f"""{COMMON_CTES},
attempts AS (
    SELECT *, ts > lag(ts) OVER (PARTITION BY card_id ORDER BY ts) + INTERVAL 10 MINUTES AS opens
    FROM ({attempts_sql})
)
SELECT card_id, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS attempt_count,
       count(DISTINCT merchant_id) AS merchant_count
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY card_id ORDER BY ts) AS burst
      FROM attempts)
GROUP BY card_id, burst HAVING attempt_count >= 3
"""


CREDENTIAL_ERROR_BURSTS_SQL = _build_bursts_sql(
    "SELECT * FROM traceable WHERE regexp_matches(errors, 'Bad PIN|Bad CVV')"
)


def micro_payment_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect possible card testing: three or more payments under 5, at most ten minutes apart."""
    return bursts.detect_bursts(
        bursts.filter_micro_payments(ParquetInputs(spark, data_dir).purchases)
    )


MICRO_PAYMENT_BURSTS_SQL = _build_bursts_sql(
    "SELECT DISTINCT * FROM traceable WHERE amount_value < 5"
)


def rapid_city_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find consecutive card-present purchases in different cities, at most 30 minutes apart."""
    return travel.rapid_city_changes(ParquetInputs(spark, data_dir).purchases)


RAPID_CITY_CHANGES_SQL = f"""{COMMON_CTES},
moments AS (
    SELECT card_id, ts, list(city ORDER BY nfc_normalize(city) COLLATE en, city) AS cities
    FROM (SELECT *, upper(trim(merchant_city, ' ')) AS city FROM traceable)
    WHERE city NOT IN ('', 'ONLINE') GROUP BY ALL
),
compared AS (
    SELECT card_id, ts, cities[-1] AS to_city, lag(ts) OVER uses AS earlier_ts,
           [cities[1], lag(cities[-1]) OVER uses, lag(cities[1]) OVER uses] AS origins
    FROM moments WINDOW uses AS (PARTITION BY card_id ORDER BY ts)
)
SELECT card_id, ts,
       [c FOR c IN origins IF nfc_normalize(c) <> nfc_normalize(to_city)][1] AS from_city, to_city,
       if(from_city = origins[1], 0, date_diff('second', earlier_ts, ts)) AS gap_seconds
FROM compared WHERE from_city IS NOT NULL AND gap_seconds <= 1800
"""


def client_monthly_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each client's purchases by month across all their cards."""
    tables = ParquetInputs(spark, data_dir)
    return client_history.client_monthly_history(tables.purchases, tables.cards)


CLIENT_MONTHLY_HISTORY_SQL = f"""{COMMON_CTES},
months AS (
    SELECT card_client_id, date_trunc('month', ts)::DATE AS month_start, count(*) AS tx_count,
           sum(amount_value) AS total_amount, count(DISTINCT card_id) AS card_count,
           count(*) FILTER (failed) AS error_count
    FROM enriched WHERE card_client_id IS NOT NULL AND ts IS NOT NULL GROUP BY ALL
)
SELECT m.*, before.total_amount AS previous_amount,
       sum(m.total_amount) OVER (PARTITION BY m.card_client_id ORDER BY m.month_start)
           AS running_amount
FROM months m
LEFT JOIN months before ON before.card_client_id = m.card_client_id
                       AND before.month_start + INTERVAL 1 MONTH = m.month_start
"""


def new_category_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each client's first purchase per category; a longer history makes it more unusual."""
    tables = ParquetInputs(spark, data_dir)
    return client_history.new_category_purchases(
        tables.purchases, tables.cards, tables.categories
    )


NEW_CATEGORY_PURCHASES_SQL = f"""{COMMON_CTES}
SELECT card_client_id, label AS merchant_category, id, ts, amount_value,
       rank() OVER (PARTITION BY card_client_id ORDER BY ts) - 1 AS prior_tx_count
FROM traceable JOIN cards ON card_id = card_ref_id JOIN mcc_codes ON mcc = code::INT
WHERE card_client_id IS NOT NULL AND label IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY card_client_id, label ORDER BY ts, id) = 1
"""
