"""Shared expressions and CTEs for the jobs' SQL specifications, in the DuckDB dialect."""


def money(column: str) -> str:
    """Return SQL that parses a currency string column as a decimal, or null if it is invalid."""
    cleaned = f"trim(regexp_replace({column}, '[$,]', '', 'g'), ' ')"
    number_pattern = "[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?"
    return (
        f"CASE WHEN regexp_full_match({cleaned}, '{number_pattern}')"
        f" THEN TRY_CAST({cleaned} AS DECIMAL(18, 2)) END"
    )


def rounded_ratio(numerator: str, denominator: str) -> str:
    """Return SQL that divides using exact arithmetic and rounds half-up to two decimal places."""
    cents = f"CAST(abs({numerator}) * 100 AS HUGEINT)"
    return f"sign({numerator}) * ((2 * {cents} + {denominator}) // nullif(2 * {denominator}, 0)) / 100"


def mean(column: str) -> str:
    """Return SQL for the rounded mean of a group's non-null values."""
    return rounded_ratio(f"sum({column})", f"count({column})")


def percentage(condition: str) -> str:
    """Return SQL for the rounded percentage of a group's rows that meet a condition."""
    return rounded_ratio(f"100 * count(*) FILTER ({condition})", "count(*)")


COMMON_CTES = f"""
WITH RECURSIVE
parsed AS (
    SELECT *,
           {money("amount")} AS amount_value,
           CASE WHEN strftime(try_strptime(date, '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d %H:%M:%S') = date
                 AND date >= '0001' THEN TRY_CAST(date AS TIMESTAMP) END AS ts
    FROM card_transactions
),
cleaned AS (
    SELECT *, hour(ts)::INT AS hour, dayname(ts) AS weekday, month(ts)::INT AS month,
           day(ts)::INT AS day_of_month
    FROM parsed WHERE amount_value > 0
),
purchases AS (
    SELECT *, ts::DATE AS day, coalesce(errors, '') <> '' AS failed FROM cleaned
),
traceable AS (
    SELECT * FROM purchases WHERE card_id IS NOT NULL AND ts IS NOT NULL
),
cards AS (
    SELECT id AS card_ref_id, client_id AS card_client_id, card_brand, card_type, card_on_dark_web,
           {money("credit_limit")} AS credit_limit_clean, has_chip, year_pin_last_changed
    FROM payment_cards
),
holders AS (
    SELECT id AS user_id, current_age, gender, credit_score,
           {money("yearly_income")} AS yearly_income, num_credit_cards
    FROM cardholders
),
enriched AS (
    SELECT purchases.*, code::INT AS mcc_code, coalesce(label, 'Unknown') AS merchant_category,
           cards.*, holders.*
    FROM purchases
    LEFT JOIN mcc_codes ON mcc = code::INT
    LEFT JOIN cards ON card_id = card_ref_id
    LEFT JOIN holders ON card_client_id = user_id
),
card_days AS (
    SELECT card_id, day, count(*) AS tx_count, sum(amount_value) AS total_amount,
           count(DISTINCT merchant_city) AS city_count, {percentage("failed")} AS error_pct,
           count(*) FILTER (hour < 6) AS night_count, count(*) FILTER (failed) AS error_count
    FROM purchases GROUP BY ALL
),
scored_days AS (
    SELECT *,
           2 * tx_count + 5 * city_count + 10 * error_count + 3 * night_count
             + if(total_amount > 1000, 15, 0) AS risk_score,
           tx_count > 10 OR city_count > 3 OR total_amount > 1000 AS flagged
    FROM card_days
),
suspicious_days AS (
    SELECT card_id, day, tx_count, total_amount, city_count, error_pct,
           concat_ws(', ',
               if(tx_count > 10, 'High transaction count (' || tx_count || ')', NULL),
               if(city_count > 3, 'Multiple cities (' || city_count || ')', NULL),
               if(total_amount > 1000, 'High amount (' || total_amount || ')', NULL)) AS reason
    FROM scored_days WHERE flagged
),
card_totals AS (
    SELECT card_id, count(*) AS tx_count, sum(amount_value) AS total_amount,
           count(DISTINCT merchant_city) AS city_count, count(DISTINCT day) AS active_days
    FROM purchases GROUP BY ALL
),
card_rates AS (
    SELECT card_id, count(*) AS tx_count, count(*) FILTER (failed) AS error_count,
           {percentage("failed")} AS error_pct
    FROM purchases GROUP BY ALL
),
client_rates AS (
    SELECT card_client_id, credit_score, count(*) AS tx_count,
           count(*) FILTER (failed) AS error_count, {percentage("failed")} AS error_pct
    FROM enriched GROUP BY ALL
)"""
