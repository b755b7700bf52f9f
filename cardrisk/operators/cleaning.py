"""Parsing and cleaning of the raw tables into typed DataFrames that are ready for joins."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, dayofmonth, explode, hour, month

from cardrisk.functions.clock import get_weekday_name
from cardrisk.functions.parsing import parse_money, parse_time
from cardrisk.functions.predicates import is_invalid_amount


class RepeatedKeyError(ValueError):
    """Raised when a lookup table has duplicate join keys, which would duplicate transactions."""


def with_amount_value(transactions: DataFrame) -> DataFrame:
    """Add ``amount_value``: the amount as a signed number, or null if it cannot be parsed."""
    return transactions.withColumn(
        "amount_value", _prevent_filter_pushdown(parse_money(col("amount")))
    )


def filter_valid_transactions(transactions: DataFrame) -> DataFrame:
    """Return the rows with a positive amount, parsed into ``amount_value``."""
    return with_amount_value(transactions).filter(col("amount_value") > 0)


def filter_invalid_transactions(transactions: DataFrame) -> DataFrame:
    """Return exactly the rows that :func:`filter_valid_transactions` rejects."""
    return with_amount_value(transactions).filter(
        is_invalid_amount(col("amount_value"))
    )


def with_time_parts(transactions: DataFrame) -> DataFrame:
    """Add ``ts`` with its hour, weekday, month and day of month; all null for an invalid date."""
    ts = col("ts")
    return transactions.withColumn("ts", parse_time(col("date"))).withColumns(
        {
            "hour": hour(ts),
            "weekday": get_weekday_name(ts),
            "month": month(ts),
            "day_of_month": dayofmonth(ts),
        }
    )


def clean_transactions(transactions: DataFrame) -> DataFrame:
    """Return valid purchases with parsed amounts and timestamps, the input to every analysis.

    Rows are not deduplicated.
    """
    return with_time_parts(filter_valid_transactions(transactions))


def drop_missing_timestamp(purchases: DataFrame) -> DataFrame:
    """Drop purchases whose timestamp is missing or could not be parsed."""
    return purchases.withColumn("ts", _prevent_filter_pushdown(col("ts"))).filter(
        col("ts").isNotNull()
    )


def drop_missing_card_or_timestamp(purchases: DataFrame) -> DataFrame:
    """Drop purchases with a null card ID or timestamp, as a card's history requires both."""
    return drop_missing_timestamp(purchases.filter(col("card_id").isNotNull()))


def split_by_date(
    purchases: DataFrame, cutoff_date: date
) -> tuple[DataFrame, DataFrame]:
    """Split purchases into those before ``cutoff_date`` and the rest, dropping null timestamps."""
    # Valid timestamp strings sort chronologically, and a filter on the raw string can be pushed
    # down to the file scan.
    is_earlier = col("date") < cutoff_date.isoformat()
    return drop_missing_timestamp(purchases.filter(is_earlier)), drop_missing_timestamp(
        purchases.filter(~is_earlier)
    )


def clean_cards(raw_cards: DataFrame) -> DataFrame:
    """Parse the credit limit and rename the keys to avoid collisions with transaction columns."""
    parsed = raw_cards.withColumn("credit_limit", parse_money(col("credit_limit")))
    return parsed.withColumnsRenamed(
        {
            "id": "card_ref_id",
            "client_id": "card_client_id",
            "credit_limit": "credit_limit_clean",
        }
    )


def clean_holders(raw_holders: DataFrame) -> DataFrame:
    """Parse each cardholder's yearly income and rename ``id`` to ``user_id``."""
    income = parse_money(col("yearly_income"))
    return raw_holders.withColumnRenamed("id", "user_id").withColumn(
        "yearly_income", income
    )


def clean_categories(category_codes: DataFrame) -> DataFrame:
    """Build the category lookup table, casting codes to integers to match the transactions."""
    return category_codes.select(
        col("code").try_cast("int").alias("mcc_code"),
        col("label").alias("merchant_category"),
    )


def require_unique(df: DataFrame, key: str) -> DataFrame:
    """Validate that non-null keys are unique and return ``df`` unchanged. Triggers a Spark job."""
    counts = df.filter(col(key).isNotNull()).groupBy(key).count()
    if duplicates := counts.filter(col("count") > 1).orderBy(key).take(5):
        examples = ", ".join(str(row[key]) for row in duplicates)
        raise RepeatedKeyError(
            f"{key} must be unique, but repeats; for example {examples}"
        )
    return df


def _prevent_filter_pushdown(value: Column) -> Column:
    """Prevent Spark from inlining a parsing expression into a filter and evaluating it twice."""
    return explode(array(value))
