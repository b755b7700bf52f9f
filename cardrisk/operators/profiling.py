"""Volume and data quality profiling of raw inputs. Both valid and invalid rows are counted."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    count_if,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    lit,
    when,
)
from pyspark.sql.types import IntegralType, StructField

from cardrisk.functions.clock import hour_start, month_start
from cardrisk.functions.parsing import MONEY_TOTAL_TYPE, parse_money, parse_time
from cardrisk.functions.predicates import (
    has_error,
    is_invalid_amount,
    is_float_formatted_code,
    is_missing,
)
from cardrisk.functions.ratios import percentage, ratio
from cardrisk.operators.reshaping import (
    aggregate_into_rows,
    combine_summaries,
    union_all,
)

_LABEL_METADATA_KEY = "cardrisk.label"

# 2^15 HyperLogLog registers give a standard error of about 0.6%.
_SKETCH_LOG_REGISTERS = 15


def volume_summary(
    transactions: DataFrame, cards: DataFrame, holders: DataFrame
) -> DataFrame:
    """Count transactions, clients, cards and merchants, and transactions per card and client.

    Clients and cards without transactions are included. Null merchant ids count as one merchant.
    """
    per_merchant = transactions.groupBy("merchant_id").count()
    counts = combine_summaries(
        per_merchant.agg(
            coalesce(F.sum("count"), lit(0)).alias("tx_count"),
            count("*").alias("merchant_count"),
        ),
        holders.agg(count("user_id").alias("client_count")),
        cards.agg(count("card_ref_id").alias("card_count")),
    )
    return counts.select(
        "tx_count",
        "client_count",
        "card_count",
        "merchant_count",
        ratio(F.col("tx_count"), F.col("card_count")).alias("tx_per_card"),
        ratio(F.col("tx_count"), F.col("client_count")).alias("tx_per_client"),
    )


def with_labelled_columns(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add columns with arbitrary profile labels, including labels that differ only in case."""
    labelled = enumerate(columns.items())
    return df.select(
        "*",
        *[
            col.alias(f"_{i}", metadata={_LABEL_METADATA_KEY: label})
            for i, (label, col) in labelled
        ],
    )


def missing_profile(df: DataFrame) -> DataFrame:
    """Count the null or empty values in each column of any table."""

    def profile_field(field: StructField) -> dict:
        value = _quoted_column(field)
        missing_count = count_if(
            value.isNull() if _is_integer(field) else is_missing(value)
        )
        return {
            "column_name": _get_label(field),
            "missing_count": missing_count,
            "rows": count("*"),
        }

    counts = aggregate_into_rows(df, map(profile_field, df.schema))
    missing_pct = percentage(F.col("missing_count"), F.col("rows"))
    return counts.select(
        "column_name", "missing_count", missing_pct.alias("missing_pct")
    )


def quality_summary(transactions: DataFrame) -> DataFrame:
    """Count rows with an invalid amount, a missing MCC or an error. Issues can overlap."""
    issues = _quality_issue_conditions()
    counts = aggregate_into_rows(
        transactions.withColumns(issues),
        [
            {"issue": issue, "tx_count": count_if(issue), "rows": count("*")}
            for issue in issues
        ],
    )
    issue_pct = percentage(F.col("tx_count"), F.col("rows"))
    return counts.select("issue", "tx_count", issue_pct.alias("pct"))


def hourly_quality(transactions: DataFrame) -> DataFrame:
    """Compute the :func:`quality_summary` counts per clock hour. Supports streaming input."""
    flagged = transactions.withColumns(
        {"ts": parse_time(F.col("date")), **_quality_issue_conditions()}
    )
    return flagged.groupBy(hour_start(F.col("ts")).alias("hour_start")).agg(
        count("*").alias("tx_count"),
        count_if("invalid_amount").alias("invalid_amount_count"),
        count_if("missing_mcc").alias("missing_mcc_count"),
        count_if("has_error").alias("error_count"),
    )


def type_audit(tables: Mapping[str, DataFrame]) -> DataFrame:
    """List each table's columns with counts of values that suggest an incorrect data type."""

    def audit_field(table_name: str, position: int, field: StructField) -> dict:
        # Integer columns cannot contain currency or float-formatted values, so skip reading them.
        currency_count = float_code_count = lit(0).cast("long")
        if not _is_integer(field):
            text = _quoted_column(field).cast("string")
            currency_count = count_if(text.contains("$"))
            float_code_count = count_if(is_float_formatted_code(text))
        return {
            "table_name": table_name,
            "position": position,
            "column_name": _get_label(field),
            "data_type": field.dataType.simpleString(),
            "currency_count": currency_count,
            "mangled_code_count": float_code_count,
        }

    return union_all(
        aggregate_into_rows(
            df, [audit_field(name, *column) for column in enumerate(df.schema, 1)]
        )
        for name, df in tables.items()
    )


def unmatched_key_audit(
    transactions: DataFrame, cards: DataFrame, holders: DataFrame, categories: DataFrame
) -> DataFrame:
    """Count the rows with null or unmatched foreign keys for each enrichment join."""
    relationships = [
        (
            "transaction_card",
            transactions.select("card_id"),
            cards.select("card_ref_id"),
        ),
        ("transaction_mcc", transactions.select("mcc"), categories.select("mcc_code")),
        ("card_holder", cards.select("card_client_id"), holders.select("user_id")),
    ]
    return union_all(
        _audit_foreign_key(*relationship) for relationship in relationships
    )


def monthly_distinct_counts(transactions: DataFrame) -> DataFrame:
    """Return the row count and approximate distinct card and merchant counts per month."""
    month = month_start(parse_time(F.col("date"))).alias("month_start")
    return transactions.groupBy(month).agg(
        count("*").alias("tx_count"),
        _approx_distinct_count("card_id").alias("card_count"),
        _approx_distinct_count("merchant_id").alias("merchant_count"),
    )


def redelivered_transactions(transactions: DataFrame) -> DataFrame:
    """Return each id delivered more than once and the amount its duplicates add to spending."""
    per_id = transactions.groupBy("id", "card_id", "amount").count()
    spend_amount = greatest(parse_money(F.col("amount")), lit(0))
    return per_id.filter(F.col("count") > 1).select(
        "id",
        "card_id",
        F.col("count").alias("delivery_count"),
        (spend_amount * (F.col("count") - 1))
        .cast(MONEY_TOTAL_TYPE)
        .alias("surplus_amount"),
    )


def _quality_issue_conditions() -> dict[str, Column]:
    return {
        "invalid_amount": is_invalid_amount(parse_money(F.col("amount"))),
        "missing_mcc": F.col("mcc").isNull(),
        "has_error": has_error(F.col("errors")),
    }


def _audit_foreign_key(
    relationship: str, foreign_keys: DataFrame, parent_keys: DataFrame
) -> DataFrame:
    key, parent_key = F.col("key"), F.col("listed")
    per_key = foreign_keys.toDF("key").groupBy(key).count()
    is_unmatched = key.isNotNull() & parent_key.isNull()

    def count_rows_where(condition: Column) -> Column:
        return coalesce(F.sum(when(condition, F.col("count"))), lit(0))

    return per_key.join(parent_keys.toDF("listed"), key == parent_key, "left").agg(
        lit(relationship).alias("link"),
        count_rows_where(lit(True)).alias("row_count"),
        count_rows_where(key.isNull()).alias("null_count"),
        count_rows_where(is_unmatched).alias("unmatched_count"),
        count_if(is_unmatched).alias("unmatched_keys"),
    )


def _approx_distinct_count(column_name: str) -> Column:
    sketch = hll_sketch_agg(column_name, _SKETCH_LOG_REGISTERS)
    # An unmerged sketch's estimate depends on update order. Merging the sketch with itself makes
    # the estimate depend only on the set of values.
    return hll_sketch_estimate(hll_union(sketch, sketch))


def _get_label(field: StructField) -> str:
    return field.metadata.get(_LABEL_METADATA_KEY, field.name)


def _quoted_column(field: StructField) -> Column:
    return F.col("`" + field.name.replace("`", "``") + "`")


def _is_integer(field: StructField) -> bool:
    return isinstance(field.dataType, IntegralType)
