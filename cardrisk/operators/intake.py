"""Validation and profiling of input file lines, as returned by ``csv_files.file_lines``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    array_position,
    col,
    count,
    count_if,
    explode,
    get,
    lit,
    size,
    struct,
    when,
    zeroifnull,
)

from cardrisk.functions.csv_text import unquote_field, is_well_quoted
from cardrisk.functions.parsing import MONEY_TOTAL_TYPE
from cardrisk.functions.predicates import is_invalid_amount, is_float_formatted_code
from cardrisk.functions.ratios import percentage
from cardrisk.operators.cleaning import with_amount_value
from cardrisk.operators.joins import lookup_join
from cardrisk.operators.reshaping import union_all
from cardrisk.sources.workspace import ScratchSpace, materialize

MALFORMED, INVALID, DUPLICATE, ACCEPTED = OUTCOMES = (
    "malformed",
    "invalid",
    "duplicate",
    "accepted",
)


def validate_lines(
    lines: DataFrame, history: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Add ``amount_value`` and the first matching ``outcome``, which is null for header lines.

    A line is malformed if it has a stray quote, a different field count from its header, or no
    id. It is invalid if it has no positive amount. It is a duplicate if its id is in the history or
    on an earlier accepted line, ordered by file name and line number.
    """
    raw_id = unquote_field(get("fields", array_position("header", "id") - 1))
    is_well_formed = (
        is_well_quoted(col("line"))
        & (size("fields") == size("header"))
        & col("id").isNotNull()
        & raw_id.rlike(r"^[+-]?[0-9]++\z")
    )
    outcome = (
        when(col("line_number") == 0, None)
        .when(~is_well_formed, MALFORMED)
        .when(is_invalid_amount(col("amount_value")), INVALID)
        .otherwise(DUPLICATE)
    )
    lines = (
        with_amount_value(lines).withColumn("outcome", outcome).drop("header", "fields")
    )
    lines = scratch.materialize(lines, "delivered-lines")

    # Valid lines default to duplicate, and only the first occurrence of each id is accepted.
    # History rows have a null file name, so they sort before all new lines.
    candidates = lines.filter(col("outcome") == DUPLICATE).select(
        "id", "file_name", "line_number"
    )
    first_occurrence = F.min(struct("file_name", "line_number")).alias("first")
    accepted = (
        union_all([candidates, history.select("id")])
        .groupBy("id")
        .agg(first_occurrence)
    )
    accepted = accepted.select("first.*").dropna().toDF("won_file", "won_line")
    join_keys = {"file_name": "won_file", "line_number": "won_line"}
    joined = lookup_join(
        lines, scratch.materialize(accepted, "accepted-lines"), join_keys
    )
    final_outcome = when(col("won_line").isNotNull(), ACCEPTED).otherwise(
        col("outcome")
    )
    return joined.withColumn("outcome", final_outcome).drop(*join_keys.values())


def intake_account(validated_lines: DataFrame) -> DataFrame:
    """Return the line counts by outcome and the total accepted amount for each file."""
    outcome = col("outcome")
    accepted_amount = zeroifnull(F.sum(when(outcome == ACCEPTED, col("amount_value"))))
    return validated_lines.groupBy("file_name").agg(
        count(outcome).alias("line_count"),
        *[count_if(outcome == name).alias(f"{name}_count") for name in OUTCOMES],
        accepted_amount.cast(MONEY_TOTAL_TYPE).alias("accepted_amount"),
    )


def profile_source_columns(lines: DataFrame) -> DataFrame:
    """Count files, records, and missing, currency and float-formatted values per header column.

    If a file lacks a column, all of its records count as missing for that column.
    """
    is_record = col("line_number") > 0
    value = col("value")
    field = get("fields", array_position("header", col("column_name")) - 1)
    # Also count every line under a null column name, whose group gives the total record count.
    column_names = array_append(array_distinct("header"), lit(None).cast("string"))
    counts = (
        lines.withColumn("column_name", explode(column_names))
        .withColumn("field", field)
        .withColumn("value", unquote_field(when(is_record, col("field"))))
        .groupBy("column_name")
        .agg(
            count_if(~is_record).alias("file_count"),
            count_if(is_record).alias("delivered_count"),
            count(value).alias("present"),
            count_if(value.contains("$")).alias("currency_count"),
            count_if(is_float_formatted_code(value)).alias("mangled_code_count"),
        )
    )
    counts = materialize(counts, "column-counts")
    total_records = counts.agg(F.max("delivered_count")).scalar()
    return counts.dropna(subset="column_name").select(
        "column_name",
        "file_count",
        "delivered_count",
        (total_records - col("present")).alias("missing_count"),
        percentage(total_records - col("present"), total_records).alias("missing_pct"),
        "currency_count",
        "mangled_code_count",
    )
