"""Parallel reader for large CSV files with multiline quoted fields.

A line with an odd number of quotes either starts or ends a multiline record. A running count of
these lines therefore identifies each line's record, regardless of where the file was split.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_or,
    broadcast,
    col,
    collect_list,
    concat,
    count_if,
    expr,
    get,
    left,
    length,
    lit,
    monotonically_increasing_id,
    raise_error,
    row_number,
    size,
    sort_array,
    struct,
    substring_index,
    when,
)

from cardrisk.functions.csv_text import (
    unquote_field,
    has_unbalanced_quotes,
    is_well_quoted,
    split_fields,
)
from cardrisk.sources.folders import path_of_uri
from cardrisk.sources.workspace import ScratchSpace, materialize

_BLOCK_KEYS = ["file_path", "file_block_start"]

# Blocks are hash-partitioned, so extra partitions reduce skew from hash collisions.
_TASKS_PER_BLOCK = 4


def read_multiline_records(
    spark: SparkSession, paths: list[str], num_fields: int
) -> tuple[DataFrame, set[str]]:
    """Return the records as columns ``_0``, ``_1``, ... and the names of any skipped files.

    Files with a stray quote, or whose first line is not the header, are skipped because quote
    counting cannot identify their records. The caller must parse those sequentially. In any other
    file, a record without exactly ``num_fields`` fields fails the job.
    """
    text_df = spark.read.text(paths, lineSep="\n")
    num_partitions = _TASKS_PER_BLOCK * text_df.rdd.getNumPartitions()
    file_name = substring_index("file_path", "/", -1)
    with ScratchSpace() as scratch:
        lines = _with_file_quote_counts(
            scratch.materialize(
                _with_block_quote_counts(text_df, num_partitions), "csv-lines"
            )
        )
        skipped_names = [
            name
            for (name,) in lines.filter(~_is_well_formed())
            .select(file_name)
            .distinct()
            .collect()
        ]
        records = _assemble_records(
            lines.filter(~file_name.isin(skipped_names) & ~col("is_header")),
            num_partitions,
        )
        return materialize(_fields(records, num_fields), "csv-records"), set(
            map(path_of_uri, skipped_names)
        )


def _with_block_quote_counts(text_df: DataFrame, num_partitions: int) -> DataFrame:
    """Add ``odd_lines``, an inclusive running count per block of lines with unbalanced quotes."""
    lines = text_df.select(
        *[f"_metadata.{name}" for name in _BLOCK_KEYS],
        monotonically_increasing_id().alias("position"),
        col("value").alias("line"),
        has_unbalanced_quotes(col("value")).alias("is_odd"),
    )
    block_window = Window.partitionBy(_BLOCK_KEYS).orderBy("position")
    block_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    is_header = (col("file_block_start") == 0) & (row_number().over(block_window) == 1)
    return lines.repartition(num_partitions, *_BLOCK_KEYS).withColumns(
        {"odd_lines": count_if("is_odd").over(block_window), "is_header": is_header}
    )


def _with_file_quote_counts(lines: DataFrame) -> DataFrame:
    """Convert ``odd_lines`` to a per-file running count and strip trailing CRs in CRLF files."""
    line = col("line")
    file_window = Window.partitionBy("file_path").orderBy("file_block_start")
    block_stats = lines.groupBy(_BLOCK_KEYS).agg(
        count_if("is_odd").alias("in_block"),
        bool_or(col("is_header") & line.endswith("\r")).alias("is_crlf"),
    )
    block_stats = block_stats.select(
        *_BLOCK_KEYS,
        (F.sum("in_block").over(file_window) - col("in_block")).alias("before_block"),
        bool_or("is_crlf").over(file_window).alias("is_crlf"),
    )
    without_cr = when(
        col("is_crlf") & line.endswith("\r"), left(line, length(line) - 1)
    )
    odd_lines = col("before_block") + col("odd_lines")
    return lines.join(broadcast(block_stats), _BLOCK_KEYS).withColumns(
        {"line": without_cr.otherwise(line), "odd_lines": odd_lines}
    )


def _ends_in_quotes() -> Column:
    return col("odd_lines") % 2 == 1


def _is_well_formed() -> Column:
    """Check that a line's quoting matches the running count and a header is one complete line."""

    def quote_if(condition: Column) -> Column:
        return when(condition, '"').otherwise("")

    line, is_odd = col("line"), col("is_odd")
    balanced_line = concat(
        quote_if(_ends_in_quotes() != is_odd), line, quote_if(_ends_in_quotes())
    )
    is_invalid_header = col("is_header") & (is_odd | (line == "") | line.contains("\r"))
    return is_well_quoted(balanced_line) & ~is_invalid_header


def _assemble_records(lines: DataFrame, num_partitions: int) -> DataFrame:
    """Reassemble each record's ``text`` from its lines. Only multiline records are shuffled."""
    is_multiline = col("is_odd") | _ends_in_quotes()
    sorted_lines = sort_array(
        collect_list(struct("file_block_start", "position", "line"))
    )
    multiline_df = (
        lines.filter(is_multiline)
        .withColumn("record", expr("(odd_lines + 1) div 2"))
        .repartition(num_partitions, "file_path", "record")
        .groupBy("file_path", "record")
        .agg(array_join(sorted_lines["line"], "\n").alias("text"))
    )
    single_line_df = lines.filter(
        ~is_multiline & (col("line") != "")
    ).withColumnRenamed("line", "text")
    return single_line_df.select("file_path", "text").unionByName(
        multiline_df.drop("record")
    )


def _fields(records: DataFrame, num_fields: int) -> DataFrame:
    error_message = concat(
        "file_path", lit(f" has a record without exactly {num_fields} fields")
    )
    validated_fields = when(size("fields") == num_fields, col("fields")).otherwise(
        raise_error(error_message)
    )
    return (
        records.withColumn("fields", split_fields(col("text")))
        .withColumn("fields", validated_fields)
        .select(
            [unquote_field(get("fields", i)).alias(f"_{i}") for i in range(num_fields)]
        )
    )
