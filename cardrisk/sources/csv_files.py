"""CSV readers that apply a schema by header name.

Spark applies a CSV schema by position, so both readers load fields as strings and select them by
exact name, using the first occurrence of a duplicate name. Missing columns, empty fields and values
that cannot be cast become null; the row is kept. Columns outside the schema can optionally be kept
as strings in the ``undeclared`` map.
"""

import csv
import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from posixpath import basename

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_position,
    array_remove,
    bool_or,
    col,
    count_if,
    create_map,
    get,
    lit,
    ltrim,
    map_from_arrays,
    nvl,
    octet_length,
    posexplode_outer,
    replace,
    split,
    transform,
    transform_values,
)
from pyspark.sql.types import StructType

from cardrisk.functions.csv_text import (
    unquote_field,
    has_unbalanced_quotes,
    split_fields,
)
from cardrisk.operators.reshaping import union_all
from cardrisk.sources.csv_records import read_multiline_records
from cardrisk.sources.folders import first_line, path_of_uri

LARGE_FILE_BYTES = 4 * 1024 * 1024
UNDECLARED_COLUMN = "undeclared"

_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"
_HEADER_THREADS = 16
_INNER_CR_OR_ONLY_BLANKS = r"\r(?!\z)|^(?!\r\z)[\x00-\x20]++\z"


class CsvFiles:
    """Reader for a CSV file, or a folder of CSV files whose headers may differ.

    By default each line is one record, so large files are split across tasks and a malformed line
    cannot affect other lines. Set ``multiline`` if quoted fields may span lines. A malformed record
    then fails the job, because it may have consumed subsequent records. Large files are still split
    and their records reassembled, unless stray quotes or a misplaced header force a single-task
    read. Text is preserved, except that in a CRLF file, a CRLF inside a quoted field is normalized
    to LF.
    """

    def __init__(self, spark: SparkSession, path: str, multiline: bool = False):
        self._spark = spark
        self._path = path
        self._multiline = multiline
        files = sorted(map(path_of_uri, spark.read.text(path).inputFiles()))
        self._by_header = defaultdict(list)
        with ThreadPoolExecutor(_HEADER_THREADS) as pool:
            for file, line in zip(files, pool.map(partial(first_line, spark), files)):
                if line is not None:
                    (header,) = csv.reader([line.removeprefix(_BYTE_ORDER_MARK)])
                    self._by_header[tuple(header)].append(file)

    @property
    def column_names(self) -> list[str]:
        """The sorted, distinct column names across all headers."""
        return sorted({name for header in self._by_header for name in header})

    def read(
        self,
        schema: StructType,
        required: Sequence[str] = (),
        keep_undeclared: bool = False,
    ) -> DataFrame:
        """Read the records from all files. Every header must contain the ``required`` columns."""
        for header, files in self._by_header.items():
            if missing_columns := [name for name in required if name not in header]:
                raise ValueError(
                    f"{files[0]} has no column named {', '.join(missing_columns)}"
                )
        irregular_files = self._irregular_files() if self._multiline else {}
        typed_dfs = [
            _apply_schema(raw_df, header, schema)
            for header, files in self._by_header.items()
            for raw_df in self._readings(header, files, irregular_files)
        ]
        records = union_all(
            typed_dfs or [_apply_schema(self._spark.range(0), (), schema)]
        )
        return records if keep_undeclared else records.drop(UNDECLARED_COLUMN)

    def _readings(
        self, header: Sequence[str], files: list[str], irregular_files: dict[str, bool]
    ) -> Iterator[DataFrame]:
        """Yield one DataFrame of string fields for each read strategy the files require."""
        if regular_files := [
            file for file in files if basename(file) not in irregular_files
        ]:
            yield self._fields(header, regular_files, False)
        unsplit_names = {
            name for name, is_split in irregular_files.items() if not is_split
        }
        if split_files := [
            file for file in files if irregular_files.get(basename(file))
        ]:
            raw_df, skipped_names = read_multiline_records(
                self._spark, _escape_glob_paths(split_files), len(header)
            )
            unsplit_names |= skipped_names
            yield raw_df
        if unsplit_files := [file for file in files if basename(file) in unsplit_names]:
            yield self._fields(header, unsplit_files, True)

    def _fields(
        self, header: Sequence[str], files: list[str], whole_file: bool
    ) -> DataFrame:
        reader = self._spark.read.schema(
            ", ".join(f"_{i} string" for i in range(len(header)))
        )
        if self._multiline:
            strict_options = {
                "mode": "FAILFAST",
                "unescapedQuoteHandling": "RAISE_ERROR",
            }
            reader = reader.options(
                multiLine=whole_file, columnPruning=False, **strict_options
            )
        paths = (
            self._path
            if [files] == list(self._by_header.values())
            else _escape_glob_paths(files)
        )
        return reader.csv(paths, header=True, escape='"')

    def _irregular_files(self) -> dict[str, bool]:
        """Find the files that would parse differently if read line by line.

        Return a mapping from file name to whether Spark splits the file across tasks. Raise
        ``ValueError`` for an unclosed quote, which Spark would let consume the rest of the file.
        """
        line = col("value")
        is_irregular = (line.contains("\r") | (line < "!")) & line.rlike(
            _INNER_CR_OR_ONLY_BLANKS
        )
        has_mixed_line_endings = bool_or(line.endswith("\r")) & bool_or(
            ~line.endswith("\r")
        )
        file_stats = (
            self._spark.read.text(self._path, lineSep="\n")
            .groupBy("_metadata.file_path")
            .agg(
                count_if(has_unbalanced_quotes(line)).alias("open_lines"),
                (bool_or(is_irregular) | has_mixed_line_endings).alias("is_irregular"),
                (F.max("_metadata.file_block_start") > 0).alias("is_split"),
            )
            .filter("open_lines > 0 OR is_irregular")
            .collect()
        )
        if unbalanced_files := [row for row in file_stats if row.open_lines % 2]:
            raise ValueError(
                f"{unbalanced_files[0].file_path} has a quote without a partner"
            )
        # Key by file name, because Spark can format the same file's URI in different ways.
        return {
            basename(path_of_uri(row.file_path)): row.is_split for row in file_stats
        }


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType,
    *,
    required: Sequence[str] = (),
    multiline: bool = False,
) -> DataFrame:
    """Read the columns declared in ``schema`` using :class:`CsvFiles`."""
    return CsvFiles(spark, path, multiline).read(schema, required)


def read_whole_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each file into one ``(file_name, content)`` row, as expected by :func:`file_lines`."""
    files_df = spark.read.text(path, wholetext=True)
    return files_df.select("_metadata.file_name", col("value").alias("content"))


def parse_csv_files(
    files_df: DataFrame, schema: StructType, large_file_bytes: int = LARGE_FILE_BYTES
) -> DataFrame:
    """Parse ``(file_name, content)`` rows into one typed row per line, using each file's header.

    Empty lines are skipped and all other data lines are kept: short lines are padded with nulls
    and extra fields are ignored. Fields must not span lines.
    """
    lines = file_lines(files_df, schema, large_file_bytes).filter(
        col("line_number") > 0
    )
    return lines.select("file_name", *schema.names)


def file_lines(
    files_df: DataFrame, schema: StructType, large_file_bytes: int = LARGE_FILE_BYTES
) -> DataFrame:
    """Explode whole files into one row per non-empty ``line``, with raw and parsed columns.

    Each row has the ``file_name``, the ``line_number`` (0 for the header), the ``header`` names,
    the raw ``fields``, the typed columns and the ``undeclared`` map. Small files are parsed without
    a shuffle. Lines from files larger than ``large_file_bytes`` are repartitioned first, which
    requires a second scan. With a threshold of 0, all lines are repartitioned after a single scan.
    """
    is_large = (
        octet_length("content") > large_file_bytes if large_file_bytes else lit(True)
    )
    lines = _split_numbered_lines(
        files_df.withColumn("is_large", is_large), schema.names
    )
    repartitioned_lines = lines.filter("is_large").repartition(
        "file_name", "line_number"
    )
    raw_columns = {
        name: get("fields", col("positions")[i]) for i, name in enumerate(schema.names)
    }
    typed_columns = {
        f.name: unquote_field(col(f.name)).try_cast(f.dataType) for f in schema
    }
    undeclared_map = transform_values(
        "other_positions", lambda _, i: unquote_field(get("fields", i))
    )
    return (
        lines.filter("NOT is_large")
        .unionByName(repartitioned_lines)
        .withColumn("fields", split_fields(col("line")))
        .withColumns(raw_columns)
        .withColumns({**typed_columns, UNDECLARED_COLUMN: undeclared_map})
        .select(
            "file_name",
            "line_number",
            "line",
            "header",
            "fields",
            *typed_columns,
            UNDECLARED_COLUMN,
        )
    )


def _split_numbered_lines(
    files_df: DataFrame, column_names: Sequence[str]
) -> DataFrame:
    """Split files into numbered lines and add each column's header index (-1 if missing)."""

    def get_header_index(name: str | Column) -> Column:
        return array_position("header", name).cast("int") - 1

    content = ltrim("content", lit(_BYTE_ORDER_MARK))
    lines = array_remove(split(replace(content, lit("\r\n"), lit("\n")), "\n"), "")
    header = split_fields(get("lines", 0))
    header = transform(header, lambda field: nvl(unquote_field(field), lit("")))
    undeclared_names = array_except("header", lit(list(column_names)))
    undeclared_indexes = map_from_arrays(
        undeclared_names, transform(undeclared_names, get_header_index)
    )
    return (
        files_df.withColumn("lines", lines)
        .withColumn("header", header)
        .withColumns(
            {
                "positions": array(*map(get_header_index, column_names)),
                "other_positions": undeclared_indexes,
            }
        )
        .select("*", posexplode_outer("lines").alias("line_number", "line"))
        .filter(col("line_number") >= 0)
    )


def _escape_glob_paths(paths: list[str]) -> list[str]:
    return [re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path) for path in paths]


def _apply_schema(
    raw_df: DataFrame, header: Sequence[str], schema: StructType
) -> DataFrame:
    def get_column(name: str) -> Column:
        return col(f"_{header.index(name)}") if name in header else lit(None)

    undeclared_names = [
        name for name in dict.fromkeys(header) if name not in schema.names
    ]
    undeclared_map = create_map(
        *[arg for name in undeclared_names for arg in (lit(name), get_column(name))]
    )
    return raw_df.select(
        *[get_column(f.name).try_cast(f.dataType).alias(f.name) for f in schema],
        undeclared_map.cast("map<string, string>").alias(UNDECLARED_COLUMN),
    )
