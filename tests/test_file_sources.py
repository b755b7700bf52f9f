"""Tests for the CSV and JSON readers. The malformed lines and edge-case strings are synthetic."""

import csv
import gzip
import io
import json
import re
from itertools import product

import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, spark_partition_id
from pyspark.sql.types import StructType

from cardrisk.inputs import RawExportInputs
from cardrisk.operators.cleaning import RepeatedKeyError, clean_categories
from cardrisk.plans.loading import load_transaction_files
from cardrisk.settings import DEFAULT_LAYOUT
from cardrisk.sources import schemas
from cardrisk.sources.category_json import read_category_codes
from cardrisk.sources.csv_files import (
    CsvFiles,
    parse_csv_files,
    read_csv,
    read_whole_files,
)
from tests.comparison import assert_same_rows, collect_rows
from tests.samples import table, write_export

NOTES_SCHEMA = StructType().add("id", "long").add("note", "string")
SPARK_EXCEPTIONS = (PySparkException, Py4JJavaError)


def to_csv(rows, line_end: str = "\n", **dialect) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator=line_end, **dialect).writerows(
        [NOTES_SCHEMA.names, *rows]
    )
    return buffer.getvalue()


def generate_short_texts(alphabet: str) -> list[tuple[int, str]]:
    texts = ["".join(chars) for n in (1, 2, 3) for chars in product(alphabet, repeat=n)]
    return list(enumerate(texts))


def parse_csv_contents(spark, *contents: str, **options):
    files = [
        {"file_name": f"{i}.csv", "content": text} for i, text in enumerate(contents)
    ]
    return parse_csv_files(
        table(spark, "transaction_files", files), NOTES_SCHEMA, **options
    )


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
@pytest.mark.parametrize("alphabet", ['a ,"\\#é', 'a,"\n\r'])
def test_read_csv_preserves_text_except_line_endings(
    spark, tmp_path, alphabet, line_end
):
    rows = generate_short_texts(alphabet)
    path = tmp_path / "notes.csv"
    path.write_bytes(to_csv(rows, line_end, quoting=csv.QUOTE_NONNUMERIC).encode())
    expected = [(row_id, text.replace(line_end, "\n")) for row_id, text in rows]
    notes_df = read_csv(spark, str(path), NOTES_SCHEMA, multiline="\n" in alphabet)
    assert_same_rows(collect_rows(notes_df), expected)


def test_read_csv_resolves_columns_by_name_and_keeps_malformed_rows(spark, tmp_path):
    path = tmp_path / "notes.csv"
    path.write_text(
        'extra,note,id\nx,007,1\nx,"",two\nx\nx, a ,99999999999999999999,surplus\n'
    )
    expected = [(1, "007"), (None, None), (None, None), (None, " a ")]
    assert collect_rows(read_csv(spark, str(path), NOTES_SCHEMA)) == expected


def test_unterminated_quote_does_not_consume_next_line(spark, tmp_path):
    path = tmp_path / "notes.csv"
    path.write_text(
        'id,note\n1,"cut, o\n2,plain\n3,"also, cu\n4,"whole, again"\n5,screen 5"\n'
    )
    assert [row.id for row in read_csv(spark, str(path), NOTES_SCHEMA).collect()] == [
        1,
        2,
        3,
        4,
        5,
    ]


@pytest.mark.parametrize(
    "records",
    [
        '1,"cut\n2,b\n',
        '"cut\n2,b\n3,screen 5"\n',
        '1,"cut\n2,"cut\n3,c\n',
        "1\n",
        "1,a,b\n",
    ],
)
def test_malformed_record_raises_in_multiline_mode(spark, tmp_path, records):
    path = tmp_path / "notes.csv"
    path.write_text(f"id,note\n{records}")
    with pytest.raises((ValueError, *SPARK_EXCEPTIONS)):
        read_csv(spark, str(path), NOTES_SCHEMA, multiline=True).count()


def test_read_csv_allows_missing_columns_unless_required(spark, tmp_path):
    path = tmp_path / "notes.csv"
    path.write_text("note\na\n")
    assert collect_rows(read_csv(spark, str(path), NOTES_SCHEMA)) == [(None, "a")]
    with pytest.raises(ValueError, match="no column named id"):
        read_csv(spark, str(path), NOTES_SCHEMA, required=["id"])


def test_read_csv_uses_per_file_headers(spark, tmp_path):
    (tmp_path / "a.csv").write_text("id,note\n1,2\n")
    (tmp_path / "b.csv").write_text("note,id\n3,4\n")
    parsed_df = parse_csv_files(read_whole_files(spark, str(tmp_path)), NOTES_SCHEMA)
    assert sorted(collect_rows(parsed_df)) == [("a.csv", 1, "2"), ("b.csv", 4, "3")]

    (tmp_path / "c [50%].csv.gz").write_bytes(gzip.compress(b'\n\nx,"id"\n5,6\n'))
    (tmp_path / "d.csv").write_text("id\n7\n", encoding="utf-8-sig")
    (tmp_path / "e.csv").touch()
    notes_df = read_csv(spark, str(tmp_path), NOTES_SCHEMA, required=["id"])
    assert sorted(collect_rows(notes_df)) == [(1, "2"), (4, "3"), (6, None), (7, None)]


def test_read_csv_uses_first_case_sensitive_column_match(spark, tmp_path):
    path = tmp_path / "notes.csv"
    path.write_text("Note,id,note,note\na,1,b,c\n")
    notes_df = CsvFiles(spark, str(path)).read(NOTES_SCHEMA, keep_undeclared=True)
    assert collect_rows(notes_df) == [(1, "b", {"Note": "a"})]


def test_read_csv_splits_file_with_single_line_records(spark, configure, tmp_path):
    configure("spark.sql.files.maxPartitionBytes", "4096")
    path = tmp_path / "notes.csv"
    path.write_text(to_csv((i, 'a, "b"') for i in range(2_000)))
    notes_df = read_csv(spark, str(path), NOTES_SCHEMA)
    assert notes_df.select(spark_partition_id()).distinct().count() > 4
    assert notes_df.filter(col("note") == 'a, "b"').count() == 2_000


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_multiline_mode_splits_file_with_single_line_records(
    spark, configure, tmp_path, line_end
):
    configure("spark.sql.files.maxPartitionBytes", "4096")
    single_line_rows = [(i, 'a, "b"') for i in range(2_000)]
    (tmp_path / "plain.csv").write_bytes(to_csv(single_line_rows, line_end).encode())
    (tmp_path / "spanning [50%].csv").write_bytes(b'id,note\n-1,"a\n2,b"\n')
    (tmp_path / "stray.csv").write_bytes(b"id,note\n-2,a\rb\n")
    notes_df = read_csv(spark, str(tmp_path), NOTES_SCHEMA, multiline=True)
    assert (
        notes_df.filter("id >= 0").select(spark_partition_id()).distinct().count() > 4
    )
    assert_same_rows(
        collect_rows(notes_df), [*single_line_rows, (-1, "a\n2,b"), (-2, "a\rb")]
    )


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_read_csv_splits_large_file_with_multiline_fields(
    spark, configure, tmp_path, line_end
):
    configure("spark.sql.files.maxPartitionBytes", "4096")
    multi_block_row = (-1, '7,"like a record"\n\n' * 1_000)
    rows = [*generate_short_texts('a ,"\n\r🏙'), multi_block_row] * 4
    text = to_csv(rows, line_end, quoting=csv.QUOTE_NONNUMERIC)
    (tmp_path / "notes [50%].csv").write_bytes(
        f"{text}{line_end}-2,".encode("utf-8-sig")
    )
    notes_df = read_csv(spark, str(tmp_path), NOTES_SCHEMA, multiline=True)
    expected = [(row_id, note.replace(line_end, "\n")) for row_id, note in rows]
    assert_same_rows(collect_rows(notes_df), [*expected, (-2, None)])
    partition_sizes = notes_df.groupBy(spark_partition_id()).count().collect()
    assert max(row["count"] for row in partition_sizes) < len(rows) / 2


def test_read_csv_preserves_records_in_large_unsplittable_files(
    spark, configure, tmp_path
):
    configure("spark.sql.files.maxPartitionBytes", "4096")
    rows = [(i, "a\nb") for i in range(1_000)]
    (tmp_path / "sound.csv").write_text(to_csv(rows))
    (tmp_path / "late header.csv").write_text(f"\n{to_csv(rows)}")
    (tmp_path / "inches [50%].csv").write_text(f'{to_csv(rows)}-1,5"\n-2,c\n-3,7"\n')
    notes_df = read_csv(spark, str(tmp_path), NOTES_SCHEMA, multiline=True)
    assert_same_rows(
        collect_rows(notes_df), [*rows * 3, (-1, '5"'), (-2, "c"), (-3, '7"')]
    )


@pytest.mark.parametrize(
    "records", ['1,"cut\n', '1,"cut\n2,"cut\n', "1\n", '1,"a\nb",c\n']
)
def test_malformed_record_raises_in_large_multiline_file(
    spark, configure, tmp_path, records
):
    configure("spark.sql.files.maxPartitionBytes", "4096")
    path = tmp_path / "notes.csv"
    path.write_text(to_csv((i, "a\nb") for i in range(1_000)) + records)
    with pytest.raises((ValueError, *SPARK_EXCEPTIONS)):
        read_csv(spark, str(path), NOTES_SCHEMA, multiline=True).count()


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_parse_csv_files_preserves_text(spark, line_end):
    rows = [*generate_short_texts('a ,"\\#🏙\u2028'), (-1, '", ' * 50_000)]
    assert_same_rows(
        collect_rows(
            parse_csv_contents(spark, to_csv(rows, line_end)).drop("file_name")
        ),
        rows,
    )


def test_parse_csv_files_uses_per_file_headers(spark):
    parsed_df = parse_csv_contents(
        spark,
        '\n\r\n"note",extra,id\r\n,"a,b",1\r\n\r\n"",x,2,surplus\nshort\n"cut, off\na,x,1.0',
        "\N{BYTE ORDER MARK}id,Note\n9223372036854775807,a\n9223372036854775808,a\n,\n",
        "id,note\n",
        "",
    )
    assert_same_rows(
        collect_rows(parsed_df),
        [
            ("0.csv", 1, None),
            ("0.csv", 2, None),
            ("0.csv", None, "short"),
            ("0.csv", None, '"cut'),
            ("0.csv", None, "a"),
            ("1.csv", 2**63 - 1, None),
            ("1.csv", None, None),
            ("1.csv", None, None),
        ],
    )


def test_parse_csv_files_repartitions_large_file(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    parsed_df = parse_csv_contents(
        spark, to_csv([(1, "same")] * 4_000), to_csv([(2, "b")]), large_file_bytes=100
    )
    partition_sizes = [
        row["count"]
        for row in parsed_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 4_001
    assert max(partition_sizes) < 700


def test_loaded_sample_files_match_python_csv_reader(spark, medium_dir):
    def try_cast(text: str | None, data_type: str):
        if not text or data_type == "string":
            return text or None
        limit = 2**63 if data_type == "bigint" else 2**31
        return (
            int(text)
            if re.fullmatch(r"-?\d+", text) and -limit <= int(text) < limit
            else None
        )

    columns = [
        (field.name, field.dataType.simpleString()) for field in schemas.TRANSACTIONS
    ]
    expected = [
        (
            file["file_name"],
            *[try_cast(row.get(name), data_type) for name, data_type in columns],
        )
        for file in pq.read_table(f"{medium_dir}/transaction_files.parquet").to_pylist()
        for row in csv.DictReader(io.StringIO(file["content"], newline=""))
    ]
    assert_same_rows(collect_rows(load_transaction_files(spark, medium_dir)), expected)


def test_category_json_is_parsed_into_rows(spark, tmp_path):
    categories = {
        "0937": 'Tea, "Crêpes" ',
        "1003": "Ferries",
        "1004": "Ferries",
        "1": None,
        "x": "?",
    }
    path = tmp_path / "codes.json"
    path.write_text(json.dumps(categories, indent=2), encoding="utf-8-sig")
    expected = list(zip([937, 1003, 1004, 1, None], categories.values(), strict=True))
    assert (
        collect_rows(clean_categories(read_category_codes(spark, str(path))))
        == expected
    )


def test_malformed_category_json_raises(spark, tmp_path):
    path = tmp_path / "codes.json"
    path.write_text('{"1001": "Tea",')
    with pytest.raises(SPARK_EXCEPTIONS):
        read_category_codes(spark, str(path)).collect()


@pytest.mark.parametrize(
    "text", ['{"0937": "a", "937": "b"}', '{"0937": "a", "0937": "a"}']
)
def test_duplicate_category_code_raises(spark, tmp_path, text):
    input_dir = write_export(tmp_path)
    (tmp_path / DEFAULT_LAYOUT.categories).write_text(text)
    with pytest.raises(RepeatedKeyError, match="mcc_code .* 937"):
        RawExportInputs(spark, input_dir).categories.collect()
