"""Test data builders. All cards, people, places and corrupted values are synthetic."""

import csv
import json
import random
from collections.abc import Iterable
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cardrisk.operators.cleaning import clean_transactions
from cardrisk.settings import DEFAULT_LAYOUT
from cardrisk.sources import schemas

SCHEMAS = {
    "card_transactions": schemas.TRANSACTIONS,
    "card_refunds": schemas.REFUNDS,
    "payment_cards": schemas.CARDS,
    "cardholders": schemas.HOLDERS,
    "mcc_codes": schemas.CATEGORY_CODES,
    "fraud_labels": schemas.FRAUD_LABELS,
    "transaction_files": schemas.WHOLE_FILES,
}
LOWEST_ID, HIGHEST_ID = -(2**63), 2**63 - 1


def make_payment(**overrides) -> dict:
    """Build a transaction that defaults to $1.00 on card 1, at noon and without errors."""
    defaults = {
        "date": "2024-01-15 12:00:00",
        "card_id": 1,
        "amount": "$1.00",
        "merchant_id": 1,
        "merchant_city": "Ashby",
        "zip": "00937",
        "mcc": 1001,
    }
    return defaults | overrides


def assign_ids(payments: Iterable[dict], start: int = 0) -> list[dict]:
    """Assign an ID to each transaction that does not already have one."""
    return [{"id": row_id} | row for row_id, row in enumerate(payments, start)]


def make_arrow_table(table_name: str, rows: Iterable[dict]) -> pa.Table:
    """Build an Arrow table with the named input schema; omitted columns are null."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(SCHEMAS[table_name]))


def table(spark: SparkSession, table_name: str, rows: Iterable[dict]) -> DataFrame:
    """Return the result of :func:`make_arrow_table` as a Spark DataFrame."""
    return spark.createDataFrame(make_arrow_table(table_name, rows))


def make_df(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Build a DataFrame from tuples and a DDL schema.

    Coalescing makes Spark evaluate expressions in tasks instead of folding them in the optimizer.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema)).coalesce(
        1
    )


def transactions(spark: SparkSession, payments: Iterable[dict]) -> DataFrame:
    """Build a DataFrame of raw transactions."""
    return table(spark, "card_transactions", assign_ids(payments))


def purchases(spark: SparkSession, payments: Iterable[dict]) -> DataFrame:
    """Build a DataFrame of cleaned transactions."""
    return clean_transactions(transactions(spark, payments))


def write_tables(output_dir: Path, **tables: list[dict]) -> str:
    """Write all input tables as Parquet files; omitted tables are written empty."""
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def write_export(output_dir: Path, **tables: list[dict]) -> str:
    """Write raw export files, with the CSV columns reversed and an extra column prepended."""
    output_dir.mkdir(exist_ok=True)
    for file_name, table_name in [
        (DEFAULT_LAYOUT.transactions, "card_transactions"),
        (DEFAULT_LAYOUT.cards, "payment_cards"),
        (DEFAULT_LAYOUT.holders, "cardholders"),
    ]:
        with (output_dir / file_name).open("w", newline="", encoding="utf-8") as file:
            columns = ["batch", *reversed(SCHEMAS[table_name].names)]
            writer = csv.DictWriter(file, columns, lineterminator="\n")
            writer.writeheader()
            writer.writerows(tables.get(table_name, []))
    categories = {row["code"]: row["label"] for row in tables.get("mcc_codes", [])}
    (output_dir / DEFAULT_LAYOUT.categories).write_text(
        json.dumps(categories, indent=2), encoding="utf-8"
    )
    return str(output_dir)


def make_edge_case_tables() -> dict[str, list[dict]]:
    """Build dense, dirty tables that trigger every rule, with a third of the rows on one card."""
    rng = random.Random(7)
    rows = assign_ids(_make_edge_case_payment(rng) for _ in range(2_400))
    rows += [
        {"id": LOWEST_ID},
        make_payment(id=HIGHEST_ID, amount="9,999,999,999,999.99", card_id=40),
    ]
    labels = [
        {
            "transaction_id": row["id"],
            "is_fraud": rng.choice([True, None, *[False] * 10]),
        }
        for row in rng.sample(rows, 1_200)
    ]
    rows += (
        rng.choices(rows, k=100)
        + [make_payment(id=-5, card_id=2, errors="Bad PIN")] * 60
    )
    rng.shuffle(rows)
    return {
        "card_transactions": rows,
        "payment_cards": [
            _make_edge_case_card(rng, i) for i in [LOWEST_ID, HIGHEST_ID, *range(30)]
        ],
        "cardholders": [_make_edge_case_holder(rng, i) for i in range(8)],
        "mcc_codes": [
            {"code": "0937", "label": 'Tea, "Coffee" \\ Crêpes'},
            {"code": "1001", "label": "Ferries"},
            {"code": "1002", "label": "Ferries"},
            {"code": "1003", "label": None},
            {"code": "1004", "label": "Unknown"},
            {"code": "0000", "label": ""},
            {"code": "9999", "label": "Never used"},
        ],
        "fraud_labels": labels,
    }


_INVALID_AMOUNTS = [
    None,
    "",
    " ",
    "n/a",
    "NaN",
    "($5.00)",
    "5 €",
    "$-7.64",
    "-$7.64",
    "$0.004",
    "\t5",
]
_EDGE_AMOUNTS = [
    "$0.005",
    "10",
    "$50.00",
    "50.01",
    " $200.00 ",
    "$1,000.00",
    "1.5e2",
    "+.5",
    "7.",
]
_INVALID_TIMES = [
    None,
    "",
    "pending",
    "2024-02-30 12:00:00",
    "2024-03-01T12:00:00",
    "2024-3-1 1:00:00",
]
_EDGE_TIMES = [
    "2024-03-10 02:30:00",
    "2023-11-05 01:30:00",
    "2024-03-01 00:00:00",
    "2024-02-29 05:59:59",
    "2024-02-29 06:00:00",
    "2023-12-31 23:59:59",
    "2024-01-01 00:00:00",
    "1969-12-31 23:59:59",
    "1970-01-01 00:00:00",
    "0001-01-03 00:00:00",
    "1582-10-10 12:00:00",
    "9999-12-31 23:59:59",
]
_CITIES = [
    None,
    "Ashby",
    "ASHBY",
    "Ashby ",
    "Rév",
    "Re\u0301v",
    'A, "B"',
    "a\nb",
    "C:\\",
    "🏙",
]
_ERRORS = [
    "",
    " ",
    "Bad PIN",
    "Bad CVV",
    "bad pin",
    "Bad PIN, Timeout",
    "Timeout,Timeout",
    ", ,",
]


def _make_edge_case_payment(rng: random.Random) -> dict:
    base_time = datetime(2024, 2, 24) + timedelta(
        rng.randrange(18), hours=rng.choice([0, 2, 23])
    )
    typical_time = str(base_time + timedelta(minutes=5 * rng.randrange(12)))
    typical_amount = f"${rng.lognormvariate(3.5, 1.5):,.2f}"
    return {
        "date": rng.choice([*[typical_time] * 150, *_EDGE_TIMES, *_INVALID_TIMES]),
        "card_id": rng.choice(
            [1, rng.choice([None, LOWEST_ID, HIGHEST_ID]), rng.randrange(36)]
        ),
        "amount": rng.choice(
            [*[typical_amount] * 70, *_EDGE_AMOUNTS, *_INVALID_AMOUNTS]
        ),
        "merchant_id": rng.choice([None, 0, HIGHEST_ID, *range(1, 40)]),
        "merchant_city": rng.choice([*["ONLINE"] * 10, *_CITIES]),
        "zip": rng.choice([None, "00937", "937.0", "937.00", "937.0\n", "$"]),
        "mcc": rng.choice([None, 0, 937, 1001, 1002, 1003, 1004, -1, 2**31 - 1]),
        "errors": rng.choice([*[None] * 16, *_ERRORS]),
    }


def _make_edge_case_card(rng: random.Random, card_id: int) -> dict:
    return {
        "id": card_id,
        "client_id": None if card_id % 11 == 7 else card_id % 10,
        "card_brand": rng.choice([None, "Orbit", "ORBIT"]),
        "card_type": rng.choice([None, "Debit", "Prepaid, reloadable"]),
        "card_on_dark_web": ["No", "Yes", "Yes", "YES", "Yes ", None][card_id % 6],
        "credit_limit": rng.choice([None, "$0", "none", "$7491", "-$1,863.845"]),
        "has_chip": rng.choice([None, "YES", "NO"]),
        "year_pin_last_changed": rng.choice([None, 2014]),
    }


def _make_edge_case_holder(rng: random.Random, user_id: int) -> dict:
    return {
        "id": user_id,
        "current_age": rng.choice([None, 18, 2**31 - 1]),
        "gender": rng.choice([None, "Female", " male"]),
        "credit_score": [599, 600, 699, 700, 799, 800, None, 420][user_id],
        "yearly_income": rng.choice(
            [None, "$38,638", "38638.4", "-$99,999.99", "retired"]
        ),
        "num_credit_cards": rng.choice([None, 2]),
    }
