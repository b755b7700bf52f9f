"""Test column expressions against hand-computed examples and Python reference implementations."""

import re
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal, localcontext

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, struct

from cardrisk.functions import bands, clock, predicates
from cardrisk.functions.parsing import parse_money, parse_time, split_error_kinds
from cardrisk.functions.ratios import percentage, ratio, sample_stddev
from tests.samples import make_df

hypothesis_settings = settings(
    max_examples=6, deadline=None, derandomize=True, database=None
)


def evaluate(spark, column_fn, types: str, inputs) -> list:
    """Evaluate ``column_fn`` on each input. Inputs are tuples if ``types`` lists multiple types."""
    type_names = types.split(";")
    schema = ", ".join(f"c{i} {name}" for i, name in enumerate(type_names))
    df = make_df(
        spark, [row if len(type_names) > 1 else (row,) for row in inputs], schema
    )
    return [row[0] for row in df.select(column_fn(*map(col, df.columns))).collect()]


def assert_cases(spark, column_fn, types: str, cases: dict) -> None:
    assert (
        dict(zip(cases, evaluate(spark, column_fn, types, cases), strict=True)) == cases
    )


def round_to_cents(value: Decimal) -> Decimal:
    with localcontext(prec=80):
        return value.quantize(Decimal("0.01"), ROUND_HALF_UP)


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parse_money(spark, configure, ansi):
    configure("spark.sql.ansi.enabled", ansi)
    valid = {
        "$1,234.56": "1234.56",
        "$-77.00": "-77",
        "-$7.64": "-7.64",
        " $ 12 ": "12",
        "$4.125": "4.13",
        "-4.125": "-4.13",
        "$0.004": "0",
        "+.5": "0.5",
        "7.": "7",
        "1.5E2": "150",
        "5e-3": "0.01",
        "1e-999999999": "0",
        "0e99": "0",
        "9999999999999999.99": "9999999999999999.99",
        "0." + "3" * 60: "0.33",
    }
    # Synthetic malformed amounts.
    invalid = [
        None,
        "",
        " ",
        "$",
        ".",
        "n/a",
        "NaN",
        "Infinity",
        "(5)",
        "5 €",
        "1 2",
        "--5",
    ]
    invalid += [
        "\t5",
        "5\n",
        "٥",
        "5d",
        "0x10",
        "1e",
        "1e999999999",
        "9999999999999999.995",
    ]
    cases = {text: Decimal(value) for text, value in valid.items()} | dict.fromkeys(
        invalid
    )
    assert_cases(spark, parse_money, "string", cases)


@hypothesis_settings
@given(st.lists(st.text("0123456789$,.-+e \t", max_size=8), min_size=150, max_size=150))
def test_parse_money_matches_python_reference(spark, texts):
    def expected(text: str) -> Decimal | None:
        number = re.sub("[$,]", "", text).strip(" ")
        if re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)(e[+-]?\d+)?", number):
            return (
                round_to_cents(Decimal(number))
                if abs(Decimal(number)) < 10**16
                else None
            )
        return None

    assert evaluate(spark, parse_money, "string", texts) == [
        expected(text) for text in texts
    ]


def test_parse_time_requires_exact_format(spark):
    # Synthetic malformed timestamps.
    invalid = [
        None,
        "",
        "pending",
        "2024-02-30 12:00:00",
        "2023-02-29 00:00:00",
        "2024-01-01",
    ]
    invalid += ["2024-01-01 24:00:00", "2024-01-01 23:59:60", "2024-01-01T12:00:00"]
    invalid += [
        "2024-01-01 12:00:00Z",
        "2024-01-01 12:00:00.5",
        "2024-01-01 12:00:00\n",
    ]
    invalid += [" 2024-1-01 12:00:00", "0000-00-00 00:00:00", "01/02/2024 02:30"]
    cases = {
        "2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30),
        "2024-02-29 23:59:59": datetime(2024, 2, 29, 23, 59, 59),
    }
    assert_cases(spark, parse_time, "string", cases | dict.fromkeys(invalid))


@pytest.mark.parametrize("zone", ["America/New_York", "Pacific/Apia", "Asia/Kathmandu"])
def test_clock_functions_ignore_session_time_zone(spark, configure, zone):
    configure("spark.sql.session.timeZone", zone)

    def extract_time_parts(text):
        ts = parse_time(text)
        round_trip = clock.from_seconds(clock.to_seconds(ts)) == ts
        return struct(
            clock.hour_start(ts),
            clock.month_start(ts),
            clock.get_weekday_name(ts),
            round_trip,
        )

    cases = {
        "2024-03-10 02:30:00": (
            datetime(2024, 3, 10, 2),
            date(2024, 3, 1),
            "Sunday",
            True,
        ),
        "2011-12-30 12:10:00": (
            datetime(2011, 12, 30, 12),
            date(2011, 12, 1),
            "Friday",
            True,
        ),
        "1969-12-31 23:59:59": (
            datetime(1969, 12, 31, 23),
            date(1969, 12, 1),
            "Wednesday",
            True,
        ),
        "bad": (None, None, None, None),
    }
    assert_cases(spark, extract_time_parts, "string", cases)


def test_percentage_rounds_half_up(spark):
    cases = {
        (23, 160): 14.38,
        (1, 3): 33.33,
        (0, 5): 0.0,
        (0, 0): None,
        (10**13, 10**13): 100.0,
    }
    assert_cases(spark, percentage, "long;long", cases)


def test_ratio_rounds_half_away_from_zero(spark):
    cases = {
        (Decimal("2.01"), 2): 1.01,
        (Decimal("-2.01"), 2): -1.01,
        (Decimal("4999999999.99"), 10**12): 0.0,
        (Decimal("5000000000.00"), 10**12): 0.01,
        (Decimal(10**25), 1): 1e25,
        (Decimal(1), 0): None,
        (None, 1): None,
    }
    assert_cases(spark, ratio, "decimal(28,2);long", cases)


@hypothesis_settings
@given(
    st.lists(
        st.tuples(st.integers(-(10**20), 10**20), st.integers(1, 10**13)), min_size=50
    )
)
def test_ratio_matches_python_reference(spark, pairs):
    inputs = [(Decimal(cents).scaleb(-2), count) for cents, count in pairs]
    with localcontext(prec=80):
        expected = [float(round_to_cents(total / count)) for total, count in inputs]
    assert evaluate(spark, ratio, "decimal(28,2);long", inputs) == expected


def test_sample_stddev_of_constant_amounts(spark):
    amounts = spark.range(0, 1_001, numPartitions=7).select(
        lit(Decimal("0.10")).alias("amount")
    )
    assert amounts.agg(sample_stddev(col("amount"))).first()[0] == 0.0
    assert amounts.limit(1).agg(sample_stddev(col("amount"))).first()[0] is None


def test_band_boundaries(spark):
    amounts = {
        "9.99": "<10",
        "10": "10-50",
        "50": "10-50",
        "50.01": "50-200",
        "200": "50-200",
    }
    amounts = {
        Decimal(text): band for text, band in (amounts | {"200.01": ">200"}).items()
    }
    assert_cases(spark, bands.AMOUNT_BANDS.label, "decimal(18,2)", amounts)
    credit = {
        599: "<600",
        600: "600-699",
        699: "600-699",
        700: "700-799",
        799: "700-799",
    }
    assert_cases(
        spark, bands.CREDIT_BANDS.label, "int", credit | {800: "800+", None: None}
    )
    risk = {
        9: "low",
        10: "medium",
        29: "medium",
        30: "high",
        49: "high",
        50: "critical",
    }
    assert_cases(spark, bands.RISK_BANDS.label, "long", risk)


def test_predicates(spark):
    assert_cases(
        spark, predicates.has_error, "string", {None: False, "": False, " ": True}
    )
    flags = {"Yes": True, "YES": False, "Yes ": False, None: False}
    assert_cases(spark, predicates.is_on_dark_web, "string", flags)
    errors = {"Timeout,Bad CVV": True, "Bad PIN": True, "bad pin": False, None: False}
    assert_cases(spark, predicates.is_credential_error, "string", errors)


def test_night_hours(spark):
    assert_cases(
        spark,
        predicates.is_night,
        "int",
        {0: True, 5: True, 6: False, 23: False, None: False},
    )
    wraparound_cases = {21: False, 22: True, 0: True, 5: True, 6: False}
    assert_cases(
        spark, lambda hour: predicates.is_night(hour, (22, 6)), "int", wraparound_cases
    )


def test_split_error_kinds(spark):
    cases = {
        "B, A,B ": ["B", "A"],
        " , ": [],
        "a,A": ["a", "A"],
        "\tA": ["\tA"],
        None: None,
    }
    assert_cases(spark, split_error_kinds, "string", cases)
