"""Explicit schemas for the input datasets.

Schema inference is avoided because it needs an extra pass over the data and reads postal codes as
numbers. Monetary amounts and timestamps stay strings so that the quality reports see raw values.
"""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


TRANSACTIONS = _build_schema(
    id=LongType(),
    date=StringType(),
    card_id=LongType(),
    amount=StringType(),
    merchant_id=LongType(),
    merchant_city=StringType(),
    zip=StringType(),
    mcc=IntegerType(),
    errors=StringType(),
)

REFUNDS = _build_schema(
    id=LongType(),
    date=StringType(),
    card_id=LongType(),
    amount=StringType(),
    merchant_id=LongType(),
)

CARDS = _build_schema(
    id=LongType(),
    client_id=LongType(),
    card_brand=StringType(),
    card_type=StringType(),
    card_on_dark_web=StringType(),
    credit_limit=StringType(),
    has_chip=StringType(),
    year_pin_last_changed=IntegerType(),
)

HOLDERS = _build_schema(
    id=LongType(),
    current_age=IntegerType(),
    gender=StringType(),
    credit_score=IntegerType(),
    yearly_income=StringType(),
    num_credit_cards=IntegerType(),
)

CATEGORY_CODES = _build_schema(code=StringType(), label=StringType())

FRAUD_LABELS = _build_schema(transaction_id=LongType(), is_fraud=BooleanType())

WHOLE_FILES = _build_schema(file_name=StringType(), content=StringType())
