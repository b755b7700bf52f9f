"""Analysis inputs, loaded from Parquet tables or raw export files."""

from abc import ABC, abstractmethod
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit, try_element_at, when
from pyspark.sql.types import StructType

from cardrisk.operators import cleaning
from cardrisk.settings import DEFAULT_LAYOUT, ExportLayout
from cardrisk.sources import schemas
from cardrisk.sources.category_json import read_category_codes
from cardrisk.sources.csv_files import (
    UNDECLARED_COLUMN,
    CsvFiles,
    file_lines,
    parse_csv_files,
)
from cardrisk.sources.workspace import materialize


class Inputs(ABC):
    """Transactions and their three lookup tables, loaded lazily from one directory.

    Subclasses supply the raw tables; this class cleans them for the operators.
    """

    transactions: DataFrame
    raw_cards: DataFrame
    raw_holders: DataFrame
    category_codes: DataFrame

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    @cached_property
    def purchases(self) -> DataFrame:
        """Positive-amount transactions, with parsed amounts and timestamps."""
        return cleaning.clean_transactions(self.transactions)

    @cached_property
    def cards(self) -> DataFrame:
        """Cleaned cards, one row per ``card_ref_id``."""
        return self._keyed(cleaning.clean_cards(self.raw_cards), "card_ref_id")

    @cached_property
    def holders(self) -> DataFrame:
        """Cleaned cardholders, one row per ``user_id``."""
        return self._keyed(cleaning.clean_holders(self.raw_holders), "user_id")

    @cached_property
    def categories(self) -> DataFrame:
        """Cleaned merchant categories, one row per ``mcc_code``."""
        return self._keyed(cleaning.clean_categories(self.category_codes), "mcc_code")

    @abstractmethod
    def _keyed(self, lookup_df: DataFrame, key: str) -> DataFrame:
        """Return the lookup table, validating key uniqueness unless the source guarantees it."""


@dataclass(frozen=True)
class ParsedTransactions:
    """Parsed transactions materialized in columnar form, with their CSV header column names."""

    parsed: DataFrame
    column_names: list[str]

    @property
    def transactions(self) -> DataFrame:
        """The raw schema columns, plus the map of ``undeclared`` columns."""
        return self.parsed.select(*schemas.TRANSACTIONS.names, UNDECLARED_COLUMN)

    @property
    def purchases(self) -> DataFrame:
        """Positive-amount transactions, equivalent to ``Inputs.purchases``."""
        return self.parsed.filter(col("amount_value") > 0).drop(UNDECLARED_COLUMN)

    @property
    def undeclared(self) -> dict[str, Column]:
        """Columns outside the schema, keyed by header name (which may not be valid in Spark)."""
        names = [
            name for name in self.column_names if name not in schemas.TRANSACTIONS.names
        ]
        return {name: try_element_at(UNDECLARED_COLUMN, lit(name)) for name in names}


class CsvInputs(Inputs):
    """Inputs with CSV transactions, which a job should parse only once."""

    @abstractmethod
    def read_once(self) -> ParsedTransactions:
        """Parse the transaction files in one pass and materialize them in the shared directory."""


class ParquetInputs(Inputs):
    """Curated ``<table>.parquet`` files or directories whose lookup keys are known to be unique."""

    @cached_property
    def transactions(self) -> DataFrame:
        return self._read("card_transactions", schemas.TRANSACTIONS)

    @cached_property
    def raw_cards(self) -> DataFrame:
        return self._read("payment_cards", schemas.CARDS)

    @cached_property
    def raw_holders(self) -> DataFrame:
        return self._read("cardholders", schemas.HOLDERS)

    @cached_property
    def category_codes(self) -> DataFrame:
        return self._read("mcc_codes", schemas.CATEGORY_CODES)

    @cached_property
    def labels(self) -> DataFrame:
        """Fraud labels by ``transaction_id``; ``is_fraud`` is null while a case is open."""
        return self._read("fraud_labels", schemas.FRAUD_LABELS)

    @cached_property
    def refunds(self) -> DataFrame:
        """Refunds that merchants submitted separately from the transactions."""
        return self._read("card_refunds", schemas.REFUNDS)

    @cached_property
    def transaction_files(self) -> DataFrame:
        """Whole CSV files of transactions that have not been ingested yet."""
        return self._read("transaction_files", schemas.WHOLE_FILES)

    def as_stored(self, table_name: str) -> DataFrame:
        """Read a table using the schema stored in its Parquet files."""
        return self.spark.read.parquet(f"{self.folder}/{table_name}.parquet")

    def _read(self, table_name: str, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(
            f"{self.folder}/{table_name}.parquet"
        )

    def _keyed(self, lookup_df: DataFrame, key: str) -> DataFrame:
        return lookup_df


class IncrementalInputs(ParquetInputs, CsvInputs):
    """Curated lookup tables, with transactions parsed from ``transaction_files``."""

    @cached_property
    def transactions(self) -> DataFrame:
        return parse_csv_files(self.transaction_files, schemas.TRANSACTIONS).drop(
            "file_name"
        )

    def read_once(self) -> ParsedTransactions:
        header = when(col("line_number") == 0, col("header")).alias("header")
        lines_df = file_lines(
            self.transaction_files, schemas.TRANSACTIONS, large_file_bytes=0
        )
        lines_df = _materialize_parsed_transactions(
            lines_df.select(header, *schemas.TRANSACTIONS.names, UNDECLARED_COLUMN)
        )
        names = lines_df.select(explode("header")).distinct().collect()
        return ParsedTransactions(
            lines_df.filter("header IS NULL").drop("header"),
            sorted(n for (n,) in names),
        )


class RawExportInputs(CsvInputs):
    """A card system's raw export: three CSV datasets and one JSON object.

    The files are unvalidated, so lookup keys are checked for uniqueness on load. Cards and holders
    are parsed once and reused for that check, for profiling and for joins.
    """

    def __init__(
        self, spark: SparkSession, folder: str, layout: ExportLayout = DEFAULT_LAYOUT
    ):
        super().__init__(spark, folder)
        self.layout = layout

    @cached_property
    def transactions(self) -> DataFrame:
        return self._files(self.layout.transactions).read(
            schemas.TRANSACTIONS, ["amount"]
        )

    @cached_property
    def raw_cards(self) -> DataFrame:
        return materialize(
            self._files(self.layout.cards).read(schemas.CARDS, ["id"]), "cards"
        )

    @cached_property
    def raw_holders(self) -> DataFrame:
        holders_df = self._files(self.layout.holders).read(schemas.HOLDERS, ["id"])
        return materialize(holders_df, "holders")

    @cached_property
    def category_codes(self) -> DataFrame:
        return read_category_codes(
            self.spark, f"{self.folder}/{self.layout.categories}"
        )

    def read_once(self) -> ParsedTransactions:
        files = self._files(self.layout.transactions)
        raw_df = files.read(schemas.TRANSACTIONS, ["amount"], keep_undeclared=True)
        return ParsedTransactions(
            _materialize_parsed_transactions(raw_df), files.column_names
        )

    def _files(self, name: str) -> CsvFiles:
        return CsvFiles(self.spark, f"{self.folder}/{name}", self.layout.multiline)

    def _keyed(self, lookup_df: DataFrame, key: str) -> DataFrame:
        return cleaning.require_unique(lookup_df, key)


def _materialize_parsed_transactions(transactions_df: DataFrame) -> DataFrame:
    parsed_df = cleaning.with_time_parts(cleaning.with_amount_value(transactions_df))
    return materialize(parsed_df, "transactions")
