"""Small test corpora. All text is synthetic."""

import re
from random import Random
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

DOCUMENTS_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
)

# Names that operators use for intermediate or output columns, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = (
    "row key size count kept copy verdict Dropped spans features score fingerprint n_words n_lines "
    "n_tokens edited version pool shard digest each weight position ids part _salt a.b"
).split()

_ASCII_LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)


def split_words(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str) -> str:
    """Lowercase only the ASCII letters A-Z."""
    return text.translate(_ASCII_LOWER)


def generate_prose(seed: int, num_words: int = 120) -> str:
    """Generate sentences of synthetic words and English stop words, about twenty words per line."""
    rng, parts = Random(seed), []
    syllables = (
        "ba ce di fo gu han jel kim lor mut na pe qui ro st th ve wi xy zo".split()
    )
    for _ in range(num_words):
        synthetic_word = "".join(rng.choices(syllables, k=rng.randint(2, 4)))
        parts.append(rng.choice(["the", "of", "and", *[synthetic_word] * 9]))
        parts.append(rng.choices([" ", ", ", ". ", ".\n"], [16, 1, 2, 1])[0])
    return "".join(parts[:-1]) + "."


def edge_case_rows(long_words: int = 40_000) -> list[tuple]:
    """Return rows covering nulls, blank and long texts, duplicate rows and IDs, and extreme IDs."""
    duplicate_row = (7, generate_prose(7), "b")
    return [
        (1, None, "a"),
        (2, "", None),
        (3, " \t\n\x0b\x0c\r\n", "a"),
        (4, "Ünïcode \U0001f600 no break É é\x00 it's <|endoftext|>\r\n\n", "é"),
        (5, generate_prose(5, long_words), "a"),
        (6, generate_prose(60), "b"),
        (6, generate_prose(61), "b"),
        *[duplicate_row] * 3,
        (None, generate_prose(8), "a"),
        (None, generate_prose(9), None),
        (None, None, None),
        (-(2**63), generate_prose(10), "B"),
        (2**63 - 1, generate_prose(10), "B"),
    ]


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text)`` or ``(doc_id, text, source)`` tuples."""
    table = pa.Table.from_pylist(
        [dict(zip(DOCUMENTS_SCHEMA.names, row)) for row in rows], DOCUMENTS_SCHEMA
    )
    return spark.createDataFrame(table).coalesce(2)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a string column for each name in :data:`CONFLICTING_COLUMN_NAMES`."""
    return df.select(
        "*", *[lit("theirs").alias(name) for name in CONFLICTING_COLUMN_NAMES]
    )
