"""Rule-based quality filtering: a table of thresholds, compiled into one Spark projection."""

from collections.abc import Collection, Sequence
from math import inf
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_compact, col, size, struct, when

from cardrisk.llm.columns import unique_column_name, let, text_or_empty
from cardrisk.llm.text_statistics import (
    MEASURES,
    STOP_WORDS,
    measure,
    compute_text_counts,
)


class Rule(NamedTuple):
    """The allowed range for one of ``text_statistics.MEASURES``. Both bounds are inclusive."""

    measure: str
    lowest: float = -inf
    highest: float = inf


# Reject texts that are too short to evaluate or are highly repetitive.
BASE_RULES = (
    Rule("words", lowest=20),
    Rule("repeat_word_share", highest=0.3),
)

# Based on Rae et al. (2021), with thresholds loose enough for short texts in four languages.
DEFAULT_RULES = (
    *BASE_RULES,
    Rule("word_length", lowest=2, highest=12),
    Rule("symbols_per_word", highest=0.1),
    Rule("stop_word_share", lowest=0.02),
    Rule("letterless_word_share", highest=0.5),
    Rule("stutter_share", highest=0.3),
    Rule("capital_share", highest=0.5),
    Rule("duplicate_line_share", highest=0.5),
    Rule("bullet_line_share", highest=0.9),
    Rule("ellipsis_line_share", highest=0.5),
)

REPORTED_COUNTS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


def apply_rules(
    documents: DataFrame,
    rules: Sequence[Rule] = DEFAULT_RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Add :data:`REPORTED_COUNTS`, ``failed_rules`` (as measure names) and a ``kept`` flag.

    Each row is evaluated on its text alone, with no shuffle or Python UDF, so duplicate rows get
    the same result. A null or empty text has counts of 0 and fails every rule with a positive lower
    bound. A corpus in other languages needs its own lowercase ``stop_words``.
    """
    temp_col = unique_column_name(documents, "verdict")
    fields = {
        name: col(temp_col)[name] for name in (*REPORTED_COUNTS, "failed_rules", "kept")
    }
    return (
        documents.withColumn(temp_col, _evaluate_rules(rules, stop_words))
        .withColumns(fields)
        .drop(temp_col)
    )


def keep_passing(
    documents: DataFrame,
    rules: Sequence[Rule] = DEFAULT_RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Return the rows that :func:`apply_rules` marks as ``kept``, with their columns unchanged."""
    return documents.filter(_evaluate_rules(rules, stop_words)["kept"])


def _evaluate_rules(rules: Sequence[Rule], stop_words: Collection[str]) -> Column:
    if unknown := [rule.measure for rule in rules if rule.measure not in MEASURES]:
        raise ValueError(f"no measure is named {', '.join(unknown)}")

    def check_thresholds(counts: Column) -> Column:
        checks = [
            when(
                ~measure(counts, rule.measure).between(rule.lowest, rule.highest),
                rule.measure,
            )
            for rule in rules
        ]
        failed_rules = array_compact(array(*checks).cast("array<string>"))
        return struct(
            *[counts[name].alias(name) for name in REPORTED_COUNTS],
            failed_rules.alias("failed_rules"),
            (size(failed_rules) == 0).alias("kept"),
        )

    return let(check_thresholds, compute_text_counts(text_or_empty(), stop_words))
