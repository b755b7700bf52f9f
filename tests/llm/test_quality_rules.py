"""Test the counts against a Python reference, and each quality rule on a text that violates it."""

import re
from collections import Counter
from random import Random

import pytest

from cardrisk.llm import jobs
from cardrisk.llm.quality_rules import REPORTED_COUNTS, Rule, apply_rules, keep_passing
from tests.comparison import get_physical_plan, collect_rows
from tests.llm.corpora import documents, edge_case_rows, generate_prose, split_words


def reference_counts(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + k
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(8)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_counts_match_reference(spark):
    rng, fragments = Random(2), ["a ", "a ", "a ", "a\n", "#\t", "\n"]
    random_rows = [(n, "".join(rng.choices(fragments, k=n))) for n in range(120)]
    result_df = apply_rules(documents(spark, [*edge_case_rows(), *random_rows]))
    for text, *counts in collect_rows(result_df.select("text", *REPORTED_COUNTS)):
        assert tuple(counts) == reference_counts(text)


def test_each_rule_rejects_text_that_violates_it(spark):
    # Synthetic text, deliberately corrupted to violate each rule.
    clean_text = generate_prose(1, 200)
    invalid_text_by_rule = {
        "words": generate_prose(1, 19),
        "repeat_word_share": f"{clean_text} {clean_text[:400]}",
        "word_length": " ".join(word * 4 for word in clean_text.split()),
        "symbols_per_word": clean_text.replace(" ", "# "),
        "stop_word_share": re.sub(r"\b(the|of|and)\b", "zork", clean_text),
        "letterless_word_share": " ".join([clean_text, *map(str, range(300))]),
        "stutter_share": " ".join(f"{word} {word}" for word in clean_text.split()),
        "capital_share": clean_text.upper(),
        "duplicate_line_share": clean_text.replace("\n", "\nmenu\nhome\n"),
        "bullet_line_share": "- " + clean_text.replace("\n", "\n- "),
        "ellipsis_line_share": clean_text.replace(".\n", "...\n"),
    }
    rows = [
        (0, clean_text, None),
        *[(0, text, name) for name, text in invalid_text_by_rule.items()],
    ]
    failed_rules = dict(
        collect_rows(
            apply_rules(documents(spark, rows)).select("source", "failed_rules")
        )
    )
    assert failed_rules.pop(None) == []
    assert all(name in rules for name, rules in failed_rules.items())


def test_rule_threshold_is_inclusive(spark):
    def make_text_with_repeat(length: int) -> str:
        words = [f"w{n}" for n in range(100 - length)]
        return " ".join(words + words[:length])

    rows = [(1, make_text_with_repeat(15)), (2, make_text_with_repeat(16))]
    passing_df = keep_passing(
        documents(spark, rows), [Rule("repeat_word_share", highest=0.3)]
    )
    assert collect_rows(passing_df.select("doc_id")) == [(1,)]


def test_filtering_preserves_columns_and_duplicate_rows(odd_documents, no_documents):
    passing_df = keep_passing(odd_documents)
    assert passing_df.columns == odd_documents.columns
    expected_ids = [5, 6, 6, 7, 7, 7, None, None, -(2**63), 2**63 - 1]
    assert Counter(
        row.doc_id for row in passing_df.filter("kept = 'theirs'").collect()
    ) == Counter(expected_ids)
    assert apply_rules(odd_documents).filter(
        "kept AND verdict = 'theirs'"
    ).count() == len(expected_ids)
    assert apply_rules(no_documents).isEmpty()


def test_unknown_metric_raises_value_error(no_documents):
    with pytest.raises(ValueError, match="beauty"):
        apply_rules(no_documents, [Rule("beauty", lowest=1)])


def test_job_uses_native_expressions_and_matches_labels(spark, medium_dir):
    result_df = jobs.rule_verdicts(spark, medium_dir)
    assert not re.search("Python|Arrow|Exchange|Generate", get_physical_plan(result_df))
    rows = result_df.join(
        jobs.read_table(spark, medium_dir, "labels"), "doc_id"
    ).collect()
    for row in rows:
        assert row.base_failed == (
            row.n_words < 20 or 100 * row.n_repeat_words > 30 * row.n_words
        )
        assert row.kept == (row.quality == 1 and not row.base_failed)
