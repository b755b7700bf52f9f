"""Test that fingerprints match for equal paragraph multisets and stay exact under incremental updates."""

from collections import Counter
from random import Random

import pytest
from pyspark.sql.functions import array_min, array_repeat, col, lit

from cardrisk.llm import fingerprints as fp
from tests.comparison import get_physical_plan, collect_rows
from tests.llm.corpora import documents, generate_prose
from tests.samples import make_df


def test_fingerprint_depends_only_on_paragraph_multiset(spark):
    texts = [
        "a\nb\nb",
        "b\n\na\nb\n",
        "a\nb",
        "a\na\nb",
        "A\nb\nb",
        "ab\nb",
        "",
        None,
        "\n\n",
    ]
    result_df = fp.with_fingerprints(documents(spark, list(enumerate(texts)))).orderBy(
        "doc_id"
    )
    fingerprints = [row.fingerprint for row in result_df.collect()]
    assert [fingerprints.index(lanes) for lanes in fingerprints] == [
        0,
        0,
        2,
        3,
        4,
        5,
        6,
        6,
        6,
    ]
    assert fingerprints[6] == [0] * fp.LANES


def test_delete_reverses_insert_even_when_lanes_overflow(spark):
    a = col("a")
    b = col("b")
    max_fingerprint = array_repeat(lit(2**31 - 1), 8)
    inserted = fp.insert_paragraphs(max_fingerprint, a)
    checks_df = make_df(spark, [("x\ny", "z")], "a string, b string").select(
        array_min(inserted) < 0,
        fp.delete_paragraphs(inserted, a) == max_fingerprint,
        fp.insert_paragraphs(fp.fingerprint(a), b) == fp.fingerprint(lit("z\ny\nx")),
    )
    assert collect_rows(checks_df) == [(True, True, True)]


def test_incremental_update_matches_fingerprint_of_edited_text(spark):
    rng, rows = Random(1), [(None, 0, 0, None, "")]
    for _ in range(300):
        lengths = rng.randint(0, 12), rng.randint(0, 12)
        text, replacement = (
            "".join(rng.choices("ab\n\U0001f600", k=length)) for length in lengths
        )
        start, end = sorted(rng.randint(0, len(text)) for _ in "12")
        rows.append(
            (text, start, end, replacement, text[:start] + replacement + text[end:])
        )
    edits_df = make_df(
        spark, rows, "a string, start int, end int, new string, b string"
    )
    updated = fp.replace_range(
        fp.fingerprint(edits_df.a),
        edits_df.a,
        edits_df.start,
        edits_df.end,
        edits_df.new,
    )
    assert set(
        collect_rows(edits_df.select(updated == fp.fingerprint(edits_df.b)))
    ) == {(True,)}


def test_tanimoto_similarity_estimates_paragraph_overlap(spark):
    def make_text(seeds: range) -> str:
        return "\n".join(generate_prose(seed, 5).replace("\n", " ") for seed in seeds)

    pairs = [
        (make_text(range(40)), make_text(range(shift, 40 + shift)))
        for shift in (0, 4, 20, 40)
    ]
    pairs = make_df(spark, [*pairs, ("", None), ("", "a")], "a string, b string")
    similarity = fp.tanimoto_similarity(
        fp.fingerprint(pairs.a), fp.fingerprint(pairs.b)
    )
    scores = [value for (value,) in collect_rows(pairs.select(similarity))]
    assert scores == pytest.approx([1, 36 / 44, 20 / 60, 0, 1, 0], abs=0.15)
    assert [scores[0], *scores[4:]] == [1, 1, 0]


def test_to_hex_formats_each_lane_as_eight_digits(spark):
    assert (
        spark.range(1).select(fp.to_hex(lit([-1, 10]))).first()[0] == "ffffffff0000000a"
    )


def test_handles_edge_cases_without_python_udfs_or_shuffle(odd_documents, no_documents):
    result_df = fp.with_fingerprints(odd_documents)
    group_sizes = Counter(tuple(row.fingerprint) for row in result_df.collect())
    assert sorted(group_sizes.values(), reverse=True) == [3, 3, 2, *[1] * 7]
    assert result_df.columns == odd_documents.columns
    assert not any(
        operator in get_physical_plan(result_df)
        for operator in ("Python", "Arrow", "Exchange")
    )
    assert fp.with_fingerprints(no_documents).isEmpty()
