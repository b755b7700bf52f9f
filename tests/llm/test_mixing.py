"""Test source mixing against hand-computed targets and systematic sampling guarantees."""

from collections import Counter, defaultdict
from math import ceil, floor

import pytest

from cardrisk.llm import jobs
from cardrisk.llm.mixing import (
    apply_mix,
    assign_cyclic_weights,
    compute_document_sizes,
    plan_mix,
)
from tests.comparison import collect_rows
from tests.llm.corpora import (
    documents,
    edge_case_rows,
    with_conflicting_columns,
    split_words,
)
from tests.samples import make_df

WEIGHTS_SCHEMA = "source string, weight double"


def assert_sampled_systematically(plan_rows: list) -> None:
    rows_by_source = defaultdict(list)
    for row in plan_rows:
        rows_by_source[row.source].append(row)
    for rows in rows_by_source.values():
        target = rows[0].target
        source_size = sum(row.size for row in rows)
        rate = target / source_size if source_size else 0
        assert {row.source_size for row in rows} == {source_size}
        assert {row.copies for row in rows} <= {floor(rate), ceil(rate)}
        assert abs(sum(row.copies for row in rows) - rate * len(rows)) < 1
        assert abs(sum(r.copies * r.size for r in rows) - target) <= max(
            r.size for r in rows
        )


def test_excess_is_redistributed_until_no_source_exceeds_its_cap(spark):
    # Of 1,000 words, "tiny" would get 500 but is capped at 30. Then "small" would get 485 but is
    # capped at 300. The remaining 670 are split 3:1.
    doc_counts = {
        "tiny": 1,
        "small": 10,
        "large": 60,
        None: 25,
        "unlisted": 3,
        "negative": 1,
    }
    rows = [
        (n, "w " * 10, source)
        for source, count in doc_counts.items()
        for n in range(count)
    ]
    weights = [
        ("tiny", 8.0),
        ("small", 4.0),
        ("large", 2.0),
        ("large", 1.0),
        (None, 1.0),
    ]
    weights += [("negative", -1.0), ("absent", 5.0), ("blank", 5.0), ("unlisted", None)]
    sizes_df = compute_document_sizes(documents(spark, [*rows, (0, None, "blank")]))
    plan_rows = plan_mix(sizes_df, make_df(spark, weights, WEIGHTS_SCHEMA)).collect()
    expected = {"tiny": 30, "small": 300, "large": 502.5, None: 167.5}
    assert {row.source: row.target for row in plan_rows if row.target} == pytest.approx(
        expected
    )
    assert_sampled_systematically(plan_rows)


def test_weights_cycle_in_code_point_order_with_nulls_last(odd_documents):
    weights = dict(collect_rows(assign_cyclic_weights(odd_documents, (1, 2, 3))))
    assert weights == {"B": 1, "a": 2, "b": 3, "é": 1, None: 2}


def test_mix_is_independent_of_partitioning(spark, medium_dir, configure):
    baseline_rows = jobs.source_mix(spark, medium_dir).collect()
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    plan_rows = jobs.build_cyclic_mix_plan(
        jobs.read_table(spark, medium_dir).repartition(5)
    ).collect()
    assert {r.doc_id: r.taken for r in baseline_rows} == {
        r.doc_id: r.copies * r.size for r in plan_rows
    }
    targets = {row.source: row.target for row in plan_rows}
    assert sum(targets.values()) == pytest.approx(sum(row.size for row in plan_rows))
    assert_sampled_systematically(plan_rows)


def test_mix_contains_planned_copies_of_edge_case_and_duplicate_rows(spark):
    rows = [*edge_case_rows(long_words=900), *[(9, "one row many times", "c")] * 700]
    df = with_conflicting_columns(documents(spark, rows))
    plan_df = jobs.build_cyclic_mix_plan(df)
    planned_copies = Counter()
    for row in plan_df.collect():
        planned_copies[row.doc_id, row.source, row.size] += row.copies
    mixed_df = apply_mix(df, plan_df)
    assert mixed_df.columns == df.columns
    assert (
        Counter(
            (r.doc_id, r.source, len(split_words(r.text))) for r in mixed_df.collect()
        )
        == +planned_copies
    )
    assert planned_copies[9, "c", 4] % 700 > 0
    assert_sampled_systematically(plan_df.collect())


def test_mix_is_empty_without_documents_or_words(spark, no_documents):
    for df in (no_documents, documents(spark, [(1, None, None)])):
        assert apply_mix(df, jobs.build_cyclic_mix_plan(df)).collect() == []
