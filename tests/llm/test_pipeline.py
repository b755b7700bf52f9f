"""Test end to end that each pipeline stage's output propagates to the packed sequences."""

from collections import Counter

import corpus_pipeline
from cardrisk.sources.workspace import materialize
from tests.llm.corpora import (
    documents,
    edge_case_rows,
    generate_prose,
    with_conflicting_columns,
)
from tests.llm.test_packing import assert_round_trip

BOILERPLATE_LINE = "This line stands under many of the documents in this test."


def test_each_stage_consumes_previous_stage_output(spark):
    rows = [
        (100 + n, f"{generate_prose(100 + n)}\n{BOILERPLATE_LINE}", "ab"[n % 2])
        for n in range(20)
    ]
    rows += [
        (200, generate_prose(100) + " More.", "a"),
        (201, generate_prose(201).replace(" ", "### "), "a"),
    ]
    df = with_conflicting_columns(
        documents(spark, [*rows, *edge_case_rows(long_words=3_000)])
    )
    columns, stage_outputs = df.columns, []
    for name, stage in corpus_pipeline.STAGES:
        assert df.columns == columns
        df = materialize(stage(spark, df, "unused"), name)
        stage_outputs.append(df.collect())

    _, stripped_rows, deduped_rows, mixed_rows, pieces = stage_outputs
    id_counts = [Counter(row.doc_id for row in output) for output in stage_outputs]
    assert {row[0] for row in rows} - id_counts[0].keys() == {201}
    assert id_counts[1] == id_counts[0]
    assert [row.doc_id for row in stripped_rows if BOILERPLATE_LINE in row.text] == [
        119
    ]
    assert id_counts[1] - id_counts[2] == Counter({200: 1, 6: 1, 7: 2, 2**63 - 1: 1})
    assert (
        set(mixed_rows) < set(deduped_rows) and max(Counter(mixed_rows).values()) == 3
    )
    assert_round_trip(pieces, mixed_rows, 4_096)


def test_fully_filtered_corpus_produces_no_sequences(spark, tmp_path):
    documents(spark, [(1, "too short", "a")]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
