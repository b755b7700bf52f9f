"""Test the perfect hash, and compare line deduplication with Python and SQL references."""

from collections import Counter, defaultdict
from random import Random

import duckdb
import numpy as np
import pytest

from cardrisk.llm import jobs, line_dedup
from cardrisk.llm.line_dedup import dedup_lines, index_lines, strip_common_lines
from cardrisk.llm.perfect_hash import PerfectHash
from tests.comparison import assert_same_rows, get_physical_plan, collect_rows
from tests.llm.corpora import (
    ascii_lower,
    documents,
    edge_case_rows,
    with_conflicting_columns,
)


def reference_dedup(rows: list[tuple]) -> Counter:
    def normalize(line: str) -> str:
        return ascii_lower(line.strip(" \t\n\x0b\x0c\r"))

    doc_ids_by_line = defaultdict(set)
    for doc_id, text, *_ in rows:
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalize(line)] |= {doc_id} - {None}
    owner_by_line = {
        key: max(ids)
        for key, ids in doc_ids_by_line.items()
        if len(key) >= 40 and len(ids) >= 5
    }
    results = Counter()
    for doc_id, text, *_ in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if owner_by_line.get(normalize(line), doc_id) == doc_id
        ]
        results[
            doc_id,
            text and "\n".join(retained_lines),
            len(lines),
            len(lines) - len(retained_lines),
        ] += 1
    return results


def rows_with_common_lines() -> list[tuple]:
    rng = Random(8)
    lines = [
        f"{n:03}É".ljust(38 + n % 4, "\U0001f600" if n % 3 else "x") for n in range(90)
    ]
    transforms = [
        str,
        str.upper,
        str.lower,
        " \t{}\r".format,
        "{} ".format,
        "\n{}".format,
    ]

    def make_text() -> str:
        sampled_lines = rng.choices(lines, k=rng.randint(1, 9))
        return "\n".join(rng.choice(transforms)(line) for line in sampled_lines)

    rows = [(100 + n, make_text()) for n in range(150)]
    boilerplate = "b" * 40
    rows += [
        (n, f"{boilerplate}\n{boilerplate}") for n in (None, 300, 301, 302, 303, 304)
    ]
    rows += [(n, "f" * 40) for n in (None, 400, 401, 402, 403, 403)]
    return [*rows, *rows[:5], (100, make_text()), *edge_case_rows()]


@pytest.mark.parametrize("count", [0, 1, 2, 65, 50_000])
def test_hash_is_perfect_minimal_and_compact(count):
    keys = np.random.default_rng(count).integers(
        2**64, size=(count + 100, 2), dtype=np.uint64
    )
    perfect_hash = PerfectHash.over(keys[:count])
    assert sorted(perfect_hash.slots(keys[:count])) == list(range(count))
    assert perfect_hash.slots(keys[count:]).max() < count
    assert 8 * sum(array.nbytes for array in perfect_hash) < 5.2 * count + 2_000


@pytest.mark.parametrize("broadcast_limit", [-1, line_dedup.BROADCAST_LIMIT_BYTES])
def test_broadcast_and_shuffle_lookups_match_reference(
    spark, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(line_dedup, "_PROBES_PER_TASK", 50)
    rows = rows_with_common_lines()
    df = with_conflicting_columns(documents(spark, rows))
    deduped_df = dedup_lines(
        df, index_lines(df, shard_lines=3), broadcast_limit=broadcast_limit
    )
    deduped_df = deduped_df.filter("Dropped = 'theirs'").select(
        "doc_id", "text", "n_lines", "n_dropped"
    )
    assert Counter(collect_rows(deduped_df)) == reference_dedup(rows)
    assert ("Exchange" in get_physical_plan(deduped_df)) == (broadcast_limit < 0)


def test_strip_common_lines_adds_no_columns(odd_documents, no_documents):
    assert Counter(collect_rows(strip_common_lines(odd_documents))) == Counter(
        collect_rows(odd_documents)
    )
    assert (
        dedup_lines(
            no_documents, index_lines(no_documents), broadcast_limit=-1
        ).collect()
        == []
    )


def test_job_matches_reference_sql(spark, medium_dir):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{medium_dir}/documents.parquet").create_view("documents")
        expected = conn.execute(jobs.DEDUPLICATED_LINES_SQL).fetchall()
    assert sum(n_dropped for _, _, n_dropped, _ in expected) > 0
    assert_same_rows(collect_rows(jobs.deduplicated_lines(spark, medium_dir)), expected)


@pytest.mark.parametrize(
    ("kind", "given", "shortened"),
    [("long", 99, 3), ("int", 99, 3), ("string", "long", "long")],
)
def test_integer_n_chars_is_updated_when_lines_are_removed(
    spark, kind, given, shortened
):
    boilerplate = "a line that is long enough to count, in every document"
    rows = [(n, f"{boilerplate}\né {n}", given) for n in range(5)]
    df = spark.createDataFrame(rows, f"doc_id long, text string, n_chars {kind}")
    deduped_df = strip_common_lines(df)
    assert deduped_df.dtypes == df.dtypes
    assert sorted(deduped_df.collect()) == [
        *[(n, f"é {n}", shortened) for n in range(4)],
        rows[4],
    ]
