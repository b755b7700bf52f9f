"""Test segment-wise encoding and incremental token counts against full-text encoding."""

from random import Random

import pyarrow as pa
import pytest
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from cardrisk.llm import encoding
from cardrisk.llm.encoding import Encoder, resolve_tokenizer_path
from cardrisk.llm.line_dedup import strip_common_lines
from cardrisk.llm.token_counts import apply_edits, attach_edits, count_tokens
from cardrisk.sources.workspace import materialize
from tests.llm.corpora import documents, generate_prose
from tests.samples import make_df

BYTE_BPE = "byte_bpe_50k.json"
WORD_BPE = "word_bpe_49k.json"
EDITS_SCHEMA = "doc_id long, start long, end long, replacement string"
TEXT_FRAGMENTS = [
    *"   \n\n\t.,!'sS7é́  \x85\x1c\U0001f600Σ漢",
    "the",
    "'ll",
    " of",
    "<|endoftext|>",
]


def random_text(rng: Random, max_fragments: int) -> str:
    return "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(0, max_fragments)))


def reference_token_ids(
    name: str, texts: list[str], special_as_text: bool = True
) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(name)))
    tokenizer.encode_special_tokens = special_as_text
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def assert_counts_are_exact(rows: list, name: str = BYTE_BPE) -> None:
    assert [row.n_tokens for row in rows] == list(
        map(len, reference_token_ids(name, [r.text for r in rows]))
    )
    for row in rows:
        assert row.count_tree.chars[1] == len(row.text or "")
        for sums in row.count_tree:
            assert all(
                sums[n] == sums[2 * n] + sums[2 * n + 1]
                for n in range(1, len(sums) // 2)
            )


@pytest.fixture(scope="module")
def encoder():
    return Encoder(resolve_tokenizer_path(BYTE_BPE))


@pytest.mark.parametrize("special_as_text", [False, True])
@pytest.mark.parametrize("name", [BYTE_BPE, WORD_BPE])
def test_segment_encoding_matches_full_text_encoding(
    monkeypatch, name, special_as_text
):
    monkeypatch.setattr(encoding, "_REMEMBERED_SEGMENTS", 500)
    rng = Random(5)
    encoder = Encoder(resolve_tokenizer_path(name), special_as_text)
    texts = [random_text(rng, 30) for _ in range(3_000)]
    actual = []
    for batch_start in range(0, len(texts), 500):
        token_ids, offsets = encoder.encode_texts(
            pa.array(texts)[batch_start : batch_start + 500]
        )
        actual += [
            token_ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])
        ]
    assert actual == reference_token_ids(name, texts, special_as_text)


@pytest.mark.parametrize("name", [BYTE_BPE, WORD_BPE])
def test_counts_stay_exact_through_successive_edits(spark, name):
    rng = Random(6)
    encoder = Encoder(resolve_tokenizer_path(name))
    texts = [random_text(rng, n * 3) for n in range(300)]
    counts_df = count_tokens(documents(spark, list(enumerate(texts))), encoder)
    for _ in range(3):
        edits = []
        for doc_id, text in enumerate(texts):
            starts = sorted(
                rng.sample(range(len(text) + 1), min(len(text) + 1, doc_id % 7))
            )
            for start, max_end in reversed(list(zip(starts, [*starts[1:], len(text)]))):
                end = min(start + rng.choice([0, 1, 2, 300]), max_end)
                replacement = random_text(rng, rng.choice([1, 2, 400]))
                edits.append((doc_id, start, end, replacement))
                texts[doc_id] = (
                    texts[doc_id][:start] + replacement + texts[doc_id][end:]
                )
        edited_df = apply_edits(
            attach_edits(counts_df, make_df(spark, edits, EDITS_SCHEMA)), encoder
        )
        counts_df = materialize(edited_df, "test")
        rows = counts_df.orderBy("doc_id").collect()
        assert [row.text for row in rows] == texts
        assert_counts_are_exact(rows, name)


def test_small_edit_reencodes_only_a_small_range(spark, encoder):
    counts_df = count_tokens(
        documents(spark, [(1, generate_prose(1, 50_000)), (2, generate_prose(2))]),
        encoder,
    )
    edits_df = make_df(spark, [(1, 100_000, 100_003, "new words")], EDITS_SCHEMA)
    edited_row, unchanged_row = sorted(
        apply_edits(attach_edits(counts_df, edits_df), encoder).collect()
    )
    assert 0 < edited_row.reencoded_chars < 400 and unchanged_row.reencoded_chars == 0
    assert_counts_are_exact([edited_row, unchanged_row])


def test_handles_edge_case_edits(spark, encoder):
    edits = [
        (1, -5, 1, "A"),
        (1, 2, 5, "B"),
        (1, 2, 5, "B"),
        (1, 3, 6, None),
        (1, 7, None, "C"),
    ]
    edits += [(1, 7, 7, "D"), (1, 99, 100, "E")]
    edits += [(1, None, 3, "x"), (None, 0, 1, "x"), (2, 0, 1, "x")]
    counts_df = count_tokens(documents(spark, [(1, "01234567")]), encoder)
    (row,) = apply_edits(
        attach_edits(counts_df, make_df(spark, edits, EDITS_SCHEMA)), encoder
    ).collect()
    assert row.text == "A1B6CD7E"


def test_handles_edge_case_documents_and_empty_input(
    spark, encoder, odd_documents, no_documents
):
    counts_df = count_tokens(odd_documents, encoder)
    assert_counts_are_exact(counts_df.collect())
    edits_df = make_df(spark, [(n, 0, 3, "new") for n in range(8)], EDITS_SCHEMA)
    edited_df = apply_edits(attach_edits(counts_df, edits_df), encoder)
    rows = edited_df.filter(col("edited") == "theirs").collect()
    assert len(rows) == odd_documents.count()
    assert_counts_are_exact(rows)
    empty_df = attach_edits(count_tokens(no_documents, encoder), edits_df)
    assert apply_edits(empty_df, encoder).collect() == []


def test_null_and_empty_texts_have_zero_tokens_after_line_dedup(spark, encoder):
    stripped_df = strip_common_lines(documents(spark, [(1, None), (2, "")]))
    assert count_tokens(stripped_df, encoder).select("n_tokens").collect() == [
        (0,),
        (0,),
    ]
