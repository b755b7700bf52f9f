"""Test that sequence packing round-trips every document with little padding and balanced costs."""

import zlib
from collections import Counter, defaultdict
from random import Random

import numpy as np
import pytest
from tokenizers import Tokenizer

from cardrisk.llm import jobs
from cardrisk.llm.encoding import Encoder, resolve_tokenizer_path
from cardrisk.llm.packing import (
    PackingConfig,
    assign_to_sequences,
    pack_documents,
    explode_sequence_pieces,
)
from tests.llm.corpora import (
    documents,
    edge_case_rows,
    generate_prose,
    with_conflicting_columns,
)


def assert_round_trip(pieces: list, rows: list[tuple], capacity: int) -> None:
    """Assert that sequences are contiguous, fit the capacity and contain each input token exactly once."""
    sequence_lengths = defaultdict(int)
    actual = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        token_ids = np.frombuffer(piece.ids, "<u4").tolist()
        assert (
            piece.offset == sequence_lengths[piece.sequence_id]
            and len(token_ids) == piece.length > 0
        )
        sequence_lengths[piece.sequence_id] += piece.length
        actual.update(
            (piece.doc_id, piece.doc_tokens, *entry)
            for entry in enumerate(token_ids, piece.start)
        )
    assert max(sequence_lengths.values()) <= capacity

    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(jobs.PACKING_TOKENIZER)))
    expected = Counter()
    for doc_id, text, *_ in rows:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        expected.update(
            (doc_id, len(token_ids), *entry) for entry in enumerate(token_ids)
        )
    assert actual == expected


def test_assigns_documents_to_lowest_cost_sequence_with_capacity():
    # When the 2-token document is assigned, the first sequence has fewer tokens but costs more: 6 + 36 vs. 7 + 16 + 9.
    placements = assign_to_sequences(
        [2, 6, 3, 4], PackingConfig(capacity=10, attention_parity=1)
    )
    assert [(p.sequence, p.length) for p in placements] == [
        (0, 6),
        (1, 4),
        (1, 3),
        (1, 2),
    ]


def test_splits_document_only_if_it_fits_in_no_sequence():
    placements = assign_to_sequences([25, 7, 7], PackingConfig(capacity=10))
    pieces = sorted((p.document, p.start, p.length) for p in placements)
    assert pieces == [
        (0, 0, 10),
        (0, 10, 10),
        (0, 20, 3),
        (0, 23, 2),
        (1, 0, 7),
        (2, 0, 7),
    ]


def test_costs_are_more_balanced_than_sequential_packing():
    rng = Random(9)
    config = PackingConfig(capacity=1_000, attention_parity=100)
    lengths = [rng.randint(5, 400) for _ in range(2_000)]
    placements = np.array(assign_to_sequences(lengths, config))
    balanced_costs = np.bincount(placements[:, 0], config.cost(placements[:, 3]))
    boundaries = np.union1d(
        np.cumsum(lengths), np.arange(0, sum(lengths), config.capacity)
    )
    sequential_costs = np.bincount(
        boundaries[:-1] // config.capacity, config.cost(np.diff(boundaries))
    )
    assert len(balanced_costs) == len(sequential_costs)
    assert balanced_costs.std() < sequential_costs[:-1].std() / 3


def test_packing_edge_case_and_duplicate_rows_is_independent_of_partitioning(spark):
    rows = [*edge_case_rows(long_words=5_000), *[(9, generate_prose(9, 20))] * 600]
    encoder = Encoder(
        resolve_tokenizer_path(jobs.PACKING_TOKENIZER), special_as_text=False
    )

    def pack(df) -> list:
        return explode_sequence_pieces(
            pack_documents(df, encoder, PackingConfig(256), 10_000)
        ).collect()

    pieces = pack(with_conflicting_columns(documents(spark, rows)))
    assert_round_trip(pieces, rows, 256)
    first_pieces = [piece for piece in pieces if piece.start == 0]
    assert sorted(piece["copy"] for piece in first_pieces if piece.doc_id == 7) == [
        0,
        1,
        2,
    ]
    assert sorted(piece["copy"] for piece in first_pieces if piece.doc_id == 9) == list(
        range(600)
    )
    assert (
        max(Counter(piece.sequence_id >> 32 for piece in first_pieces).values()) < 100
    )
    assert Counter(pack(documents(spark, rows[::-1]).repartition(3))) == Counter(pieces)


def test_sample_documents_are_packed_with_minimal_padding(spark, small_dir):
    df = jobs.read_table(spark, small_dir)
    pieces = jobs.pack_into_pieces(df).collect()
    assert_round_trip(pieces, df.collect(), 4_096)
    assert all(piece.ids_crc32 == zlib.crc32(piece.ids) for piece in pieces)
    total_capacity = 4_096 * len({piece.sequence_id for piece in pieces})
    assert sum(piece.length for piece in pieces) == pytest.approx(
        total_capacity, abs=4_095
    )


def test_empty_input_produces_no_sequences(no_documents):
    assert jobs.pack_into_pieces(no_documents).collect() == []
