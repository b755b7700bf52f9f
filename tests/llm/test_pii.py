"""Test the PII regex patterns, LSTM-CRF network and tagger. All personal data is synthetic."""

import hashlib
import re
from itertools import pairwise, product
from random import Random

import numpy as np
import pytest

from cardrisk.llm import jobs
from cardrisk.llm.lstm_crf import (
    OUTSIDE_TAG,
    TRAINING_MARGIN,
    Network,
    TrainingConfig,
    init_network,
)
from cardrisk.llm.pii import detect_pii, redact
from cardrisk.llm.pii_examples import bootstrap_examples, make_examples
from cardrisk.llm.pii_patterns import PII_KINDS, Span, is_valid_span, find_pattern_spans
from cardrisk.llm.tagger import train_tagger, extract_training_windows
from tests.comparison import collect_rows
from tests.llm.corpora import documents, generate_prose
from tests.samples import make_df

LABELLED_SCHEMA = (
    "text string, spans array<struct<kind: string, start: long, end: long>>"
)
REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def reference_spans(text: str) -> list[tuple]:
    def is_valid(kind: str, match: str) -> bool:
        digits = [int(digit) for digit in re.findall("[0-9]", match)][::-1]
        luhn_sum = sum(
            int(c) for i, digit in enumerate(digits) for c in str(digit * (1 + i % 2))
        )
        if kind == "ip":
            return max(map(int, match.split("."))) <= 255
        if kind == "card":
            return 13 <= len(digits) <= 19 and luhn_sum % 10 == 0
        return kind == "email" or 9 <= len(digits) <= 15

    candidates = [
        (kind, match)
        for kind in PII_KINDS
        for match in re.finditer(REFERENCE_PATTERNS[kind], text)
    ]
    return [
        (kind, *match.span()) for kind, match in candidates if is_valid(kind, match[0])
    ]


def random_network(seed: int) -> Network:
    rng = np.random.default_rng(seed)
    template = init_network(5, 3, TrainingConfig(embedding=2, hidden=3))
    return Network(*[rng.normal(0, 0.6, weight.shape) for weight in template])


def path_score(network: Network, emissions: np.ndarray, path) -> float:
    transition_score = sum(network.transitions[pair] for pair in pairwise(path))
    return transition_score + emissions[np.arange(len(path)), path].sum()


@pytest.fixture(scope="module")
def tagger(spark):
    return train_tagger(
        bootstrap_examples(
            documents(spark, [(n, generate_prose(n)) for n in range(400)])
        )
    )


def test_pattern_spans_match_reference():
    rng = Random(10)
    fragments = [
        *"a@.. -+()_é",
        "1",
        "25",
        "007",
        "256",
        "4111",
        "1.2.",
        "x.org",
        "+49 ",
    ]
    texts = ["".join(rng.choices(fragments, k=40)) for _ in range(4_000)]
    expected = [reference_spans(text) for text in texts]
    assert [find_pattern_spans(text) for text in texts] == expected
    assert {kind for spans in expected for kind, _, _ in spans} == set(PII_KINDS)


def test_patterns_avoid_excessive_backtracking_on_long_input():
    assert (
        find_pattern_spans(
            "a" * 10**6 + " @ " + "1" * 10**6 + ".1.1.1 +" + "1 " * 10**5
        )
        == []
    )


def test_gradients_match_finite_differences():
    network = random_network(0)
    rng = np.random.default_rng(1)
    symbols = rng.integers(5, size=(4, 2))
    tags = rng.integers(3, size=(4, 2))

    def compute_loss() -> float:
        losses = []
        for emissions, true_tags in zip(
            network.emissions(symbols).transpose(2, 0, 1), tags.T
        ):
            emissions[np.arange(4), true_tags] -= TRAINING_MARGIN
            scores = [
                path_score(network, emissions, p) for p in product(range(3), repeat=4)
            ]
            losses.append(
                np.logaddexp.reduce(scores) - path_score(network, emissions, true_tags)
            )
        return np.mean(losses)

    for weight, gradient in zip(network, network.gradients(symbols, tags)):
        perturbation = 1e-7 * rng.normal(size=weight.shape)
        base_loss = compute_loss()
        weight += perturbation
        assert compute_loss() - base_loss == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-3
        )
        weight -= perturbation


@pytest.mark.filterwarnings("error")
@pytest.mark.parametrize(("scale", "margin"), [(1, 0), (1, 3), (2_000, 3)])
def test_inference_matches_training_forward_pass_without_calling_tanh(
    monkeypatch, scale, margin
):
    network = random_network(2)
    symbols = np.random.default_rng(3).integers(5, size=(12, 4))
    network.gates[:, :, -1] *= scale
    scores = network.readout @ np.stack(
        [step.hidden for step in network._recur(symbols)]
    )
    expected = scores[:, 0] + scores[::-1, 1] + network.bias[:, None]
    monkeypatch.delattr(np, "tanh")
    assert network.emissions(symbols, margin) == pytest.approx(
        expected[margin : 12 - margin]
    )


@pytest.mark.parametrize("seed", range(20))
def test_decoding_only_undecided_runs_finds_optimal_path(seed):
    network = random_network(seed)
    emissions = np.random.default_rng(seed).normal([2, 0, 0], 2, size=(7, 3))
    padded = np.pad(emissions, [(1, 1), (0, 0)])
    paths = [(OUTSIDE_TAG, *path, OUTSIDE_TAG) for path in product(range(3), repeat=7)]
    best_path = max(paths, key=lambda path: path_score(network, padded, path))

    undecided = network.is_undecided(emissions[:, :, None])[:, 0]
    tags = np.zeros(7, int)
    runs = re.findall("1+", "".join(map(str, undecided.astype(int))))
    tags[undecided] = network.best_tags(
        emissions[undecided], np.array(list(map(len, runs)), int)
    )
    assert tuple(tags) == best_path[1:-1]


def test_training_window_includes_all_overlapping_spans(spark):
    text = generate_prose(1, 400)
    spans = [("ip", start, start + 9) for start in range(0, 2_000, 37)]
    windows = extract_training_windows(
        make_df(spark, [(text, spans)], LABELLED_SCHEMA)
    ).collect()
    assert len(windows) == len(spans)
    for window, start, window_spans in windows:
        end = start + len(window)
        assert window == text[start:end]
        assert window_spans == [
            span for span in spans if start < span[2] and span[1] < end
        ]


def test_tagger_has_high_precision_and_recall_on_held_out_spans(tagger):
    texts, true_spans = zip(
        *make_examples([generate_prose(n) for n in range(500, 700)], 1_000, Random(11))
    )
    predicted = {
        (n, span) for n, spans in enumerate(tagger.find(texts)) for span in spans
    }
    expected = {(n, span) for n, spans in enumerate(true_spans) for span in spans}
    assert len(predicted & expected) > 0.9 * max(len(predicted), len(expected))


def test_detects_spans_across_window_boundaries(tagger):
    email = "jelkim [at] lormut [dot] com"
    prefix = generate_prose(1).replace("\n", " ")
    texts = [
        f"{prefix[-start:-1]} {email} {generate_prose(2)}" for start in range(220, 265)
    ]
    assert tagger.find(texts) == [
        [("email", n, n + len(email))] for n in range(220, 265)
    ]


def test_keeps_pattern_spans_and_adds_tagger_spans(spark, tagger):
    text = "\U0001f600 hanro (555) 010-9999 or +1 555 010 9999, of jo@example.org and 10.0.0.1 dice"
    detected_df = detect_pii(documents(spark, [(1, text)]), tagger)
    assert [
        (s.kind, text[s.start : s.end], s.by_pattern) for s in detected_df.first().spans
    ] == [
        ("email", "jo@example.org", True),
        ("ip", "10.0.0.1", True),
        ("phone", "(555) 010-9999", False),
        ("phone", "+1 555 010 9999", True),
    ]
    expected = "\U0001f600 hanro [PHONE] or [PHONE], of [EMAIL] and [IP] dice"
    assert redact(detected_df).first().text == expected


def test_tagged_numbers_are_validated_by_kind(spark, tagger):
    valid_values = ["4111.1111.1111.1111", "192[.]168[.]10[.]25", "2001:db8::8a2e:73"]
    invalid_values = ["4111.1111.1111.1112", "4111 1111 1111 1112", "192.168.310.25"]
    texts = [
        f"hanro jelkim {value} lormut dice" for value in valid_values + invalid_values
    ]
    assert all(tagger.find(texts))
    detected_df = detect_pii(documents(spark, list(enumerate(texts))), tagger).orderBy(
        "doc_id"
    )
    assert [
        row.text[s.start : s.end] for row in detected_df.collect() for s in row.spans
    ] == valid_values


def test_validation_ignores_non_ascii_digits_and_accepts_other_kinds():
    assert is_valid_span(Span("card", 0, 17), "4111111111111111²")
    assert is_valid_span(Span("phone", 0, 8), "010-9999")
    assert is_valid_span(Span("name", 0, 2), "Jo")


def test_clean_and_edge_case_rows_are_unchanged(tagger, odd_documents, no_documents):
    redacted_df = redact(detect_pii(odd_documents, tagger))
    expected = [(text, []) for (text,) in collect_rows(odd_documents.select("text"))]
    assert collect_rows(redacted_df.select("text", "spans")) == expected
    assert detect_pii(no_documents, tagger).collect() == []
    assert bootstrap_examples(no_documents, count=5).count() == 5


def test_tagger_trained_without_valid_spans_detects_nothing(spark):
    invalid_rows = [
        (None, None),
        ("a b", [("shoe size", 0, 1), ("email", None, 1), None]),
    ]
    for rows in ([], invalid_rows):
        tagger = train_tagger(
            make_df(spark, rows, LABELLED_SCHEMA), settings=TrainingConfig(steps=3)
        )
        assert tagger.find(["jo@example.org", ""]) == [[], []]


def test_job_reports_pattern_spans_for_every_document(spark, small_dir):
    joined_df = jobs.personal_data(spark, small_dir).join(
        jobs.read_table(spark, small_dir), "doc_id"
    )
    for row in joined_df.collect():
        spans = reference_spans(row.text)
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert all(
            row[f"n_{kind}"] == sum(span[0] == kind for span in spans)
            for kind in PII_KINDS
        )
        assert set(serialized_spans) <= set(row.spans.split(","))
        assert re.search("[0-9@]", row.text) or not row.spans
