"""Character-level sequence tagging of full texts using overlapping windows."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode_outer, greatest, least, lit, nvl, substr

from cardrisk.llm.arrays import lengths_to_offsets, concat_ranges
from cardrisk.llm.columns import text_or_empty
from cardrisk.llm.lstm_crf import (
    OUTSIDE_TAG,
    Network,
    TrainingConfig,
    fit,
    init_network,
)
from cardrisk.llm.pii_patterns import PII_KINDS, Span
from cardrisk.llm.rows import bounded_sample, hash_uniform

SPAN_TYPE = pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
DEFAULT_TRAINING_CONFIG = TrainingConfig()
MAX_TRAINING_WINDOWS = 20_000

_TRAINING_CHARS = 96
_CORE_CHARS = 256
_CONTEXT_CHARS = 32
_WINDOWS_PER_BATCH = 256

# ASCII characters map to their code points, except that all digits share one symbol. Symbol 0 is
# padding, and the last symbol represents all non-ASCII characters.
_ALPHABET_SIZE = 129
_SYMBOL_LOOKUP = np.array(
    [ord("0") if chr(c).isdigit() else c for c in range(_ALPHABET_SIZE)], np.uint8
)


class Tagger(NamedTuple):
    """A span tagger backed by a trained network.

    A span is reported if its total log odds against the outside tag are at least ``min_log_odds``.
    """

    network: Network
    kinds: Sequence[str] = PII_KINDS
    min_log_odds: float = 40.0

    def find(self, texts: Sequence[str]) -> list[list[Span]]:
        """Return the spans detected in each text, independently of the rest of the batch.

        Each character is scored in the window whose core contains it. The scores are then decoded
        as a single Viterbi path over the full text, so spans can cross window boundaries.
        """
        stream, text_starts, core_starts = _concat_and_window(texts)
        positions, emissions = self._undecided(stream, core_starts)
        run_starts = np.flatnonzero(np.diff(positions, prepend=-1) != 1)
        tags = self.network.best_tags(
            emissions, np.diff(run_starts, append=len(positions))
        )

        bounds = np.union1d(
            run_starts, np.flatnonzero(np.diff(tags, prepend=-1, append=-1))
        )
        scores = emissions + self.network.transitions.diagonal()
        log_odds = scores[np.arange(len(tags)), tags] - scores[:, OUTSIDE_TAG]
        span_log_odds = np.diff(
            np.cumulative_sum(log_odds, dtype=float, include_initial=True)[bounds]
        )
        spans = [[] for _ in texts]
        for span_idx in np.flatnonzero(
            (span_log_odds >= self.min_log_odds) & (tags[bounds[:-1]] > 0)
        ):
            first, end = bounds[span_idx : span_idx + 2].tolist()
            text_idx = np.searchsorted(text_starts, positions[first], side="right") - 1
            start = int(positions[first] - text_starts[text_idx])
            spans[text_idx].append(
                Span(self.kinds[tags[first] - 1], start, start + end - first)
            )
        return spans

    def _undecided(
        self, stream: np.ndarray, core_starts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted stream positions that may be in a span, and their emission scores."""
        positions = [np.zeros(0, int)]
        scores = [np.zeros((0, len(self.kinds) + 1), np.float32)]
        offsets = np.arange(-_CONTEXT_CHARS, _CORE_CHARS + _CONTEXT_CHARS)[:, None]
        for batch_start in range(0, len(core_starts), _WINDOWS_PER_BATCH):
            starts = core_starts[batch_start : batch_start + _WINDOWS_PER_BATCH]
            symbols = stream[starts + offsets]
            emissions = self.network.emissions(symbols, _CONTEXT_CHARS)
            is_text = symbols[_CONTEXT_CHARS:-_CONTEXT_CHARS] > 0
            window_idx, time_idx = np.nonzero(
                (self.network.is_undecided(emissions) & is_text).T
            )
            positions.append(starts[window_idx] + time_idx)
            scores.append(emissions[time_idx, :, window_idx])
        return np.concatenate(positions), np.concatenate(scores)


def train_tagger(
    labelled_df: DataFrame,
    kinds: Sequence[str] = PII_KINDS,
    settings: TrainingConfig = DEFAULT_TRAINING_CONFIG,
    max_windows: int = MAX_TRAINING_WINDOWS,
) -> Tagger:
    """Train a tagger on rows of ``text`` fully annotated with ``spans`` of ``(kind, start, end)``.

    Spark extracts one window around each span and one from each text without spans. A hash-based
    sample of at most ``max_windows`` is collected to the driver. Spans of other kinds or with null
    bounds are treated as ordinary text. If there are no windows, the tagger detects nothing.
    """
    windows = extract_training_windows(labelled_df, kinds)
    sample = bounded_sample(
        windows, hash_uniform("text", "start"), max_windows
    ).collect()
    return fit_tagger(sample, kinds, settings)


def extract_training_windows(
    labelled_df: DataFrame, kinds: Sequence[str] = PII_KINDS
) -> DataFrame:
    """Return each window's ``text``, ``start`` in the full text and overlapping ``spans``."""
    valid_spans = F.filter(
        "spans", lambda span: span.kind.isin(*kinds) & (span.start < span.end)
    )
    length = F.length("whole")
    jitter = hash_uniform("whole", "around")
    anchor = col("around")
    left_context = jitter * (_TRAINING_CHARS - (anchor.end - anchor.start))
    raw_start = nvl(
        anchor.start - left_context, jitter * (length - _TRAINING_CHARS)
    ).cast("int")
    start = col("start")
    end = col("start") + _TRAINING_CHARS
    return (
        labelled_df.select(text_or_empty().alias("whole"), valid_spans.alias("usable"))
        .withColumn("around", explode_outer("usable"))
        .withColumn(
            "start", greatest(least(raw_start, length - _TRAINING_CHARS), lit(0))
        )
        .select(
            substr("whole", start + 1, lit(_TRAINING_CHARS)).alias("text"),
            "start",
            F.filter(
                "usable", lambda span: (span.start < end) & (span.end > start)
            ).alias("spans"),
        )
    )


def fit_tagger(
    windows: Sequence[tuple[str, int, Sequence[Span] | None]],
    kinds: Sequence[str] = PII_KINDS,
    settings: TrainingConfig = DEFAULT_TRAINING_CONFIG,
) -> Tagger:
    """Fit a tagger to rows collected from :func:`extract_training_windows`."""
    symbols, tags = np.zeros((2, _TRAINING_CHARS, len(windows)), np.uint8)
    for window_idx, (text, offset, spans) in enumerate(windows):
        padding = (_TRAINING_CHARS - len(text)) // 2
        symbols[padding : padding + len(text), window_idx] = _encode_symbols(text)
        for kind, start, end in spans or ():
            span_slice = slice(padding + max(start - offset, 0), padding + end - offset)
            tags[span_slice, window_idx] = kinds.index(kind) + 1
    network = init_network(_ALPHABET_SIZE, len(kinds) + 1, settings)
    return Tagger(fit(network, symbols, tags, settings), kinds)


def _encode_symbols(text: str) -> np.ndarray:
    code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    return _SYMBOL_LOOKUP.take(code_points.clip(1, _ALPHABET_SIZE - 1))


def _concat_and_window(
    texts: Sequence[str],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the padded symbol stream and the start offsets of its texts and window cores."""
    lengths = np.array([len(text) for text in texts], int)
    core_counts = -(-lengths // _CORE_CHARS)
    starts = (
        lengths_to_offsets(core_counts * _CORE_CHARS + _CONTEXT_CHARS) + _CONTEXT_CHARS
    )
    stream = np.zeros(starts[-1], np.uint8)
    for text, start in zip(texts, starts.tolist()):
        stream[start : start + len(text)] = _encode_symbols(text)
    core_offsets = concat_ranges(np.zeros_like(core_counts), core_counts) * _CORE_CHARS
    return stream, starts, np.repeat(starts[:-1], core_counts) + core_offsets
