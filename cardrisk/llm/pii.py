"""Detect and redact PII using regex patterns, plus a tagger for cases the patterns miss."""

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, size, when

from cardrisk.llm.arrays import iter_text_slices
from cardrisk.llm.columns import with_optimizer_barrier, text_or_empty
from cardrisk.llm.pii_patterns import PII_KINDS, Span, is_valid_span, find_pattern_spans
from cardrisk.llm.tagger import SPAN_TYPE, Tagger

_PII_SPANS_TYPE = (
    "array<struct<kind: string, start: long, end: long, by_pattern: boolean>>"
)
_PII_SPANS_ARROW_TYPE = pa.list_(
    pa.struct([*SPAN_TYPE, pa.field("by_pattern", pa.bool_())])
)


def detect_pii(documents: DataFrame, tagger: Tagger) -> DataFrame:
    """Add a ``spans`` array of ``(kind, start, end, by_pattern)``, ordered by kind and then start.

    Every pattern match becomes a span. The tagger scans the full text and contributes the spans
    that do not overlap a pattern match. It sees only the format of a number, so its card numbers
    must still pass the checksum and its IP addresses must be in range. This filters out false
    positives such as order numbers.

    Rows are processed independently, including duplicates, with no shuffle. A null or empty text
    has no spans.
    """
    kind_order = {
        kind: index
        for index, kind in enumerate(dict.fromkeys([*PII_KINDS, *tagger.kinds]))
    }

    def iter_spans(texts: list[str]) -> Iterator[list[tuple]]:
        for text, predicted_spans in zip(texts, tagger.find(texts), strict=True):
            pattern_spans = find_pattern_spans(text)
            valid_spans = [
                span for span in predicted_spans if is_valid_span(span, text)
            ]
            tagger_spans = _drop_overlapping_spans(
                pattern_spans, valid_spans, len(text)
            )
            spans = [(*span, True) for span in pattern_spans] + [
                (*span, False) for span in tagger_spans
            ]
            yield sorted(spans, key=lambda span: (kind_order[span[0]], span[1]))

    @arrow_udf(_PII_SPANS_TYPE)
    def detect_spans(texts: pa.Array) -> pa.Array:
        batches = (
            iter_spans(texts[chunk].to_pylist()) for chunk in iter_text_slices(texts)
        )
        return pa.array(
            [spans for batch in batches for spans in batch], _PII_SPANS_ARROW_TYPE
        )

    return with_optimizer_barrier(documents, "text").withColumn(
        "spans", detect_spans(text_or_empty())
    )


def redact(documents: DataFrame) -> DataFrame:
    """Replace the ``spans`` in each ``text`` with a placeholder for their kind, such as ``[EMAIL]``.

    Overlapping spans are merged and use the first span's placeholder. A null text stays null.
    """

    @arrow_udf("string")
    def redact_batch(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array(
            list(map(_redact_text, texts.to_pylist(), spans.to_pylist())), pa.string()
        )

    # Only texts that need redaction are sent to the Python worker.
    redacted = redact_batch(when(size("spans") > 0, col("text")), "spans")
    return documents.withColumn("text", coalesce(redacted, "text"))


def _drop_overlapping_spans(
    existing_spans: Iterable[Span], spans: list[Span], text_length: int
) -> list[Span]:
    if not spans:
        return spans
    is_covered = bytearray(text_length)
    for _, start, end in existing_spans:
        is_covered[start:end] = b"\x01" * (end - start)
    return [span for span in spans if not any(is_covered[span.start : span.end])]


def _redact_text(text: str | None, spans: list[dict]) -> str | None:
    if text is None:
        return None
    parts, position = [], 0
    for span in sorted(spans, key=lambda span: span["start"]):
        if span["start"] >= position:
            parts += text[position : span["start"]], f"[{span['kind'].upper()}]"
        position = max(position, span["end"])
    return "".join([*parts, text[position:]])
