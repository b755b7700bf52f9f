"""Generate synthetic training data to bootstrap a PII tagger without manual labels.

Synthetic PII is injected into passages from the corpus, both in standard formats and in formats the
regex patterns miss. Hard negatives such as dates, prices and checksums are injected without labels.
"""

from random import Random
from string import ascii_lowercase, digits

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, lit, substr

from cardrisk.llm.columns import text_or_empty
from cardrisk.llm.pii_patterns import Span
from cardrisk.llm.rows import bounded_sample, hash_uniform
from cardrisk.llm.tagger import SPAN_TYPE

MAX_PASSAGES = 2_000
DEFAULT_EXAMPLE_COUNT = 12_000

# Template placeholders: 9 is a digit, H a hexadecimal digit, B a number up to 255, W a word and
# T a top-level domain.
PII_TEMPLATES = {
    "email": (
        "W@W.T|W.W@W.T|W.99@W9.W.T|W_W99@W-W.T|W@W.W.T|W @ W.T|W [at] W [dot] T|W(at)W(dot)T"
        "|W.W[at]W.T|W.99 [at] W9.W.T|W (at) W (dot) T|W at W dot T|W.99 at W9 dot W dot T"
    ),
    "ip": (
        "B.B.B.B|B.B.B.B|B[.]B[.]B[.]B|B.B.B[.]B|HHHH:HHH:HHHH:H:HHHH:HHHH:HH:HHHH"
        "|HHHH:HHH::HHHH:HH"
    ),
    "card": (
        "9999999999999999|9999 9999 9999 9999|9999-9999-9999-9999|9999.9999.9999.9999"
        "|9999 999999 99999"
    ),
    "phone": (
        "+9 (999) 999-9999|+99 99 9999 9999|+99999999999|(999) 999-9999|999-999-9999|999.999.9999"
        "|999 999 9999|99 99 99 99 99|9999/9999999"
    ),
}
HARD_NEGATIVE_TEMPLATES = (
    "9|99|999|9999|99999|999999|9.9|9.9.|9.99.9|v9.9.9|99.99|$9,999.99|9,999,999|99%|9999-99-99"
    "|99/99/9999|99.99.9999|99:99|9999-99-99 99:99:99|9999-9999|(9999)|[99]|#99999|+99|W99|@W|at W"
    '|www.W.T|https://W.T/W/999|W.T|W = "HHHHHHHHHHHHHHHHHHHHHHHHHHHHHHHH"|HHHHHHH|W-W|W(W)'
    "|HHHHHHHH-HHHH-HHHH-HHHH-HHHHHHHHHHHH|W W W|W W W W|W at W W W|W at W W|W dot W"
    "|at W at W at at W"
)
TOP_LEVEL_DOMAINS = ("com", "org", "net", "edu", "io", "de", "fr", "es", "co.uk")

_PASSAGE_CHARS = 400
_EXAMPLE_CHARS = (8, 40, 80, 100, 120, 160)


def bootstrap_examples(
    documents: DataFrame,
    max_passages: int = MAX_PASSAGES,
    count: int = DEFAULT_EXAMPLE_COUNT,
    seed: int = 0,
) -> DataFrame:
    """Generate ``count`` rows of ``(text, spans)`` from at most ``max_passages`` short passages.

    Words containing a digit or an at sign are removed from the passages first, since they could be
    unlabelled PII. A corpus with no text yields examples with no surrounding context.
    """
    max_start = greatest(F.length(text_or_empty()) - _PASSAGE_CHARS, lit(0))
    start = (hash_uniform("doc_id", lit(seed)) * max_start).cast("int") + 1
    passage = substr(text_or_empty(), start, lit(_PASSAGE_CHARS)).alias("passage")
    sample = bounded_sample(
        documents.select("doc_id", passage), hash_uniform("doc_id"), max_passages
    )
    passages = [
        regex.sub(r"\S*[0-9@]\S* ?", "", row.passage) for row in sample.collect()
    ]
    texts, spans = zip(*make_examples(passages, count, Random(seed)))
    examples = pa.table(
        {"text": list(texts), "spans": pa.array(spans, pa.list_(SPAN_TYPE))}
    )
    return documents.sparkSession.createDataFrame(examples)


def make_examples(
    passages: list[str], count: int, rng: Random
) -> list[tuple[str, list[Span]]]:
    """Generate short texts with up to three words replaced by synthetic values, about half PII."""
    passages = passages or [""]
    words = regex.findall(r"\b[a-z]{2,12}\b", " ".join(passages).lower())
    # Add random words so the tagger sees every ASCII letter, regardless of the corpus language.
    lengths = rng.choices(range(3, 9), k=len(words) + 100)
    words += ["".join(rng.choices(ascii_lowercase, k=length)) for length in lengths]
    substitutions = {
        "9": digits,
        "H": "0123456789abcdef",
        "W": words,
        "T": TOP_LEVEL_DOMAINS,
    }
    substitutions["B"] = [str(number) for number in range(256)]

    def generate_value(kind: str | None) -> str:
        template = rng.choice(
            PII_TEMPLATES.get(kind, HARD_NEGATIVE_TEMPLATES).split("|")
        )
        value = "".join(rng.choice(substitutions.get(char, char)) for char in template)
        return value.upper() if rng.random() < 0.1 else value

    def generate_example() -> tuple[str, list[Span]]:
        passage = rng.choice(passages)
        passage = passage[rng.randint(0, len(passage) // 2) :][
            : rng.choice(_EXAMPLE_CHARS)
        ]
        word_spans = [
            word.span() for word in regex.finditer(r"(?<!\S)\w+|\A\Z", passage)
        ]
        text, spans, position = "", [], 0
        for start, end in sorted(
            rng.sample(word_spans, min(rng.randint(0, 3), len(word_spans)))
        ):
            text = text + passage[position:start]
            position = end
            value = generate_value(
                kind := rng.choice([*PII_TEMPLATES, "email", *[None] * 5])
            )
            if kind:
                spans.append(Span(kind, len(text), len(text) + len(value)))
            text += value
        return text + passage[position:], spans

    return [generate_example() for _ in range(count)]
