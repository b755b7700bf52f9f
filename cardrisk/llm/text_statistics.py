"""Text statistics (counts and ratios) computed with built-in Spark expressions."""

from collections.abc import Callable, Collection, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_repeat,
    concat_ws,
    get,
    greatest,
    least,
    length,
    lit,
    lower,
    regexp_count,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from cardrisk.llm.columns import WHITESPACE_CHAR_CLASS, let, words

# The most frequent function words of English, German, French and Spanish.
STOP_WORDS = frozenset("""
    the of and to a in is that it for was on with as are be by this at from or have not
    der die und den von zu das mit sich des auf für ist im dem nicht ein eine als
    de la le et les un une du en est que qui dans pour par pas sur au
    el y los del se las por con no una su para es al
    """.split())

REPEAT_WINDOW = 8

# Maps each measure to its (numerator, denominator) counts. Raw counts have no denominator.
MEASURES: dict[str, tuple[str, str | None]] = {
    "words": ("n_words", None),
    "lines": ("n_lines", None),
    "word_length": ("word_chars", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "stop_word_share": ("n_stop_words", "n_words"),
    "distinct_word_share": ("n_distinct_words", "n_words"),
    "letterless_word_share": ("n_letterless_words", "n_words"),
    "stutter_share": ("n_stutters", "n_words"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "duplicate_line_share": ("n_dup_lines", "n_lines"),
    "bullet_line_share": ("n_bullet_lines", "n_lines"),
    "ellipsis_line_share": ("n_ellipsis_lines", "n_lines"),
    "sentence_line_share": ("n_sentence_lines", "n_lines"),
}


def compute_text_counts(
    text: Column, stop_words: Collection[str] = STOP_WORDS
) -> Column:
    """Return a struct of the counts used by :data:`MEASURES`. ``text`` must not be null.

    Blank lines are ignored. ``n_dup_lines`` counts duplicates of an earlier line, and
    ``n_stutters`` counts words equal to the previous word. ``n_repeat_words`` counts words covered
    by a repeated 8-gram, including its first occurrence. Characters are counted as code points.
    """

    def count_matches(pattern: str) -> Column:
        return regexp_count(text, lit(pattern))

    def build_counts(all_words: Column, lines: Column) -> Column:
        def count_lines_matching(pattern: str) -> Column:
            return size(F.filter(lines, lambda line: line.rlike(pattern)))

        def count_lines_ending_with(pattern: str) -> Column:
            return size(
                F.filter(lines, lambda line: substring(line, -4, 4).rlike(pattern))
            )

        matched_stop_words = F.filter(
            all_words, lambda word: lower(word).isin(sorted(stop_words))
        )
        adjacent_duplicates = F.filter(
            all_words, lambda word, i: word == get(all_words, i - 1)
        )
        counts = {
            "n_words": size(all_words),
            "word_chars": length(concat_ws("", all_words)),
            "n_stop_words": size(matched_stop_words),
            "n_distinct_words": size(array_distinct(all_words)),
            "n_letterless_words": size(all_words)
            - count_matches(rf"\p{{L}}[^{WHITESPACE_CHAR_CLASS}]*"),
            "n_stutters": size(adjacent_duplicates),
            "n_repeat_words": _count_repeated_words(all_words),
            "n_symbols": count_matches("[#*$%&|<>]"),
            "n_capitals": count_matches(r"\p{Lu}"),
            "n_digits": count_matches("[0-9]"),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_bullet_lines": count_lines_matching(r"\A\s*[-*•‣◦]\s"),
            "n_ellipsis_lines": count_lines_ending_with(r"(\.\.\.|…)\s*\z"),
            "n_sentence_lines": count_lines_ending_with(r"[.!?\"”»]\s*\z"),
        }
        return struct(
            *[count.cast("long").alias(name) for name, count in counts.items()]
        )

    lines = F.filter(
        split(text, "\n"), lambda line: line.rlike(f"[^{WHITESPACE_CHAR_CLASS}]")
    )
    return let(build_counts, words(text), lines)


def measure(counts: Column, name: str) -> Column:
    """Compute one of :data:`MEASURES` from :func:`compute_text_counts`, treating 0/0 as 0."""
    numerator, denominator = MEASURES[name]
    return counts[numerator] / (
        greatest(counts[denominator], lit(1)) if denominator else 1
    )


def _count_repeated_words(all_words: Column) -> Column:
    """Count the words covered by repeated n-grams.

    Equal n-grams have equal hashes for any subset of their words, so a cheap hash check rules out
    most texts before the exact comparison.
    """
    hashes = _sliding_windows(all_words, range(0, REPEAT_WINDOW, 2), xxhash64)
    may_repeat = let(lambda values: size(array_distinct(values)) < size(values), hashes)
    ngrams = _sliding_windows(
        all_words, range(REPEAT_WINDOW), lambda *parts: concat_ws(" ", *parts)
    )
    return when(may_repeat, let(_count_words_in_repeated_windows, ngrams)).otherwise(0)


def _sliding_windows(
    all_words: Column, offsets: Iterable[int], combine: Callable[..., Column]
) -> Column:
    """Apply ``combine`` to the words at ``offsets`` within each sliding window."""

    def combine_window(_: Column, start: Column) -> Column:
        return combine(*[all_words[start + offset] for offset in offsets])

    num_windows = greatest(size(all_words) - REPEAT_WINDOW + 1, lit(0))
    return transform(array_repeat(lit(0), num_windows), combine_window)


def _count_words_in_repeated_windows(windows: Column) -> Column:
    """Count the words covered by duplicate windows, sorting to make duplicates adjacent."""

    def find_duplicate_starts(ordered: Column) -> Column:
        def has_duplicate(entry: Column, i: Column) -> Column:
            return entry.words.isin(
                get(ordered, i - 1).words, get(ordered, i + 1).words
            )

        return sort_array(F.filter(ordered, has_duplicate).start)

    def count_covered(starts: Column) -> Column:
        def count_newly_covered(start: Column, i: Column) -> Column:
            return least(start - get(starts, i - 1), lit(REPEAT_WINDOW))

        return aggregate(
            transform(starts, count_newly_covered), lit(0), lambda acc, x: acc + x
        )

    entries = transform(
        windows, lambda w, i: struct(w.alias("words"), i.alias("start"))
    )
    return let(count_covered, let(find_duplicate_starts, sort_array(entries)))
