"""Regex patterns and validation rules for detecting PII in standard formats."""

from collections.abc import Callable
from typing import NamedTuple

import regex


class Span(NamedTuple):
    """A labelled range of text, in code point offsets. ``end`` is exclusive."""

    kind: str
    start: int
    end: int


def passes_luhn(digits: list[int]) -> bool:
    """Return whether the digits pass the Luhn checksum used by payment card numbers."""
    doubled = [sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]]
    return (sum(digits[::-2]) + sum(doubled)) % 10 == 0


def _extract_digits(match: str) -> list[int]:
    return [int(character) for character in match if "0" <= character <= "9"]


def _is_ip_address(match: str) -> bool:
    """Check that each octet is at most 255. Matches with a colon are accepted as IPv6."""
    octets = [octet.lstrip("0") for octet in regex.findall("[0-9]+", match)]
    return ":" in match or all(
        len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets
    )


def _is_card(match: str) -> bool:
    return 13 <= len(digits := _extract_digits(match)) <= 19 and passes_luhn(digits)


def _is_phone(match: str) -> bool:
    return 9 <= len(_extract_digits(match)) <= 15


# Maps each kind to (required character, pattern, validator). (*SKIP) does not affect the matches:
# it only stops the regex engine from retrying a long failed run at each of its characters.
_DETECTORS: dict[str, tuple[str, str, Callable[[str], bool]]] = {
    "email": ("@", r"[A-Za-z0-9._%+-]+(*SKIP)@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+", bool),
    "ip": (".", r"[0-9]+(*SKIP)\.[0-9]++\.[0-9]++\.[0-9]+", _is_ip_address),
    "card": ("", r"[0-9](?:[\x20-]?[0-9]++)+", _is_card),
    "phone": ("+", r"\+[0-9][\x20().0-9-]+[0-9]", _is_phone),
}
_COMPILED_PATTERNS = {
    kind: regex.compile(pattern) for kind, (_, pattern, _) in _DETECTORS.items()
}

# Validators that apply to every format. Phone numbers are omitted, as their length varies by format.
_VALIDATORS = {"ip": _is_ip_address, "card": _is_card}

PII_KINDS = tuple(_DETECTORS)


def is_valid_span(span: Span, text: str) -> bool:
    """Return False for a card number with an invalid length or checksum, or an out-of-range IP."""
    return _VALIDATORS.get(span.kind, bool)(text[span.start : span.end])


def find_pattern_spans(text: str) -> list[Span]:
    """Return each kind's leftmost matches that pass validation, ordered by kind and then start."""
    return [
        Span(kind, *match.span())
        for kind, (required_char, _, is_valid) in _DETECTORS.items()
        if required_char in text
        for match in _COMPILED_PATTERNS[kind].finditer(text)
        if is_valid(match[0])
    ]
