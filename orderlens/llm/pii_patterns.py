"""Regex detection of fixed-format PII: email and IP addresses, card and phone numbers."""

from __future__ import annotations

from typing import NamedTuple

import regex

# The lookbehinds keep the search linear, skipping only positions that cannot start a leftmost match.
EMAIL = (
    r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+"
)
IP = r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"
CARD = r"[0-9](?:[ -]?[0-9])+"
PHONE = r"\+[0-9][ ().0-9-]+[0-9]"
DIGITS = "0123456789"


class Span(NamedTuple):
    """A labelled text span with offsets in code points; `end` is exclusive."""

    kind: str
    start: int
    end: int


def _extract_digits(found: str) -> list[int]:
    return [int(character) for character in found if character in DIGITS]


def _is_ip(found: str) -> bool:
    return all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in found.split("."))


def _is_card(found: str) -> bool:
    """Return whether the match has 16 to 19 digits and passes the Luhn check."""
    digits = _extract_digits(found)
    doubled = (sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
    return 16 <= len(digits) <= 19 and (sum(digits[::-2]) + sum(doubled)) % 10 == 0


def _is_phone(found: str) -> bool:
    return 8 <= len(_extract_digits(found)) <= 15


# (kind, prefilter characters, regex, validator). Every match contains a prefilter character.
PATTERNS = (
    ("email", "@", regex.compile(EMAIL), bool),
    ("ip", DIGITS, regex.compile(IP), _is_ip),
    ("card", DIGITS, regex.compile(CARD), _is_card),
    ("phone", "+", regex.compile(PHONE), _is_phone),
)
PATTERN_KINDS = tuple(kind for kind, *_ in PATTERNS)


def find_pattern_spans(text: str) -> list[Span]:
    """Return each pattern's valid leftmost non-overlapping matches, ordered by kind and start."""
    return [
        Span(kind, *match.span())
        for kind, prefilter_chars, pattern, is_valid in PATTERNS
        if any(character in text for character in prefilter_chars)
        for match in pattern.finditer(text)
        if is_valid(match[0])
    ]
