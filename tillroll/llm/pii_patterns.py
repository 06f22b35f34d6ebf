"""Regex detection of fixed-format PII: email and IP addresses, card numbers and phone numbers."""

import re
from typing import NamedTuple

PATTERN_KINDS = ("email", "ip", "card", "phone")

# The optional suffix lets the email and IP patterns consume an invalid run of characters in one
# step. Otherwise the search would retry at every position in the run and take quadratic time.
_EMAIL = re.compile(r"[A-Za-z0-9._%+-]+(?:@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?")
_IP = re.compile(r"[0-9]+(?:\.[0-9]+\.[0-9]+\.[0-9]+)?")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile("[0-9]")


class Span(NamedTuple):
    """A span of one kind of PII, from ``start`` to ``end`` (exclusive) in code points."""

    kind: str
    start: int
    end: int


def find_pattern_spans(text: str) -> list[Span]:
    """Return the leftmost non-overlapping matches of each kind that pass its validation."""
    has_digit = _DIGIT.search(text) is not None
    detectors = (
        ("@" in text, _EMAIL, lambda match: "@" in match),
        (has_digit, _IP, _is_ip),
        (has_digit, _CARD, _is_card),
        (has_digit, _PHONE, lambda match: 10 <= len(_DIGIT.findall(match)) <= 15),
    )
    return [
        Span(kind, *match.span())
        for kind, (can_match, pattern, is_valid) in zip(PATTERN_KINDS, detectors)
        if can_match
        for match in pattern.finditer(text)
        if is_valid(match[0])
    ]


def _is_ip(match: str) -> bool:
    octets = [octet.lstrip("0") for octet in match.split(".")]
    return len(octets) == 4 and all(
        len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets
    )


def _is_card(match: str) -> bool:
    """Return whether the match has 14 to 19 digits and passes the Luhn check."""
    digits = [int(digit) for digit in reversed(_DIGIT.findall(match))]
    doubled = (sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    return 14 <= len(digits) <= 19 and (sum(digits[::2]) + sum(doubled)) % 10 == 0
