"""Regex-based PII detection for emails, IP addresses, card numbers and phone numbers."""

import re
from collections.abc import Iterator
from typing import NamedTuple

# Spans are reported in this order. Names have no regex and are detected only by the tagger.
PII_TYPES = ("email", "ip", "card", "phone", "name")

# Lookbehinds and possessive quantifiers avoid quadratic matching time on long runs.
_EMAIL = re.compile(r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_EMAIL_AT_BOUNDARY = re.compile(r"(?<![A-Za-z0-9._%+-])" + _EMAIL.pattern)
_IP = re.compile(r"[0-9](?<![0-9][0-9])[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NON_DIGIT = re.compile(r"[^0-9]")


class Span(NamedTuple):
    """A PII match over the half-open code point range `[start, end)`."""

    kind: str
    start: int
    end: int


def find_pattern_spans(text: str) -> list[Span]:
    """Return each PII type's valid, leftmost non-overlapping matches, ordered by type and start."""
    matches_by_kind = {
        "email": _find_emails(text) if "@" in text else (),
        "ip": (match for match in _IP.finditer(text) if _is_valid_ipv4(match[0])),
        "card": (
            match
            for match in _CARD.finditer(text)
            if _is_valid_card_number(_extract_digits(match[0]))
        ),
        "phone": (
            match
            for match in _PHONE.finditer(text)
            if 9 <= len(_extract_digits(match[0])) <= 15
        ),
    }
    return [
        Span(kind, *match.span())
        for kind, matches in matches_by_kind.items()
        for match in matches
    ]


def luhn_checksum(digits: str) -> int:
    """Compute the Luhn checksum, which is a multiple of ten for a valid card number."""
    undoubled, doubled = digits[::-2], digits[-2::-2]
    return sum(map(int, undoubled)) + sum(
        sum(divmod(2 * int(digit), 10)) for digit in doubled
    )


def _find_emails(text: str) -> Iterator[re.Match]:
    end = 0
    while match := _EMAIL.match(text, end) or _EMAIL_AT_BOUNDARY.search(text, end):
        yield match
        end = match.end()


def _extract_digits(text: str) -> str:
    return _NON_DIGIT.sub("", text)


def _is_valid_ipv4(text: str) -> bool:
    octets = (octet.lstrip("0") or "0" for octet in text.split("."))
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_valid_card_number(digits: str) -> bool:
    return 13 <= len(digits) <= 19 and luhn_checksum(digits) % 10 == 0
