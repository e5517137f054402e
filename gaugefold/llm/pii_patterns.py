"""Regex detection and validation of unambiguous PII: email and IP addresses, card numbers and phone numbers."""

import re
from collections.abc import Iterator
from typing import NamedTuple


class Span(NamedTuple):
    """A half-open range ``[start, end)`` of a text, in code points."""

    kind: str
    start: int
    end: int


def _extract_digits(text: str) -> list[int]:
    return [int(character) for character in text if character.isdigit()]


def _is_ip(text: str) -> bool:
    octets = (octet.lstrip("0") or "0" for octet in text.split("."))
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_card(text: str) -> bool:
    digits = _extract_digits(text)
    luhn_sum = sum(digits[-1::-2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
    )
    return 13 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_phone(text: str) -> bool:
    return 9 <= len(_extract_digits(text)) <= 15


class _PatternMatcher:
    """Finds leftmost non-overlapping matches in linear time.

    A pattern that starts with a repeated character class would be retried at every character of a long run.
    If it fails at the first, it fails at all of them, so matching starts only at a run boundary or at the
    end of the previous match.
    """

    def __init__(self, pattern: str, validator=bool, opening_run: str | None = None):
        self._here = re.compile(pattern)
        self._later = re.compile(
            f"(?<!{opening_run}){pattern}" if opening_run else pattern
        )
        self._check = validator

    def spans(self, text: str) -> Iterator[tuple[int, int]]:
        position = 0
        while match := self._here.match(text, position) or self._later.search(
            text, position
        ):
            position = match.end()
            if self._check(match[0]):
                yield match.span()


_MATCHERS = {
    "email": _PatternMatcher(
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
        opening_run="[A-Za-z0-9._%+-]",
    ),
    "ip": _PatternMatcher(r"[0-9]+(?:\.[0-9]+){3}", _is_ip, opening_run="[0-9]"),
    "card": _PatternMatcher(r"[0-9](?:[ -]?[0-9])++", _is_card),
    "phone": _PatternMatcher(r"\+[0-9][ ().0-9-]+[0-9]", _is_phone),
}
PATTERN_KINDS = tuple(_MATCHERS)

# Every match contains at least one of these bytes.
PREFILTER_BYTES = b"@0123456789"


def pattern_spans(text: str) -> list[Span]:
    """Return validated matches, ordered by kind and start. Substrings of a rejected match are not retried."""
    return [
        Span(kind, *span)
        for kind, matcher in _MATCHERS.items()
        for span in matcher.spans(text)
    ]
