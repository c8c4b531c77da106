"""PII detection for email addresses, IP addresses, card numbers and phone numbers."""

import re
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import col


class Span(NamedTuple):
    """A text span in code point offsets, end exclusive."""

    kind: str
    start: int
    end: int


def _extract_digits(value: str) -> str:
    return re.sub("[^0-9]", "", value)


def _is_ipv4_address(value: str) -> bool:
    octets = [octet.lstrip("0") for octet in value.split(".")]
    return len(octets) == 4 and all(
        len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets
    )


def _is_card_number(value: str) -> bool:
    digits = _extract_digits(value)
    if not 16 <= len(digits) <= 19:
        return False
    return (
        sum(
            sum(divmod(int(digit) << index % 2, 10))
            for index, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


# Regex and validator for each identifier kind. The first two patterns also match an incomplete prefix, which
# the validator rejects. This consumes a long run once instead of rescanning it from every character.
_DETECTORS: dict[str, tuple[re.Pattern, Callable[[str], bool]]] = {
    "email": (
        re.compile(r"[A-Za-z0-9._%+-]+(?:@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?"),
        lambda value: "@" in value,
    ),
    "ip": (re.compile(r"[0-9]+(?:(?:\.[0-9]+){3})?"), _is_ipv4_address),
    "card": (re.compile(r"[0-9](?:[ -]?[0-9])+"), _is_card_number),
    "phone": (
        re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
        lambda value: 8 <= len(_extract_digits(value)) <= 15,
    ),
}
IDENTIFIER_KINDS = tuple(_DETECTORS)


def may_contain_identifier(text_col: str) -> Column:
    """Return a cheap JVM-side prefilter that is true for every text containing an identifier."""
    return col(text_col).contains("@") | col(text_col).rlike("[0-9][ ().0-9-]{6}")


def find_identifiers(text: str) -> list[Span]:
    """Return each kind's leftmost, non-overlapping matches that pass validation, ordered by kind and then start."""
    return [
        Span(kind, *match.span())
        for kind, (pattern, is_valid) in _DETECTORS.items()
        if kind != "email" or "@" in text
        for match in pattern.finditer(text)
        if is_valid(match[0])
    ]


def normalize_identifier(text: str, span: Span) -> str:
    """Return an identifier's canonical ``kind:value`` form, ignoring number formatting and case."""
    value = text[span.start : span.end]
    return f"{span.kind}:{_extract_digits(value) if span.kind in ('card', 'phone') else value.lower()}"
