"""Rule-based PII detection using regex patterns and validators."""

from __future__ import annotations

from typing import NamedTuple

import regex


class Span(NamedTuple):
    """A PII span with code point offsets. ``end`` is exclusive."""

    kind: str
    start: int
    end: int


def extract_digits(text: str) -> str:
    """Return only the ASCII digits in the text."""
    return "".join([character for character in text if "0" <= character <= "9"])


def is_card_number(text: str) -> bool:
    """Return whether the text has 14 to 19 digits that pass the Luhn check."""
    digits = extract_digits(text)[::-1]
    if not 14 <= len(digits) <= 19:
        return False
    return (
        sum(map(int, digits[::2]))
        + sum(sum(divmod(2 * int(digit), 10)) for digit in digits[1::2])
    ) % 10 == 0


def is_ip_address(text: str) -> bool:
    """Return whether the text is an IPv4 address: four dot-separated numbers from 0 to 255."""
    octets = text.split(".")
    is_dotted_quad = len(octets) == 4 and all(
        octet.isascii() and octet.isdigit() for octet in octets
    )
    return is_dotted_quad and all(
        int(octet.lstrip("0")[:4] or 0) <= 255 for octet in octets
    )


# (*SKIP) prevents retries from inside a failed match, which would also fail and take quadratic time.
_EMAIL_PATTERN = regex.compile(
    r"[A-Za-z0-9._%+-]+(*SKIP)@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"
)
_NUMERIC_PATTERNS = (
    ("ip", regex.compile(r"[0-9]+(*SKIP)\.[0-9]+\.[0-9]+\.[0-9]+"), is_ip_address),
    ("card", regex.compile(r"[0-9](?:[ -]?[0-9])+"), is_card_number),
    (
        "phone",
        regex.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
        lambda text: 10 <= len(extract_digits(text)) <= 15,
    ),
)
BASE_KINDS = ("email", *(kind for kind, _, _ in _NUMERIC_PATTERNS))


def find_pattern_spans(text: str) -> list[Span]:
    """Return each kind's valid leftmost non-overlapping matches, sorted by start and then in ``BASE_KINDS`` order."""
    spans = (
        [Span("email", *match.span()) for match in _EMAIL_PATTERN.finditer(text)]
        if "@" in text
        else []
    )
    for kind, pattern, is_valid in _NUMERIC_PATTERNS:
        spans += [
            Span(kind, *match.span())
            for match in pattern.finditer(text)
            if is_valid(match[0])
        ]
    return sorted(spans, key=lambda span: span.start)
