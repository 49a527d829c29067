"""Candidate segment generation and span-level feature extraction for the PII tagger.

A candidate is a sequence of up to ``MAX_TOKENS`` tokens within one line that contains an anchor: a digit, an ``@`` or
its spelled-out form, a capitalised word following a different capitalised word or a title, a known key prefix, or any
token in the window after a PII cue word. Tokens outside all candidates are never part of an entity.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import takewhile

import regex

from aerostrata.llm.pii_patterns import (
    Span,
    extract_digits,
    is_card_number,
    is_ip_address,
)

# The longest IBAN has 34 characters, which are written in nine groups.
MAX_TOKENS = 9
KEY_PREFIXES = ("AKIA", "ghp_", "sk_live_", "xoxb-")
TITLES = ("Mr", "Mrs", "Ms", "Dr", "Prof", "Herr", "Frau", "Mme", "Sr", "Sra")
# Common given names in English, French, German and Spanish.
GIVEN_NAMES = tuple(
    """Alice Ana Andreas Anna Antonio Barbara Camille Carlos Carmen Charles Claire Daniel David Elena Elizabeth Emily
    Emma Hans Helen Isabel Jacques James Jane Javier Jean Jennifer John José Juan Julia Jürgen Karen Klaus Laura Linda
    Lucía Lukas Manuel Maria Marie Mary Michael Monika Nicolas Patricia Paul Peter Pierre Richard Robert Sarah Sophie
    Stefan Susan Thomas Ursula William""".split()
)
STREET_TYPES = (
    "Street",
    "Avenue",
    "Road",
    "Lane",
    "Drive",
    "Boulevard",
    "Court",
    "Way",
    "Ave",
    "Rd",
)
# Cue words that typically precede each kind of PII. The "other" cues precede non-PII numbers.
CUES = {
    "email": "email mail write contact",
    "ip": "ip host server client",
    "card": "card visa mastercard",
    "phone": "phone tel call mobile fax telefon téléphone teléfono",
    "secret": "password passwd pwd token secret api_key apikey key bearer",
    "national_id": "ssn",
    "iban": "iban account",
    "name": "name dear signed regards author " + " ".join(TITLES).lower(),
    "address": "address lives ship",
    "birth_date": "born dob birthday birth",
    "other": "version order invoice commit sha checksum isbn page chapter room build ref total",
}
_CUE_KINDS = {word: kind for kind, words in CUES.items() for word in words.split()}
_GIVEN_NAMES = frozenset(GIVEN_NAMES)
_PERSONAL_CUES = frozenset(word for word, kind in _CUE_KINDS.items() if kind != "other")
_ANY_CUE = "|".join(sorted(_PERSONAL_CUES))

_CUE_PATTERN = re.compile(rf"\b(?:{_ANY_CUE})\b")
_ANCHOR_PATTERN = regex.compile(
    r"[0-9@\[(\p{Lu}](?:(?<=[0-9@])|(?<=[\[(])at[\])]"
    r"|(?<=\p{Ll} .)(?<=\b(\p{Lu}\p{Ll}+) (?!\1\b)\p{Lu})\p{Ll}"
    rf"|(?<=\b(?:{'|'.join(TITLES)})\. \p{{Lu}})\p{{Ll}})"
)
_TOKEN_PATTERN = regex.compile(
    rf"[\[(](?:at|dot|[0-9]+)[\])]|(?=\w+:)(?i:{_ANY_CUE})(?=:)|\+?\w+(?:[.%+@/:'-]+\w+)*|\S"
)
_REPEATED_CHAR_PATTERN = regex.compile(r"(.)\1+")
_MAX_SHAPE_LENGTH = 24
_CUE_WINDOW = 4


@lru_cache(maxsize=1 << 14)
def _token_shapes(token: str) -> tuple[str, str]:
    """Return a token's full word shape, such as ``Aaa-99``, and its short shape with consecutive repeats collapsed."""
    full_shape = "".join(
        [
            "9" if c.isdigit() else "A" if c.isupper() else "a" if c.isalpha() else c
            for c in token
        ]
    )
    return full_shape, _REPEATED_CHAR_PATTERN.sub(r"\1", full_shape)


def _is_iban(text: str) -> bool:
    iban = text.replace(" ", "")
    if not (
        15 <= len(iban) <= 34
        and iban.isascii()
        and iban.isalnum()
        and iban.isupper()
        and iban[2:4].isdigit()
    ):
        return False
    return (
        int("".join(str(int(character, 36)) for character in iban[4:] + iban[:4])) % 97
        == 1
    )


def may_contain_anchor(text: str) -> bool:
    """Return whether a line may contain an anchor. If not, it has no candidates and tokenisation can be skipped."""
    return bool(
        _ANCHOR_PATTERN.search(text)
        or any(prefix in text for prefix in KEY_PREFIXES)
        or _CUE_PATTERN.search(text.lower())
    )


class TokenizedLine:
    """A tokenised line and its ``candidates``: (start token, length) pairs that do not overlap ``excluded_spans``."""

    def __init__(self, text: str, excluded_spans: Sequence[Span] = ()) -> None:
        self.text = text
        self.spans = [token.span() for token in _TOKEN_PATTERN.finditer(text)]
        ends = [end for _, end in self.spans]
        excluded_tokens = set()
        for span in excluded_spans:
            excluded_tokens.update(
                range(
                    bisect_right(ends, span.start), bisect_right(ends, span.end - 1) + 1
                )
            )
        anchors = {
            bisect_right(ends, anchor.start())
            for anchor in _ANCHOR_PATTERN.finditer(text)
        }
        for index, token in enumerate(text[start:end] for start, end in self.spans):
            if token.startswith(KEY_PREFIXES):
                anchors.add(index)
            elif token.lower() in _PERSONAL_CUES:
                anchors.update(
                    range(index + 1, min(index + 1 + _CUE_WINDOW, len(ends)))
                )
        anchors -= excluded_tokens
        self.candidates = []
        for first in sorted(
            {
                i
                for anchor in anchors
                for i in range(max(anchor - MAX_TOKENS + 1, 0), anchor + 1)
            }
        ):
            has_anchor = False
            for last in (
                range(first, min(first + MAX_TOKENS, len(ends)))
                if self._is_word(first)
                else ()
            ):
                if last in excluded_tokens:
                    break
                has_anchor = has_anchor or last in anchors
                if has_anchor and self._is_word(last):
                    self.candidates.append((first, last - first + 1))

    def _token(self, index: int) -> str:
        return (
            self.text[slice(*self.spans[index])] if 0 <= index < len(self.spans) else ""
        )

    def _is_word(self, index: int) -> bool:
        token = self._token(index)
        return len(token) > 1 or token.isalnum()

    def extent(self, start_token: int, end_token: int) -> tuple[int, int]:
        """Convert the token range ``[start_token, end_token)`` to code point offsets."""
        return self.spans[start_token][0], self.spans[end_token - 1][1]

    def features(self) -> Iterator[tuple]:
        """Yield a fixed-length feature tuple per candidate. Features are identified by both position and value."""
        for first, length in self.candidates:
            text = self.text[slice(*self.extent(first, first + length))]
            left_context = [
                self._token(first - i).lower() for i in range(1, _CUE_WINDOW + 1)
            ]
            cue_kind = next(filter(None, map(_CUE_KINDS.get, left_context)), "")
            separator = (
                tuple(takewhile(lambda token: token not in _CUE_KINDS, left_context))
                if cue_kind
                else None
            )
            prev_token, *tokens, next_token = map(
                self._token, range(first - 1, first + length + 1)
            )
            full_shapes, short_shapes = zip(*map(_token_shapes, tokens))
            shape = " ".join(short_shapes)[:_MAX_SHAPE_LENGTH]
            signature = (length, "".join(sorted(set("".join(short_shapes)))))
            checks = (
                (is_card_number(text), is_ip_address(text), _is_iban(text))
                if "9" in signature[1]
                else None
            )
            yield (
                length,
                shape,
                " ".join(full_shapes)[:_MAX_SHAPE_LENGTH],
                (cue_kind, shape),
                (cue_kind, signature),
                (cue_kind, length),
                (signature, min(len(text) // 4, 12)),
                (signature[1], checks and min(len(extract_digits(text)), 24)),
                (signature[1], checks),
                (shape, tokens[0] in _GIVEN_NAMES, tokens[-2:][0] in _GIVEN_NAMES),
                (shape, tokens[-1] in STREET_TYPES),
                (left_context[0], left_context[1] in _CUE_KINDS),
                (cue_kind, separator, signature),
                (_token_shapes(prev_token)[1][:4], short_shapes[0][:4]),
                (short_shapes[-1][-4:], _token_shapes(next_token)[1][:4]),
                _CUE_KINDS.get(tokens[0].lower()),
                tokens[0][:4] if tokens[0][:1].isalpha() else "",
                tokens[-1].lower() if tokens[-1].isalpha() else "",
            )
