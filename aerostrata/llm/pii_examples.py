"""Synthetic labelled sentences from a small grammar, used to train the tagger when no annotated text is available.

All names, numbers and keys are randomly generated, not taken from real people. Half of the values are hard negatives,
such as versions, order numbers and headings, so that the tagger learns not to flag them as PII.
"""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterator

from aerostrata.llm.pii_features import CUES, GIVEN_NAMES, STREET_TYPES, TITLES
from aerostrata.llm.pii_patterns import Span, is_card_number

# Format placeholders: # is a digit, % a digit from 2 to 9, ~ a hex digit, ^ an uppercase letter or digit, * a letter or
# digit, and ? a letter. Named placeholders in braces are expanded by _Grammar.fill.
_UNAMBIGUOUS_FORMATS = {
    "email": [
        "{word}.{word}@{word}.{tld}",
        "{word}##@{word}.{tld}",
        "{word} [at] {word} [dot] {tld}",
        "{word}.{word} (at) {word} (dot) {tld}",
        "{word}[at]{word}.{tld}",
        "{word} (at) {word}.{tld}",
    ],
    "ip": [
        "{octet}.{octet}.{octet}.{octet}",
        "2001:~~~~:~~~~:~~~~:~~~~:~~~~:~~~~:~~~~",
        "2001:~~~::~~~~:~~~",
        "fe80::~~~~:~~~~:~~~~:~~~~",
    ],
    "card": [
        "4###############",
        "5### #### #### ####",
        "4###-####-####-####",
        "37## ###### #####",
        "4###.####.####.####",
    ],
    "phone": [
        "(%##) %##-####",
        "%##-%##-####",
        "%##.%##.####",
        "+1 (%##) %##-####",
        "+## ## #### ####",
        "+###########",
        "0% ## ## ## ##",
        "1-%##-%##-####",
    ],
    "secret": [
        "AKIA" + "^" * 16,
        "ghp_" + "*" * 36,
        "sk_live_" + "*" * 24,
        "xoxb-###########-" + "*" * 24,
        "AKIA" + "{CAPS}" * 4,
        "ghp_" + "?" * 36,
        "sk_live_" + "?" * 24,
        "xoxb-" + "?" * 24,
    ],
    "national_id": ["%##-##-####"],
    "iban": [
        "DE00 #### #### #### #### ##",
        "DE00" + "#" * 18,
        "GB00 {CAPS} #### #### #### ##",
        "FR00" + "#" * 23,
        "ES00 #### #### #### #### ####",
        "GB00{CAPS}##############",
        "FR00" + " ####" * 5 + " ###",
        "PL00" + " ####" * 6,
        "MT00 {CAPS}" + " ####" * 5 + " ###",
        "RU00" + " ####" * 7 + " #",
    ],
    "name": [
        "{Given} {Word}",
        "{Given} {Word}",
        "{Given} {Given} {Word}",
        "{Given} {Word}-{Word}",
    ],
    "address": [
        "%# {Word} {Street}",
        "%## {Word} {Street}",
        "1### {Word} {Street}",
        "%## {Word} {Word} {Street}",
    ],
}
_CUE_DEPENDENT_FORMATS = {
    "phone": [
        "%##-####",
        "%#########",
        "0### #######",
        "%## ### ####",
        "0## ########",
        "0%# #### ####",
    ],
    "secret": [
        "~" * 40,
        "~" * 32,
        "~" * 18,
        "~" * 16,
        "~" * 64,
        "^" * 40,
        "*" * 11 + "#",
        "*" * 23 + "#",
        "{word}#",
        "{Word}####",
        "?" * 12,
        "?" * 24,
    ],
    "national_id": ["%########", "%## ## ####"],
    "name": ["{Word} {Word}"],
    "birth_date": [
        "19##-0%-1#",
        "1#/0%/19##",
        "1#.0%.19##",
        "1# {Month} 19##",
        "{Month} %, 19##",
    ],
}
_HARD_NEGATIVE_FORMATS = [
    *(fmt for kind in ("birth_date", "name") for fmt in _CUE_DEPENDENT_FORMATS[kind]),
    *(
        "#",
        "##",
        "###",
        "19##",
        "20##",
        "#####",
        "########",
        "%#########",
        "#.#",
        "#.#.#",
        "v#.##",
        "##.##",
        "##:##",
    ),
    *(
        "20##-0%-1#",
        "#,###",
        "##-##",
        "## ## ###",
        "# # # # # #",
        "### ## #### #",
        "978-#-###-#####-#",
    ),
    *("{word}#", "#{word}"),
    *(
        "%###############",
        "%###############",
        "%### #### #### ####",
        "%###-####-####-####",
        "9##.{octet}.3##.{octet}",
    ),
    *(
        "{octet}.{octet}.{octet}",
        "+#",
        "+## ###",
        "~" * 7,
        "~" * 40,
        "~" * 32,
        "~~~~~~~~-~~~~-~~~~-~~~~-~~~~~~~~~~~~",
    ),
    *(
        "{Word} {Word}",
        "{Word} {Word} {Word}",
        "{Word} {Word} {Word} {Word} {Word} {Word} {Word}",
        "{CAPS}-{CAPS} #.#",
    ),
    *(
        "{CAPS} {Word} {Word} {Word}, {word} #",
        "{Word} {Word}, {Word} #.#",
        "## {Word} {Word}",
        "{Word} ##",
    ),
    "{CAPS}-####",
]
_ALPHABETS = {
    "#": string.digits,
    "%": "23456789",
    "~": "0123456789abcdef",
    "^": string.ascii_uppercase + string.digits,
    "*": string.ascii_letters + string.digits,
    "?": string.ascii_letters,
}
_CHOICES = {
    "Given": GIVEN_NAMES,
    "tld": "com org net de fr es".split(),
    "Street": STREET_TYPES,
    "Month": "January February March April May June July August September October November December".split(),
    "octet": [str(number) for number in range(256)],
}
_STOP_WORDS = "the of and to a in is for with on at by from or my your was it de la der und el que".split()


class _Grammar(random.Random):
    def word(self) -> str:
        return "".join(
            self.choices("eeettaaooiinnsshrdlcumwfgypbé", k=self.randint(2, 11))
        )

    def fill(self, placeholder: re.Match) -> str:
        name = placeholder[0].strip("{}")
        if name in ("word", "Word"):
            return self.word().capitalize() if name == "Word" else self.word()
        if name == "CAPS":
            return "".join(self.choices(string.ascii_uppercase, k=4))
        return self.choice(_ALPHABETS.get(name) or _CHOICES[name])

    def value(self, kind: str, formats: list[str]) -> str:
        fmt = self.choice(formats)
        while True:
            value = re.sub(r"\{\w+\}|[#%~^*?]", self.fill, fmt)
            if kind == "iban":
                iban = value.replace(" ", "")
                remainder = (
                    int(
                        "".join(
                            str(int(character, 36)) for character in iban[4:] + iban[:4]
                        )
                    )
                    % 97
                )
                return f"{value[:2]}{98 - remainder:02}{value[4:]}"
            if kind not in ("card", "other") or is_card_number(value) == (
                kind == "card"
            ):
                return value

    def prose(self) -> str:
        words = [
            self.choice([self.word(), self.choice(_STOP_WORDS)])
            for _ in range(self.randint(0, 3))
        ]
        cased_words = [
            self.choices([word, word.capitalize(), word.upper()], [16, 3, 1])[0]
            for word in words
        ]
        return "".join(
            f"{word}{self.choices(['', ',', '.', '!!'], [20, 2, 2, 1])[0]} "
            for word in cased_words
        )

    def mention(self) -> tuple[str, str, str]:
        """Generate a random mention as a (kind, context prefix, value) tuple."""
        if self.random() < 0.1:
            # Negative example: cue words also occur in ordinary text with no PII after them.
            cue = self.choice(
                CUES[self.choice([*CUES, "secret", "secret", "name"])].split()
            )
            return (
                "other",
                self.choice([cue, cue.capitalize()]) + self.choice([" ", " ", " is "]),
                self.word(),
            )
        if self.random() < 0.05:
            # Only assignment syntax distinguishes an alphabetic password from the next word in a sentence.
            prefix = self.choice(CUES["secret"].split()) + self.choice(
                [": ", ": ", ":", "=", " = ", ' = "', ': "']
            )
            return (
                "secret",
                prefix,
                self.value(
                    "secret", ["{word}", "{word}{word}", "{Word}{word}", "{Word}{Word}"]
                ),
            )
        kind = (
            "other"
            if self.random() < 0.4
            else self.choice([kind for kind in CUES if kind != "other"])
        )
        formats = (
            _HARD_NEGATIVE_FORMATS
            if kind == "other"
            else _UNAMBIGUOUS_FORMATS.get(kind, [])
        )
        if formats and self.random() < (0.75 if kind == "other" else 0.5):
            return kind, "", self.value(kind, formats)
        formats = formats + _CUE_DEPENDENT_FORMATS.get(kind, [])
        cue = self.choice(CUES[kind].split())
        if cue.capitalize() in TITLES:
            return (
                kind,
                cue.capitalize() + self.choice([" ", ". "]),
                self.value(kind, formats + ["{Word}"] * 3),
            )
        separators = [" ", " ", ": ", " is ", " me at ", " on "]
        if kind == "secret":
            separators += ["=", "=", ' = "', ' = "', ': "', " = "]
        separator = self.choice(separators)
        if kind == "name" and separator in (" ", ": ", " is "):
            formats += ["{Word}", "{Word}", "{Given}"] * 2
        prefix = self.choice([cue, cue, cue.capitalize(), cue.upper()]) + separator
        return kind, prefix, self.value(kind, formats)


def generate_synthetic_examples(
    count: int, seed: int = 0
) -> Iterator[tuple[str, list[Span]]]:
    """Yield (sentence, PII spans) pairs. Each sentence has one or two generated values, which may be non-PII."""
    grammar = _Grammar(seed)
    for _ in range(count):
        text, spans = grammar.prose(), []
        for _ in range(grammar.choice([1, 1, 1, 2])):
            kind, prefix, value = grammar.mention()
            text += prefix
            if kind != "other":
                spans.append(Span(kind, len(text), len(text) + len(value)))
            text += (
                value
                + '"' * prefix.endswith('"')
                + grammar.choice([" ", " ", " ", ". ", ", "])
                + grammar.prose()
            )
        yield text.rstrip(), spans
