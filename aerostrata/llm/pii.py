"""PII detection and redaction.

Regex patterns detect well-formed emails, IP addresses, card numbers and phone numbers. A semi-Markov CRF then segments
the rest of each line to detect other formats of these, as well as secrets, IDs, accounts, names, addresses and birth
dates. Pattern matches are always retained. Documents are tagged within their partitions, without a shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Hashable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, xxhash64

from aerostrata.llm.columns import text_bytes, text_or_empty
from aerostrata.llm.pii_examples import generate_synthetic_examples
from aerostrata.llm.pii_features import MAX_TOKENS, TokenizedLine, may_contain_anchor
from aerostrata.llm.pii_patterns import Span, find_pattern_spans
from aerostrata.llm.semi_crf import OUTSIDE, Lattice, SemiMarkovCrf, fit_semi_crf
from aerostrata.llm.workers import make_text_udf

MAX_TRAINING_ROWS = 5000
_MIN_SENTENCES = 3
_UNKNOWN_FEATURE_ID = 0
_LINE = re.compile(r"[^\n]+")


def _iter_candidate_lines(text: str) -> Iterator[tuple[int, str]]:
    """Yield (offset, text) for lines that may contain a candidate. Every pattern match also contains an anchor."""
    return (
        (line.start(), line[0])
        for line in _LINE.finditer(text)
        if may_contain_anchor(line[0])
    )


def _build_lattice(
    line: TokenizedLine, feature_id: Callable[[Hashable], int]
) -> tuple[int, Lattice]:
    """Return the token offset of the line's first candidate and the lattice starting at that offset."""
    starts, lengths = np.array(line.candidates).T
    ids = np.fromiter(
        (
            feature_id(item)
            for features in line.features()
            for item in enumerate(features)
        ),
        np.int32,
    )
    offset = int(starts[0])
    return offset, Lattice(
        int((starts + lengths).max()) - offset,
        starts - offset,
        lengths,
        ids.reshape(len(starts), -1),
    )


@dataclass(frozen=True)
class Tagger:
    """A fitted CRF with its entity types (``kinds``) and feature-to-ID mapping."""

    kinds: Sequence[str]
    feature_ids: dict[Hashable, int]
    crf: SemiMarkovCrf

    def segment(self, text: str, excluded_spans: Sequence[Span] = ()) -> list[Span]:
        """Predict the entities in a single line that do not overlap ``excluded_spans``."""
        line = TokenizedLine(text, excluded_spans)
        if not line.candidates or not self.kinds:
            return []
        offset, lattice = _build_lattice(
            line, lambda feature: self.feature_ids.get(feature, _UNKNOWN_FEATURE_ID)
        )
        entities = self.crf.decode(lattice)
        return [
            Span(self.kinds[label - 1], *line.extent(offset + start, offset + end))
            for start, end, label in entities
        ]

    def spans(self, text: str) -> list[tuple[str, int, int, bool]]:
        """Return all PII spans as (kind, start, end, by_pattern) tuples, sorted by start offset."""
        detected_spans = []
        for offset, line in _iter_candidate_lines(text):
            pattern_spans = find_pattern_spans(line)
            for spans, by_pattern in (
                (pattern_spans, True),
                (self.segment(line, pattern_spans), False),
            ):
                detected_spans += [
                    (kind, offset + start, offset + end, by_pattern)
                    for kind, start, end in spans
                ]
        return sorted(detected_spans, key=lambda span: span[1])


def _fit(examples: Iterable[tuple[str, Sequence[Span]]]) -> Tagger:
    label_ids, vocab, lattices, targets = {}, {}, [], []
    for text, spans in examples:
        gold = {
            (start, end): label_ids.setdefault(kind, len(label_ids) + 1)
            for kind, start, end in spans
        }
        for offset, line_text in _iter_candidate_lines(text):
            line = TokenizedLine(line_text)
            if line.candidates:
                extents = (
                    line.extent(first, first + length)
                    for first, length in line.candidates
                )
                targets.append(
                    np.array(
                        [
                            gold.get((offset + start, offset + end), OUTSIDE)
                            for start, end in extents
                        ]
                    )
                )
                lattices.append(
                    _build_lattice(
                        line, lambda feature: vocab.setdefault(feature, len(vocab))
                    )[1]
                )

    # Treat features that occur in very few sentences as unknown to avoid overfitting.
    sentence_counts = np.zeros(len(vocab), int)
    for lattice in lattices:
        sentence_counts[lattice.features] += 1
    is_frequent = sentence_counts >= _MIN_SENTENCES
    ids = np.where(is_frequent, np.cumsum(is_frequent), _UNKNOWN_FEATURE_ID).astype(
        np.int32
    )
    lattices = [
        lattice._replace(features=ids[lattice.features]) for lattice in lattices
    ]
    crf = fit_semi_crf(
        lattices, targets, is_frequent.sum() + 1, len(label_ids), MAX_TOKENS
    )
    return Tagger(
        list(label_ids),
        {feature: int(ids[index]) for feature, index in vocab.items() if ids[index]},
        crf,
    )


def fit_tagger(
    sentences: DataFrame, max_training_rows: int = MAX_TRAINING_ROWS
) -> Tagger:
    """Fit a tagger on at most ``max_training_rows`` distinct annotated sentences, sampled by hash.

    Each row has ``text`` and ``spans``, a list of non-overlapping (``kind``, ``start``, ``end``) structs. A null list
    is treated as empty. Spans that are not candidates, because they split a token, are too long or lack an anchor, are
    learned as non-entity text.
    """
    distinct_rows = sentences.select(text_or_empty().alias("text"), "spans").distinct()
    sample = (
        distinct_rows.orderBy(xxhash64("text", "spans"))
        .limit(max_training_rows)
        .collect()
    )
    return _fit(
        (text, [Span(span.kind, span.start, span.end) for span in spans or ()])
        for text, spans in sample
    )


@cache
def default_tagger() -> Tagger:
    """Return a cached tagger trained on the synthetic sentences from :mod:`aerostrata.llm.pii_examples`."""
    return _fit(generate_synthetic_examples(MAX_TRAINING_ROWS))


def _apply_tagger(
    tagger: Tagger | None,
    postprocess: Callable[[str, list[tuple]], object],
    return_type: str,
) -> Column:
    tagger = tagger or default_tagger()

    def tag_batch(texts: list[bytes]) -> list:
        decoded = (text.decode(errors="replace") for text in texts)
        return [postprocess(text, tagger.spans(text)) for text in decoded]

    return make_text_udf(tag_batch, return_type)(text_bytes())


def find_personal_data(docs: DataFrame, tagger: Tagger | None = None) -> DataFrame:
    """Return each row's ``doc_id`` and PII ``spans`` as (``kind``, ``start``, ``end``, ``by_pattern``) structs.

    Offsets are in code points, and spans are sorted by start. Pattern spans of different kinds may overlap each other,
    but CRF spans never overlap any other span. Null and empty texts produce an empty list.
    """
    return_type = (
        "array<struct<kind: string, start: int, end: int, by_pattern: boolean>>"
    )
    return docs.select(
        "doc_id",
        _apply_tagger(tagger, lambda _, spans: spans, return_type).alias("spans"),
    )


def _redact_spans(text: str, spans: list[tuple]) -> str | None:
    parts, position = [], 0
    for kind, start, end, _ in spans:
        if start >= position:
            parts += [text[position:start], f"[{kind.upper()}]"]
        position = max(position, end)
    return "".join([*parts, text[position:]]) if spans else None


def redact(docs: DataFrame, tagger: Tagger | None = None) -> DataFrame:
    """Replace PII in ``text`` with placeholders such as ``[EMAIL]``, merging overlapping spans and preserving nulls."""
    return docs.withColumn(
        "text", coalesce(_apply_tagger(tagger, _redact_spans, "string"), "text")
    )
