"""Detect and remove benchmark contamination in training text.

The benchmark has ``item_id`` and ``text`` columns. Both inputs are normalised the same way: A to Z are lower-cased, and
words are runs of digits, letters and non-ASCII characters. Each task streams its documents through a suffix automaton
built from the items, so the corpus is not shuffled. A benchmark too large for one automaton is searched in blocks.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable
from dataclasses import dataclass
from functools import lru_cache, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, length, lit, pmod, xxhash64

from aerostrata.llm.columns import unused_column_names, text_bytes, text_digest
from aerostrata.llm.suffix_automaton import SuffixAutomaton
from aerostrata.llm.workers import make_text_udf
from aerostrata.operators.columns import with_columns_evaluated_once
from aerostrata.operators.joins import prepare_lookup
from aerostrata.scratch import materialize

_NORMALIZATION_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else 0x20 for byte in range(256)
).lower()
_WORD = re.compile(rb"[^ ]+")
_SPANS_TYPE = "array<array<int>>"

Items = tuple[tuple[str, bytes], ...]


@dataclass(frozen=True)
class ContaminationRules:
    """Settings for n-gram contamination detection.

    An n-gram is ``window`` consecutive words of an item, or the whole item if it is shorter. A document word matches if
    it is part of an occurrence of one. A document is contaminated if at least ``coverage_percent`` of its words match.
    ``block_bytes`` limits the benchmark text per automaton, excluding its longest item. It does not affect results.
    """

    window: int = 13
    coverage_percent: float = 5
    block_bytes: int = 1 << 20


@lru_cache(maxsize=1)
def _build_automaton(items: Items, ngram_size: int) -> SuffixAutomaton:
    return SuffixAutomaton(
        (
            (item_id, text.translate(_NORMALIZATION_TABLE).split())
            for item_id, text in items
        ),
        ngram_size,
    )


def _merge_ranges(ranges: Iterable[Iterable[int]]) -> list[list[int]]:
    spans = []
    for start, end in sorted(map(tuple, ranges)):
        if spans and start <= spans[-1][1]:
            spans[-1][1] = max(spans[-1][1], end)
        else:
            spans.append([start, end])
    return spans


def _remove_spans(text: bytes, spans: list[list[int]]) -> bytes:
    word_spans = [
        word.span() for word in _WORD.finditer(text.translate(_NORMALIZATION_TABLE))
    ]
    boundaries = [
        0,
        *(
            offset
            for start, end in spans
            for offset in (word_spans[start][0], word_spans[end - 1][1])
        ),
        len(text),
    ]
    return b"".join(
        text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
    )


def _scan(
    block_df: DataFrame, ngram_size: int, previous_col: Column | None = None
) -> Column:
    """Match ``text`` against one benchmark block and merge in the ``spans`` and ``items`` from previous blocks."""
    items = tuple(map(tuple, block_df.select("item", "text").collect()))

    def scan_text(
        automaton: SuffixAutomaton, text: bytes, previous_matches: dict | None
    ) -> tuple:
        words = text.translate(_NORMALIZATION_TABLE).split()
        ranges, matched_items = automaton.scan(words)
        if previous_matches:
            ranges += previous_matches["spans"]
            matched_items.update(previous_matches["items"])
        spans = _merge_ranges(ranges)
        cleaned_text = _remove_spans(text, spans) if spans else None
        return (
            len(words),
            sum(end - start for start, end in spans),
            spans,
            sorted(matched_items),
            cleaned_text,
        )

    def benchmark_matches(
        texts: list[bytes], previous_matches: list[dict | None]
    ) -> list[tuple]:
        automaton = _build_automaton(items, ngram_size)
        return [scan_text(automaton, *row) for row in zip(texts, previous_matches)]

    return_type = f"n_words bigint, n_hit bigint, spans {_SPANS_TYPE}, items array<string>, rest binary"
    null_col = lit(None).cast("boolean")
    return make_text_udf(benchmark_matches, return_type)(
        text_bytes(), null_col if previous_col is None else previous_col
    )


def _split_into_blocks(benchmark_df: DataFrame, block_bytes: int) -> list[DataFrame]:
    """Hash-partition the items into blocks of at most ``block_bytes``, excluding each block's largest item."""
    item_id = coalesce(col("item_id").cast("string"), lit(""))
    items_df = (
        benchmark_df.select(item_id.alias("item"), text_bytes().alias("text"))
        .filter("length(text) > 0")
        .distinct()
    )
    item_size = length("item") + length("text")
    n_blocks = 1
    while True:
        block_id = pmod(xxhash64("item", "text"), lit(n_blocks))
        block_sizes_df = items_df.groupBy(block_id).agg(
            (F.sum(item_size) - F.max(item_size)).alias("size")
        )
        largest_size = block_sizes_df.agg(F.max("size")).first()[0] or 0
        if largest_size <= block_bytes:
            return [items_df.filter(block_id == index) for index in range(n_blocks)]
        n_blocks = math.ceil(n_blocks * largest_size / block_bytes)


def _with_matches(
    docs_df: DataFrame, benchmark_df: DataFrame, rules: ContaminationRules, name: str
) -> DataFrame:
    """Add the match struct ``name``. Blocks before the last materialize only their matches, keyed by text digest."""
    *previous_blocks, last_block = _split_into_blocks(benchmark_df, rules.block_bytes)
    if not previous_blocks:
        return with_columns_evaluated_once(
            docs_df, **{name: _scan(last_block, rules.window)}
        )

    def find_matches(block_df: DataFrame) -> DataFrame:
        matched_df = with_columns_evaluated_once(
            docs_df.select("text"), found=_scan(block_df, rules.window)
        ).filter("found.n_hit > 0")
        return materialize(
            matched_df.select(
                text_digest().alias("digest"), "found.spans", "found.items"
            ).distinct()
        )

    digest_col, previous_col = unused_column_names(docs_df, "digest", "earlier")
    agg_expr = "struct(flatten(collect_list(spans)) AS spans, flatten(collect_list(items)) AS items)"
    previous_df = (
        reduce(DataFrame.unionByName, map(find_matches, previous_blocks))
        .groupBy("digest")
        .agg(expr(agg_expr))
    )
    joined_df = docs_df.withColumn(digest_col, text_digest()).join(
        prepare_lookup(previous_df.toDF(digest_col, previous_col)), digest_col, "left"
    )
    return with_columns_evaluated_once(
        joined_df, **{name: _scan(last_block, rules.window, col(previous_col))}
    ).drop(digest_col, previous_col)


def _is_contaminated(matches: Column, rules: ContaminationRules) -> Column:
    return (matches["n_hit"] > 0) & (
        100 * matches["n_hit"] >= rules.coverage_percent * matches["n_words"]
    )


def contamination_report(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    rules: ContaminationRules = ContaminationRules(),
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_hit``, ``spans``, ``items`` and a ``contaminated`` flag for each row.

    A span is a run of matched words as [first, last + 1]. ``items`` holds the ids, as sorted strings, of the items with
    an n-gram in the document. Null and empty texts in either input have no words, so they never match. Benchmark rows
    that share an id form one item, and a null id is treated as an empty string.
    """
    scanned_df = _with_matches(
        docs_df.select("doc_id", "text"), benchmark_df, rules, "found"
    )
    fields = [f"found.{field}" for field in ("n_words", "n_hit", "spans", "items")]
    return scanned_df.select(
        "doc_id", *fields, _is_contaminated(col("found"), rules).alias("contaminated")
    )


def decontaminate(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    rules: ContaminationRules = ContaminationRules(),
) -> DataFrame:
    """Drop contaminated documents and remove all matched spans, including whole short items, from the rest.

    Only ``text`` is evaluated. Rows without matches, including null and empty texts, are returned unchanged.
    """
    (name,) = unused_column_names(docs_df, "found")
    filtered_df = _with_matches(docs_df, benchmark_df, rules, name).filter(
        ~_is_contaminated(col(name), rules)
    )
    return filtered_df.withColumn(
        "text", coalesce(col(name)["rest"].cast("string"), "text")
    ).drop(name)
