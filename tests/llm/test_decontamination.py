"""Tests for benchmark decontamination, checking the suffix automaton against brute-force n-gram matching."""

from random import Random

import pytest

from aerostrata.llm import queries, sql
from aerostrata.llm.decontamination import (
    ContaminationRules,
    contamination_report,
    decontaminate,
)
from aerostrata.llm.suffix_automaton import SuffixAutomaton
from tests.builders import make_df
from tests.comparison import assert_matches_sql
from tests.llm.corpus import LONG_TEXT, to_multiset, collect_by_id, make_documents

ITEM_SCHEMA = "item_id bigint, text string"
PASSAGE = " ".join(f"w{i}" for i in range(13))


def reference_ngram_matches(items, text, window):
    return {
        (item_id, start, start + size)
        for item_id, words in items
        for size in [min(window, len(words))]
        for offset in range(len(words) - size + 1)
        for start in range(len(text) - size + 1)
        if size and text[start : start + size] == words[offset : offset + size]
    }


def random_words(rng, max_words):
    return rng.choices("abc", [4, 3, 1], k=rng.randint(0, max_words))


def test_suffix_automaton_matches_brute_force():
    rng = Random(1)
    for _ in range(600):
        items = [
            (item_id, random_words(rng, 12)) for item_id in range(rng.randint(0, 6))
        ]
        text = random_words(rng, 40)
        window = rng.randint(1, 8)
        expected = reference_ngram_matches(items, text, window)
        spans, matched_ids = SuffixAutomaton(items, window).scan(text)
        assert (set(spans), matched_ids) == (
            {match[1:] for match in expected},
            {match[0] for match in expected},
        )


@pytest.mark.parametrize("block_bytes", [1 << 20, 70])
def test_report_is_independent_of_block_size(spark, block_bytes):
    rng = Random(2)
    items = [(item_id, ["c", "c", *random_words(rng, 12)]) for item_id in range(12)]
    texts = [random_words(rng, 80) for _ in range(40)]
    benchmark = make_df(
        spark,
        ITEM_SCHEMA,
        [(item_id, "_".join(words).upper()) for item_id, words in items],
    )
    rules = ContaminationRules(window=6, block_bytes=block_bytes)
    for text, row in zip(
        texts,
        collect_by_id(
            contamination_report(
                make_documents(spark, map(", ".join, texts)), benchmark, rules
            )
        ),
    ):
        matches = reference_ngram_matches(items, text, 6)
        hit_positions = {pos for _, start, end in matches for pos in range(start, end)}
        assert (row.n_words, row.n_hit, row["items"]) == (
            len(text),
            len(hit_positions),
            sorted({str(m[0]) for m in matches}),
        )
        assert {pos for span in row.spans for pos in range(*span)} == hit_positions
        assert row.contaminated == (
            len(hit_positions) > 0 and 20 * len(hit_positions) >= len(text)
        )


def test_drops_documents_at_five_percent_overlap_and_removes_spans_below_it(spark):
    benchmark = make_df(spark, ITEM_SCHEMA, [(1, PASSAGE), (2, "short item")])
    texts = [
        "é " * 247 + PASSAGE,
        "é " * 248 + PASSAGE.upper() + "!",
        f"{LONG_TEXT} {PASSAGE}",
    ]
    texts.append("é " * 99 + "short item")
    cleaned_rows = collect_by_id(decontaminate(make_documents(spark, texts), benchmark))
    assert cleaned_rows == [(1, "é " * 248 + "!"), (2, LONG_TEXT + " "), (3, "é " * 99)]


@pytest.mark.parametrize("block_bytes", [1 << 20, 10])
def test_short_item_is_removed_only_on_full_match(spark, block_bytes):
    benchmark = make_df(
        spark, ITEM_SCHEMA, [(1, PASSAGE), (2, "name the longest river")]
    )
    filler = "é " * 400
    texts = [f"Name the longest river? {filler}{PASSAGE}", f"{filler}the longest river"]
    cleaned_df = decontaminate(
        make_documents(spark, texts),
        benchmark,
        ContaminationRules(block_bytes=block_bytes),
    )
    assert collect_by_id(cleaned_df) == [(0, f"? {filler}"), (1, texts[1])]


def test_handles_edge_case_documents_and_benchmark_items(spark, odd_documents):
    benchmark = make_df(
        spark,
        ITEM_SCHEMA,
        [
            (1, None),
            (2, "..."),
            (None, "no id"),
            (3, "ONE"),
            (3, "ONE"),
            (3, "id again"),
        ],
    )
    report = contamination_report(odd_documents, benchmark)
    assert (
        sorted(row["items"] for row in report.collect())
        == [[]] * 8 + [[""]] * 2 + [["3"]] * 2
    )
    expected_df = odd_documents.filter(
        "text IS NULL OR text NOT IN ('one', 'no id', 'the same id again')"
    )
    assert to_multiset(decontaminate(odd_documents, benchmark)) == to_multiset(
        expected_df
    )


def test_empty_tables(spark, odd_documents, no_documents):
    assert to_multiset(
        decontaminate(odd_documents, make_df(spark, ITEM_SCHEMA, []))
    ) == to_multiset(odd_documents)
    assert (
        contamination_report(
            no_documents, make_df(spark, ITEM_SCHEMA, [(1, PASSAGE)])
        ).collect()
        == []
    )


def test_query_matches_reference_sql(spark, sample_tables):
    assert_matches_sql(
        queries.benchmark_contamination(spark, sample_tables),
        sql.BENCHMARK_HITS,
        sample_tables,
    )
