"""Tests for boilerplate removal on synthetic documents with known templates."""

from random import Random

import pytest
from pyspark.sql.functions import count_distinct, spark_partition_id

from aerostrata.llm import line_templates
from aerostrata.llm.line_templates import (
    TemplateRules,
    boilerplate_report,
    drop_boilerplate,
    find_recurring_templates,
)
from aerostrata.scratch import materialize
from tests.builders import make_df, collect_sorted
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    LONG_TEXT,
    to_multiset,
    collect_by_id,
    make_documents,
    prose,
    with_conflicting_columns,
    word,
)


def with_boilerplate(rng, body, page_number):
    header = f"Page {page_number} of  {page_number + 7},\tsee https://example.org/{word(rng)}"
    byline = f"This entry was posted by {word(rng)} under the heading {word(rng)} today"
    same_prefix_line = (
        f"This entry was closed for comments after {word(rng)} asked for it"
    )
    return "\n".join(
        [
            header,
            body,
            byline if page_number % 3 else same_prefix_line,
            "All rights reserved.",
        ]
    )


@pytest.fixture(scope="module")
def bodies():
    rng = Random(1)
    return [prose(rng) + "\n\n" + prose(rng) for _ in range(18)]


@pytest.fixture(scope="module")
def pages(spark, bodies):
    rng = Random(2)
    return make_documents(
        spark,
        [
            with_boilerplate(rng, body, page_number)
            for page_number, body in enumerate(bodies)
        ],
    )


def test_variable_fields_become_wildcards_and_templates_in_same_leaf_stay_distinct(
    pages,
):
    assert collect_sorted(find_recurring_templates(pages)) == [
        ("All rights reserved.", 18),
        ("Page <*> of <*> see <*>", 18),
        ("This entry was closed for comments after <*> asked for it", 6),
        ("This entry was posted by <*> under the heading <*> today", 12),
    ]


def test_removes_only_recurring_lines(pages, bodies):
    report = collect_by_id(boilerplate_report(pages.repartition(5)))
    assert report == [
        (doc_id, 12, 3, [0, 10, 11], body) for doc_id, body in enumerate(bodies)
    ]


def test_names_in_leading_tokens_become_wildcards(spark):
    rng = Random(8)
    bylines = [
        "Posted by {} on 2024-01-05",
        "{} wrote this entry",
        "Photo: {} for the paper",
        "Edited by {} {} for the desk",
        "{} {} {} has left a comment here",
        "Thanks to {}",
    ]
    bodies = [prose(rng) for _ in range(6)]
    texts = [
        "\n".join([body, *bylines]).format(*(word(rng) for _ in range(9)))
        for body in bodies
    ]
    docs = make_documents(spark, texts)
    templates = [
        line.replace("{}", "<*>").replace("2024-01-05", "<*>") for line in bylines
    ]
    assert dict(find_recurring_templates(docs).collect()) == dict.fromkeys(templates, 6)
    assert [row.text for row in collect_by_id(drop_boilerplate(docs))] == bodies


def test_removes_bylines_with_both_rare_and_frequent_names(spark):
    rng = Random(9)
    names = [word(rng) for _ in range(3)] * 5 + [word(rng)]
    bodies = [prose(rng) for _ in names]
    texts = [
        f"Posted by {name} on 2024-01-05\n{body}" for name, body in zip(names, bodies)
    ]
    assert [
        row.text
        for row in collect_by_id(drop_boilerplate(make_documents(spark, texts)))
    ] == bodies


def test_keeps_short_lines_sharing_two_common_words(spark):
    rng = Random(10)
    texts = [
        f"{word(rng)} did it. {make_long_line(rng, length)}".strip()
        for length in [0] * 6 + [*range(5, 15)]
    ]
    assert [
        row.text
        for row in collect_by_id(drop_boilerplate(make_documents(spark, texts)))
    ] == texts


def test_keeps_duplicate_documents_rare_lines_and_prefix_only_matches(spark):
    rng = Random(3)
    texts = [
        *[prose(rng)] * 9,
        "said again\n" * 9,
        *(f"{prose(rng)}\nin four documents only" for _ in range(4)),
        *("It is said " + " ".join(word(rng) for _ in range(7)) for _ in range(30)),
    ]
    assert [
        row.text
        for row in collect_by_id(drop_boilerplate(make_documents(spark, texts)))
    ] == texts


def test_keeps_first_near_duplicate_intact_and_drops_emptied_documents(spark):
    body = prose(Random(4))
    suffixes = ["\nfirst", "\nsecond", "\nthird", "\nfourth", "", "\n"]
    cleaned_df = drop_boilerplate(
        make_documents(spark, [body + suffix for suffix in suffixes])
    )
    assert collect_by_id(cleaned_df) == [
        (0, body + "\nfirst"),
        (1, "second"),
        (2, "third"),
        (3, "fourth"),
    ]


def make_long_line(rng, length):
    return " ".join(word(rng) for _ in range(length))


def test_long_line_shared_by_two_to_four_texts_is_kept_only_in_first(spark):
    rng = Random(6)
    rows, expected = [], []
    for length, n_docs, n_retained in (
        (51, 2, 1),
        (150, 3, 1),
        (60, 4, 1),
        (50, 4, 4),
        (60, 5, 0),
    ):
        line = make_long_line(rng, length)
        for i in range(n_docs):
            body = prose(rng, 8)
            rows.append((len(rows), f"{body}\n{line.replace(' ', ' ' * (i + 1), 1)}"))
            expected.append(rows[-1] if i < n_retained else (rows[-1][0], body))
    duplicate_row = (99, rows[0][1])
    null_id_row = (None, "no id\n" + rows[0][1].split("\n")[-1])
    cleaned_df = drop_boilerplate(
        make_df(spark, DOCUMENT_SCHEMA, [null_id_row, duplicate_row, *rows])
    )
    assert collect_by_id(cleaned_df) == [(None, "no id"), *expected, duplicate_row]


def test_passage_deduplication_ignores_numbers_except_in_numeric_only_lines(spark):
    line = make_long_line(Random(7), 51)
    low_numbers, high_numbers = (
        " ".join(map(str, range(start, start + 60))) for start in (0, 100)
    )
    texts = [
        f"{line} 1999",
        f"{line} 2024",
        low_numbers,
        high_numbers,
        f"again\n{low_numbers}",
    ]
    assert [
        row.dropped_lines
        for row in collect_by_id(boilerplate_report(make_documents(spark, texts)))
    ] == [[], [0], [], [], [1]]


def test_preserves_columns_and_removes_only_boilerplate_from_edge_case_rows(
    spark, odd_documents
):
    rng = Random(5)
    clean = [
        (None, prose(rng)),
        *[(30, prose(rng))] * 2,
        (30, prose(rng)),
        (31, LONG_TEXT[::-1]),
    ]
    dirty = [
        (doc_id, f"Shared footer\n{text}\nShared  footer ") for doc_id, text in clean
    ]
    input_df, expected_df = (
        odd_documents.union(
            with_conflicting_columns(make_df(spark, DOCUMENT_SCHEMA, r))
        )
        for r in (dirty, clean)
    )
    assert to_multiset(
        drop_boilerplate(input_df, TemplateRules(min_documents=4))
    ) == to_multiset(expected_df)


def test_empty_input_returns_empty_report(no_documents):
    assert boilerplate_report(no_documents).collect() == []


def test_routes_are_distributed_evenly_across_partitions(spark):
    steps_expr = (
        "transform(sequence(0, 5), position -> xxhash64(position, id)) AS steps"
    )
    prefixes = spark.range(100, numPartitions=1).selectExpr(
        "id AS shape", "9 AS words", "2L AS count", steps_expr
    )
    routes = line_templates._distribute_routes(materialize(prefixes), TemplateRules())
    assert (
        collect_sorted(routes.groupBy(spark_partition_id()).count(), "count")
        == [(400,)] * 5
    )
    assert collect_sorted(routes.groupBy("route").agg(count_distinct("leaf"))) == [
        (route, 100) for route in range(20)
    ]


@pytest.mark.parametrize("leaf_bytes", [0, 100], ids=["all large", "some large"])
def test_templates_are_independent_of_large_leaf_threshold(
    pages, monkeypatch, leaf_bytes
):
    expected = collect_sorted(find_recurring_templates(pages))
    monkeypatch.setattr(line_templates, "_LARGE_LEAF_BYTES", leaf_bytes)
    assert collect_sorted(find_recurring_templates(pages)) == expected


def test_parse_prunes_lines_whose_template_cannot_recur(spark):
    rng, rules = Random(11), TemplateRules()
    docs = make_documents(
        spark,
        [
            f"It is said {make_long_line(rng, 7)}\nAll rights reserved."
            for _ in range(8)
        ],
    )
    _, lines, _ = line_templates._parse(
        docs, line_templates._extract_line_features(docs, rules), rules
    )
    assert collect_sorted(lines, "doc_id", "line_no") == [
        (doc_id, 1) for doc_id in range(8)
    ]
