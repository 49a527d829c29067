"""Boilerplate removal with a log-template tree, based on He et al., "Drain" (2017).

Tokens containing a digit, an ``@`` or ``://`` are masked as ``<*>``. Each line is then routed through a fixed-depth
tree, first by token count and then by its leading tokens. Positions that vary among the lines in a leaf are also
replaced with ``<*>``, which gives the line's template. Lines whose template recurs across documents are dropped.
Long lines are also deduplicated without a template: if one occurs in several distinct texts, only the first keeps it.

A leading token may itself be a variable, so lines are also routed through ``<*>`` children, which skip a token without
counting towards the depth. Each line is parsed in its literal leaf and in its leaf with the most distinct lines.

The original parser compares each line with the templates seen so far, which is order-dependent and confines a leaf to
one task. Here a leaf is a set of counts per position and token, so a large leaf can be distributed across many tasks.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import reduce
from itertools import combinations
from math import comb

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_join,
    col,
    explode,
    expr,
    lit,
    octet_length,
    posexplode,
    regexp_count,
    regexp_replace,
    size,
    split,
    trim,
    when,
    xxhash64,
)

from aerostrata.llm.columns import unused_column_names, text_digest, text_or_empty
from aerostrata.operators.columns import with_columns_evaluated_once
from aerostrata.operators.joins import prepare_lookup
from aerostrata.scratch import materialize, materialized, release
from aerostrata.session import get_shuffle_partitions

WILDCARD = "<*>"
_VARIABLE_PATTERN = r"[0-9@]|://"
_SHAPE_KEY = ["leaf", "shape"]
_TOKEN_KEY = ["leaf", "position", "token"]
# Most routes end in a unique leaf, so an aggregation task holds this many counts per input line.
_ROUTES_PER_TASK = 4
# A leaf with more text than this is too large to be parsed in one task.
_LARGE_LEAF_BYTES = 256 << 10


@dataclass(frozen=True)
class TemplateRules:
    """Settings for line parsing and boilerplate detection.

    ``leading_tokens`` is the tree depth below the token-count level, and the maximum number of tokens a route may skip.
    ``similarity`` is the minimum fraction of a line's tokens that is not generalised. A template is recurring if it
    occurs in at least ``min_documents`` distinct texts. Exact duplicates count once, so duplicating a document does not
    make it boilerplate. A line with more than ``passage_words`` tokens is a passage, and counts as a duplicate in every
    text after the first.
    """

    leading_tokens: int = 3
    similarity: float = 0.6
    min_documents: int = 5
    passage_words: int = 50

    def __post_init__(self) -> None:
        if (
            self.leading_tokens < 1
            or not 0 < self.similarity <= 1
            or self.min_documents < 2
        ):
            raise ValueError(
                "expected leading_tokens >= 1, similarity in (0, 1] and min_documents >= 2"
            )
        if self.passage_words < 0:
            raise ValueError("expected passage_words >= 0")


def _mask_variables(line: Column) -> Column:
    """Normalise whitespace and mask obvious variable tokens. Most lines need neither replacement."""
    normalised = regexp_replace(line, r"\s+", " ")
    masked = regexp_replace(
        normalised, rf"(?<!\S)(?=\S*?(?:{_VARIABLE_PATTERN}))\S+", WILDCARD
    )
    return trim(
        when(line.rlike(r"[0-9@:\t-\r]") | line.contains("  "), masked).otherwise(line)
    )


def _passage_hash(rules: TemplateRules) -> Column:
    """Return the deduplication hash of a long line, or null for a short line.

    The masked text is hashed only if the unmasked tokens alone exceed ``passage_words``. Without this check, unrelated
    rows of numbers would be treated as duplicates.
    """
    unmasked_count = col("words") - regexp_count("masked", lit(re.escape(WILDCARD)))
    normalised = trim(regexp_replace("line", r"\s{2,}|[\t-\r]", " "))
    hash_input = when(unmasked_count > rules.passage_words, col("masked")).otherwise(
        normalised
    )
    return when(col("words") > rules.passage_words, xxhash64(hash_input))


def _extract_line_features(docs: DataFrame, rules: TemplateRules) -> DataFrame:
    """Return each non-blank line's location, ``words``, ``head``, ``shape`` and ``passage``, without its full text."""
    lines = docs.select(
        "doc_id", text_digest().alias("digest"), text_or_empty().alias("text")
    ).select(
        "doc_id", "digest", posexplode(split("text", "\n")).alias("line_no", "line")
    )
    space_count_sql = "octet_length(masked) - octet_length(replace(masked, ' '))"
    return (
        with_columns_evaluated_once(lines, masked=_mask_variables(col("line")))
        .filter("masked <> ''")
        .withColumn("words", expr(f"{space_count_sql} + 1"))
        .withColumn("passage", _passage_hash(rules))
        .selectExpr(
            "doc_id",
            "digest",
            "line_no",
            "length(line) AS chars",
            "words",
            f"substring_index(masked, ' ', {2 * rules.leading_tokens}) AS head",
            "xxhash64(masked) AS shape",
            "passage",
        )
    )


def _enumerate_routes(
    prefixes: DataFrame, rules: TemplateRules, route_slice: slice = slice(None)
) -> DataFrame:
    """Return every ``leaf`` each ``shape`` can reach, with its ``route`` and the steps ``read``. Route 0 is literal.

    A route that extends past the end of a short line is kept only if it reads at least the fraction ``similarity`` of
    the tokens. Routes that differ only past the end are deduplicated.
    """
    depth = rules.leading_tokens
    indexed_paths = list(enumerate(combinations(range(2 * depth), depth)))[route_slice]
    routes = [
        f"struct({route} AS route, array({', '.join(map(str, path))}) AS positions)"
        for route, path in indexed_paths
    ]
    read_count_sql = " + ".join(
        f"int(positions[{level}] < words)" for level in range(depth)
    )
    steps_sql = ", ".join(f"get(steps, positions[{level}])" for level in range(depth))
    return (
        prefixes.selectExpr("*", f"inline(array({', '.join(routes)}))")
        .filter(
            f"{read_count_sql} >= least({depth}, words * {float(rules.similarity)}D)"
        )
        .filter(f"positions[{depth - 1}] + {read_count_sql} < words + {depth}")
        .selectExpr(
            "*",
            f"xxhash64(words, {steps_sql}) AS leaf",
            f"array_compact(array({steps_sql})) AS read",
        )
    )


def _distribute_routes(prefixes: DataFrame, rules: TemplateRules) -> DataFrame:
    """Union batches of :func:`_enumerate_routes` so that each task evaluates only a few routes per line."""
    batch_starts = range(
        0, comb(2 * rules.leading_tokens, rules.leading_tokens), _ROUTES_PER_TASK
    )
    return reduce(
        DataFrame.union,
        [
            _enumerate_routes(prefixes, rules, slice(n, n + _ROUTES_PER_TASK))
            for n in batch_starts
        ],
    )


def _find_spurious_leaves(
    prefixes: DataFrame, leaves: DataFrame, rules: TemplateRules
) -> DataFrame:
    """Materialize the leaves that group very short lines by common words alone.

    A ``<*>`` route that ends before the full depth is valid only if one of its tokens mostly leads to that leaf,
    counting lines of any length.
    """
    short_line_routes = _enumerate_routes(
        prefixes.filter(col("words") * rules.similarity < rules.leading_tokens), rules
    )
    shallow_routes = short_line_routes.filter(
        f"size(read) < least(words, {rules.leading_tokens})"
    ).join(prepare_lookup(leaves), "leaf")
    with materialized(
        shallow_routes.select(
            "leaf", "shapes", explode("read").alias("step")
        ).distinct()
    ) as steps:
        occurrences = prefixes.selectExpr("explode(steps) AS step").join(
            prepare_lookup(steps), "step", "left_semi"
        )
        step_counts = steps.join(
            prepare_lookup(occurrences.groupBy("step").count()), "step"
        )
        min_step_counts = step_counts.groupBy("leaf", "shapes").agg(
            F.min("count").alias("uses")
        )
        return materialize(min_step_counts.filter("uses >= 2 * shapes").select("leaf"))


def _assign_shapes_to_leaves(lines: DataFrame, rules: TemplateRules) -> DataFrame:
    """Materialize each ``shape`` with its literal ``leaf`` and its leaf with the most shapes, if they have enough lines."""
    steps = expr(
        "transform(split(head, ' '), (token, position) -> xxhash64(position, token))"
    )
    prefixes = materialize(
        lines.groupBy("shape", "words", "head")
        .count()
        .withColumn("steps", steps)
        .drop("head")
    )
    leaf_sizes = (
        _distribute_routes(prefixes, rules)
        .groupBy("leaf")
        .agg(expr("count(*) shapes"), expr("sum(count) lines"))
    )
    leaves = materialize(
        leaf_sizes.filter(col("lines") >= rules.min_documents).drop("lines")
    )
    spurious_leaves = _find_spurious_leaves(prefixes, leaves, rules)
    selected_leaves_sql = (
        "array(min(IF(route = 0, leaf, NULL)), min(struct(-shapes, route, leaf)).leaf)"
    )
    assignments = materialize(
        _enumerate_routes(prefixes, rules)
        .join(prepare_lookup(leaves), "leaf")
        .join(prepare_lookup(spurious_leaves), "leaf", "left_anti")
        .groupBy("shape")
        .agg(expr(selected_leaves_sql).alias("leaves"))
        .select("shape", explode(array_distinct(array_compact("leaves"))).alias("leaf"))
    )
    release(prefixes, leaves, spurious_leaves)
    return assignments


def _get_candidate_shapes(
    docs: DataFrame, lines: DataFrame, rules: TemplateRules
) -> DataFrame:
    """Return the ``masked`` text and ``texts`` count of shapes in leaves with enough lines for a recurring template.

    Line text is fetched from the documents again only for these shapes.
    """
    assignments = _assign_shapes_to_leaves(lines, rules)
    grouped_lines = lines.join(prepare_lookup(assignments), "shape").groupBy(
        *_SHAPE_KEY, "digest"
    )
    shapes = materialize(
        grouped_lines.agg(F.min("line_no").alias("line_no"))
        .groupBy(*_SHAPE_KEY)
        .agg(
            expr("count(*) AS texts"), expr("min(struct(digest, line_no)) AS example")
        ),
        replacing=assignments,
    )
    candidate_leaves = (
        shapes.groupBy("leaf")
        .agg(F.sum("texts").alias("texts"))
        .filter(col("texts") >= rules.min_documents)
    )
    example_refs = (
        shapes.join(prepare_lookup(candidate_leaves), "leaf", "left_semi")
        .groupBy("example.digest")
        .agg(
            expr("collect_list(struct(leaf, shape, texts, example.line_no)) AS wanted")
        )
    )
    example_refs = materialize(example_refs, replacing=shapes)
    texts = docs.select(text_digest().alias("digest"), text_or_empty().alias("text"))
    example_docs = texts.join(prepare_lookup(example_refs), "digest")
    example_lines = with_columns_evaluated_once(
        example_docs, lines=split("text", "\n")
    ).selectExpr(
        "inline(transform(wanted, w -> struct(w.leaf, w.shape, w.texts, lines[w.line_no])))"
        " AS (leaf, shape, texts, line)"
    )
    return materialize(
        example_lines.select(
            *_SHAPE_KEY, "texts", _mask_variables(col("line")).alias("masked")
        ).distinct(),
        example_refs,
    )


def _compute_token_support(shapes: DataFrame, large_leaves: DataFrame) -> DataFrame:
    """Return the ``tokens`` and their support counts for each leaf and shape.

    Most leaves are small, so their lines are shuffled once as whole strings and counted within the partition. Only the
    lines in ``large_leaves`` are exploded into tokens before the shuffle.
    """

    def explode_tokens(lines: DataFrame) -> DataFrame:
        return lines.select(
            *_SHAPE_KEY,
            "texts",
            posexplode(split("masked", " ")).alias("position", "token"),
        )

    large_leaf_tokens = explode_tokens(
        shapes.join(prepare_lookup(large_leaves), "leaf", "left_semi")
    )
    support = large_leaf_tokens.groupBy(*_TOKEN_KEY).agg(
        F.sum("texts").alias("support")
    )
    small_leaf_shapes = shapes.join(prepare_lookup(large_leaves), "leaf", "left_anti")
    small_leaf_tokens = explode_tokens(
        small_leaf_shapes.repartition(
            get_shuffle_partitions(shapes.sparkSession), "leaf"
        )
    )
    tokens_with_support = (
        large_leaf_tokens.join(support.hint("rebalance"), _TOKEN_KEY),
        small_leaf_tokens.withColumn(
            "support", F.sum("texts").over(Window.partitionBy(*_TOKEN_KEY))
        ),
    )
    sorted_tokens = expr(
        "sort_array(collect_list(struct(position, token, support))) AS tokens"
    )
    return reduce(
        DataFrame.union,
        [
            tokens.groupBy(*_SHAPE_KEY, "texts").agg(sorted_tokens)
            for tokens in tokens_with_support
        ],
    )


def _derive_templates(shapes: DataFrame, rules: TemplateRules) -> DataFrame:
    """Derive each shape's ``template`` in each of its leaves and materialize the distinct results.

    A token's support is the number of lines in its leaf that have it at the same position. A line's reference support,
    ``frame``, is the lowest support among the top ``similarity`` fraction of its tokens. A token with at most half the
    reference support is treated as a variable.
    """
    leaf_sizes = shapes.groupBy("leaf").agg(
        F.sum(octet_length("masked")).alias("bytes")
    )
    large_leaves = materialize(
        leaf_sizes.filter(col("bytes") > _LARGE_LEAF_BYTES).select("leaf")
    )
    token_support = _compute_token_support(shapes, large_leaves)
    reference_support_sql = f"element_at(sort_array(tokens.support, false), CAST(ceil(size(tokens) * {rules.similarity}) AS INT))"
    template = expr(
        f"array_join(transform(tokens, t -> IF(2 * t.support > frame, t.token, '{WILDCARD}')), ' ')"
    )
    templates = with_columns_evaluated_once(
        token_support, frame=expr(reference_support_sql)
    ).select("shape", "texts", template.alias("template"))
    return materialize(
        templates.distinct().withColumn("template_id", xxhash64("template")),
        replacing=large_leaves,
    )


def _shared(lines: DataFrame, key: str, min_documents: int) -> DataFrame:
    """Return keys found in at least ``min_documents`` distinct texts, with ``n_documents`` and the ``first`` digest."""
    return (
        lines.groupBy(key, "digest")
        .agg(F.min("doc_id").alias("doc_id"))
        .groupBy(key)
        .agg(
            expr("count(*) AS n_documents"),
            expr("min(struct(doc_id IS NULL, doc_id, digest)).digest AS first"),
        )
        .filter(col("n_documents") >= min_documents)
    )


def _find_duplicate_passages(lines: DataFrame) -> DataFrame:
    """Return the long lines that also occur in an earlier text (``first``), regardless of their leaf."""
    passages = lines.filter("passage IS NOT NULL")
    with materialized(_shared(passages, "passage", 2)) as shared_passages:
        duplicates = passages.join(prepare_lookup(shared_passages), "passage").filter(
            "digest <> first"
        )
        return materialize(duplicates.select("digest", "line_no", "chars", "first"))


def _parse(
    docs: DataFrame, lines: DataFrame, rules: TemplateRules
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the templates of candidate leaves, the lines whose template may recur, and the recurring templates.

    The sum of its shapes' text counts is an upper bound on a template's text count. The materialized input ``lines``
    is released.
    """
    shapes = _get_candidate_shapes(docs, lines, rules)
    templates = _derive_templates(shapes, rules)
    release(shapes)
    upper_bounds = templates.groupBy("template_id").agg(F.sum("texts").alias("texts"))
    candidates = templates.join(
        prepare_lookup(upper_bounds.filter(col("texts") >= rules.min_documents)),
        "template_id",
        "left_semi",
    )
    with materialized(candidates.select("shape", "template_id")) as template_ids:
        line_locations = lines.select("shape", "doc_id", "digest", "line_no", "chars")
        lines = materialize(
            line_locations.join(prepare_lookup(template_ids), "shape"), replacing=lines
        )
    return (
        templates,
        lines,
        materialize(_shared(lines, "template_id", rules.min_documents)),
    )


def find_recurring_templates(
    docs: DataFrame, rules: TemplateRules = TemplateRules()
) -> DataFrame:
    """Return each recurring ``template`` with ``n_documents``, the number of distinct texts that contain it."""
    templates, lines, recurring = _parse(
        docs, materialize(_extract_line_features(docs, rules)), rules
    )
    release(lines)
    return (
        templates.drop("shape")
        .distinct()
        .join(recurring, "template_id")
        .select("template", "n_documents")
    )


def _remove_boilerplate_lines(
    docs: DataFrame, rules: TemplateRules, dropped_col: str
) -> DataFrame:
    """Remove boilerplate from ``text`` and record the removed line numbers in ``dropped_col``."""
    lines = materialize(_extract_line_features(docs, rules))
    duplicate_passages = _find_duplicate_passages(lines)
    templates, lines, recurring = _parse(docs, lines, rules)
    digest_col, matches_col, lines_col = unused_column_names(
        docs, "digest", "found", "parts"
    )
    matches_sql = """struct(
        sum(chars) AS chars,
        sort_array(collect_list(line_no)) AS recurring,
        sort_array(collect_list(IF(seen, line_no, NULL))) AS seen_before)"""
    matches = materialize(
        lines.join(prepare_lookup(recurring), "template_id")
        .select("digest", "line_no", "chars", "first")
        .unionByName(duplicate_passages)
        .groupBy("digest", "line_no", "chars")
        .agg(expr("any(digest <> first) AS seen"))
        .groupBy(col("digest").alias(digest_col))
        .agg(expr(matches_sql).alias(matches_col))
    )
    release(templates, lines, recurring, duplicate_passages)

    dropped_lines_sql = f"coalesce(IF(2 * {matches_col}.chars > length(text), {matches_col}.seen_before, {matches_col}.recurring), array())"
    annotated_docs = with_columns_evaluated_once(
        docs.withColumn(digest_col, text_digest()).join(
            prepare_lookup(matches), digest_col, "left"
        ),
        **{
            dropped_col: expr(dropped_lines_sql),
            lines_col: when(col(matches_col).isNotNull(), split("text", "\n")),
        },
    )
    remaining_lines = expr(
        f"transform(array_except(sequence(0, size({lines_col}) - 1), {dropped_col}), n -> {lines_col}[n])"
    )
    cleaned_text = when(
        size(dropped_col) > 0, array_join(remaining_lines, "\n")
    ).otherwise(col("text"))
    return annotated_docs.withColumn("text", cleaned_text).drop(
        digest_col, matches_col, lines_col
    )


def boilerplate_report(
    docs: DataFrame, rules: TemplateRules = TemplateRules()
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_lines``, ``n_dropped``, zero-based ``dropped_lines`` and cleaned ``text``.

    Recurring lines are removed from every document, with one exception that preserves the original among
    near-duplicates: a document that would lose over half of its characters keeps the templates that occur in no lower
    ``doc_id``. Null ids sort last, and identical texts get the same result. Blank lines and lines that repeat only
    within one document are kept. Null and empty texts are returned unchanged, with a line count of zero.

    A long line without a recurring template is kept in the text with the lowest ``doc_id`` and removed from the rest.
    """
    n_lines = when(text_or_empty() == "", 0).otherwise(
        size(split(text_or_empty(), "\n"))
    )
    docs_with_counts = docs.select(
        "doc_id", "text", n_lines.cast("bigint").alias("n_lines")
    )
    return _remove_boilerplate_lines(
        docs_with_counts, rules, "dropped_lines"
    ).selectExpr(
        "doc_id",
        "n_lines",
        "CAST(size(dropped_lines) AS BIGINT) AS n_dropped",
        "dropped_lines",
        "text",
    )


def drop_boilerplate(
    docs: DataFrame, rules: TemplateRules = TemplateRules()
) -> DataFrame:
    """Clean ``text`` as in :func:`boilerplate_report` and drop documents that contained only boilerplate."""
    (dropped_col,) = unused_column_names(docs, "dropped")
    cleaned_docs = _remove_boilerplate_lines(docs, rules, dropped_col)
    return cleaned_docs.filter(
        (size(dropped_col) == 0) | col("text").rlike(r"\S")
    ).drop(dropped_col)
