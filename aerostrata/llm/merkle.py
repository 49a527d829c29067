"""Document fingerprints as Merkle trees: equal roots mean equal texts, and differing subtrees locate edits.

The levels below the root are sections, paragraphs and sentences, so edits can be located even in a single-paragraph
text. A paragraph runs to the end of its line. A section ends at a blank line, before a ``#`` heading, or after about
one paragraph in eight, selected by its digest. All boundaries are content-defined, so an insertion changes only the
branch that contains it.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator, Sequence
from hashlib import blake2s
from typing import NamedTuple

from pyspark.sql import Column, DataFrame

from aerostrata.llm.columns import text_bytes
from aerostrata.llm.workers import make_text_udf

LEVELS = ("section", "paragraph", "sentence")
_PARAGRAPH = re.compile(r"[^\n]+(?:\r?\n)*|\n+")
_SENTENCE = re.compile(r"[^.!?]+[.!?]*\s*|[.!?]+\s*")
_PARAGRAPHS_PER_SECTION = 8
_SPANS_TYPE = "array<struct<start: int, end: int>>"


class _Node(NamedTuple):
    digest: bytes
    start: int
    end: int
    children: Sequence[_Node]


def _build_branch(children: Sequence[_Node]) -> _Node:
    """Build an internal node. A domain-separation byte keeps leaf text from colliding with a list of digests."""
    digest = blake2s(b"\x01" + b"".join([child.digest for child in children])).digest()
    return (
        _Node(digest, children[0].start, children[-1].end, children)
        if children
        else _Node(digest, 0, 0, ())
    )


def _build_tree(content: bytes) -> _Node:
    text = content.decode(errors="replace")
    sections, paragraphs = [], []
    for line in _PARAGRAPH.finditer(text):
        sentences = _SENTENCE.finditer(text, *line.span())
        paragraph = _build_branch(
            [
                _Node(blake2s(b"\x00" + s[0].encode()).digest(), *s.span(), ())
                for s in sentences
            ]
        )
        paragraphs.append(paragraph)
        is_explicit_boundary = line[0].count("\n") > 1 or text[
            line.end() : line.end() + 1
        ] in ("#", "")
        if is_explicit_boundary or paragraph.digest[0] % _PARAGRAPHS_PER_SECTION == 0:
            sections.append(_build_branch(paragraphs))
            paragraphs = []
    return _build_branch(sections)


def _iter_unmatched_nodes(
    nodes: list[_Node], other_nodes: list[_Node]
) -> Iterator[_Node]:
    remaining_counts = Counter([other.digest for other in other_nodes])
    for node in nodes:
        if remaining_counts.get(node.digest):
            remaining_counts[node.digest] -= 1
        else:
            yield node


def _collect_children(nodes: list[_Node]) -> list[_Node]:
    return [child for node in nodes for child in node.children]


def _merge_leaf_spans(leaves: list[_Node]) -> list[tuple[int, int]]:
    spans = []
    for leaf in leaves:
        spans.append(
            (
                spans.pop()[0] if spans and spans[-1][1] == leaf.start else leaf.start,
                leaf.end,
            )
        )
    return spans


def _compare(old: _Node, new: _Node) -> tuple:
    """Diff two trees level by level, expanding only the nodes with no matching digest in the other tree."""
    left, right = ([], []) if old.digest == new.digest else ([old], [new])
    for _ in LEVELS:
        left = _collect_children(left)
        right = _collect_children(right)
        left, right = list(_iter_unmatched_nodes(left, right)), list(
            _iter_unmatched_nodes(right, left)
        )
    removed = _merge_leaf_spans(left)
    added = _merge_leaf_spans(right)
    changed_chars = sum(end - start for start, end in removed + added)
    return (
        new.digest.hex(),
        1 - changed_chars / max(old.end + new.end, 1),
        removed,
        added,
    )


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Return each row's ``doc_id``, its Merkle root as ``fingerprint``, and the descendant ``nodes`` in level order.

    Each node has a ``level``, a ``digest`` and a span in code points. A null or empty text has a root and no nodes.
    """

    def flatten_tree(root: _Node) -> tuple:
        nodes, rows = [root], []
        for level in LEVELS:
            nodes = _collect_children(nodes)
            rows += [(level, node.digest, node.start, node.end) for node in nodes]
        return root.digest.hex(), rows

    def build_merkle_trees(texts: list[bytes]) -> list[tuple]:
        return [flatten_tree(_build_tree(text)) for text in texts]

    return_schema = "fingerprint string, nodes array<struct<level: string, digest: binary, start: int, end: int>>"
    trees = make_text_udf(build_merkle_trees, return_schema)(text_bytes())
    return docs.select("doc_id", trees.alias("tree")).select("doc_id", "tree.*")


def compare_versions(original_col: str, *version_cols: str) -> Column:
    """Compare the text in ``original_col`` with each of ``version_cols`` in the same row. Null is treated as empty.

    The returned struct has the original's ``fingerprint`` and a ``versions`` array with, for each version:

    - its ``fingerprint``;
    - ``removed`` and ``added``: the spans found only in the original and only in the version, respectively;
    - ``likeness``: the similarity, as the fraction of both texts' code points in matching subtrees. It is 1 for equal
      texts, including two empty ones. A moved subtree still matches, and a repeated one matches once per occurrence.
    """

    def compare_row(original_text: bytes, *version_texts: bytes) -> tuple:
        root = _build_tree(original_text)
        return root.digest.hex(), [
            _compare(root, _build_tree(text)) for text in version_texts
        ]

    def compare_merkle_trees(*columns: list[bytes]) -> list[tuple]:
        return list(map(compare_row, *columns))

    version_schema = f"struct<fingerprint: string, likeness: double, removed: {_SPANS_TYPE}, added: {_SPANS_TYPE}>"
    compare_udf = make_text_udf(
        compare_merkle_trees, f"fingerprint string, versions array<{version_schema}>"
    )
    return compare_udf(*map(text_bytes, (original_col, *version_cols)))
