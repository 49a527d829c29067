"""Tests for Merkle fingerprints: root hash equality and locating edits."""

from random import Random

import pytest

from aerostrata.llm.merkle import LEVELS, compare_versions, fingerprint_documents
from tests.builders import make_df
from tests.llm.corpus import collect_by_id, make_documents, prose


@pytest.fixture
def compare(spark):
    def compare_texts(old, new):
        pair_df = make_df(spark, "old string, new string", [(old, new)])
        return pair_df.select(compare_versions("old", "new")).first()[0].versions[0]

    return compare_texts


def test_root_hashes_match_iff_texts_match(spark):
    rng = Random(1)
    texts = [
        None,
        "",
        *("".join(rng.choices("a.\n\r #", k=rng.randint(0, 6))) for _ in range(1500)),
    ]
    trees = collect_by_id(fingerprint_documents(make_documents(spark, texts)))
    pairs = {(text or "", tree.fingerprint) for text, tree in zip(texts, trees)}
    assert (
        len(pairs)
        == len({text for text, _ in pairs})
        == len({root for _, root in pairs})
        < len(texts)
    )


def test_every_level_covers_the_whole_text(odd_documents):
    for document, tree in zip(
        odd_documents.collect(),
        fingerprint_documents(odd_documents).collect(),
        strict=True,
    ):
        for level in LEVELS:
            segments = [
                document.text[node.start : node.end]
                for node in tree.nodes
                if node.level == level
            ]
            assert (tree.doc_id, "".join(segments)) == (
                document.doc_id,
                document.text or "",
            )


def test_tree_diff_locates_edited_span(compare):
    prefix = prose(Random(2), 40) + " "
    suffix = " " + prose(Random(3), 40)
    old = f"{prefix}Old 𝒬 words.{suffix}"
    new = f"{prefix}Quite new words.{suffix}"
    diff = compare(old, new)
    assert [old[start:end] for start, end in diff.removed] == ["Old 𝒬 words. "]
    assert [new[start:end] for start, end in diff.added] == ["Quite new words. "]
    assert diff.likeness == pytest.approx(1 - 30 / len(old + new))


def test_prepending_text_preserves_later_section_digests(spark):
    text = prose(Random(4), 100)
    trees = collect_by_id(
        fingerprint_documents(make_documents(spark, [text, "New first line.\n" + text]))
    )
    old, new = (
        {bytes(node.digest) for node in tree.nodes if node.level == "section"}
        for tree in trees
    )
    assert len(old - new) <= 1 < len(old)


@pytest.mark.parametrize(
    ("old", "new", "likeness"),
    [
        (None, "", 1),
        ("a", "a", 1),
        ("a", None, 0),
        ("a.", "b.", 0),
        ("a\nb\n", "b\na\n", 1),
        ("a\n" * 3, "a\n", 0.5),
    ],
)
def test_similarity_of_empty_reordered_and_repeated_segments(
    compare, old, new, likeness
):
    assert compare(old, new).likeness == likeness


def test_empty_input_returns_no_fingerprints(no_documents):
    assert fingerprint_documents(no_documents).collect() == []
