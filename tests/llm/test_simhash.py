"""Tests for SimHash fingerprints and the Gray-order index against brute-force pairwise comparison."""

import re
from itertools import combinations
from random import Random

import pytest
from xxhash import xxh64_intdigest

from aerostrata.llm.gray_index import find_hamming_edges
from aerostrata.llm.simhash import drop_near_duplicates, near_duplicate_groups
from tests.builders import make_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    to_multiset,
    collect_by_id,
    make_documents,
    make_words,
)


def reference_simhash(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    tokens = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = (
        [tokens[start : start + 3] for start in range(max(len(tokens) - 2, 1))]
        if tokens
        else []
    )
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            components.update(
                dict.fromkeys(merged := components[left] | components[right], merged)
            )
    return {node: min(component) for node, component in components.items()}


def test_near_duplicate_groups_match_brute_force(spark):
    rng, texts = Random(1), list(EDGE_CASE_TEXTS)
    for _ in range(8):
        words = make_words(rng, 400)
        for _ in range(8):
            texts += [" ".join(words)] * rng.randint(1, 2)
            words[rng.randrange(400)] = "Edited"
    rng.shuffle(texts)
    fingerprints = [reference_simhash(text) for text in texts]
    ids = range(len(texts))
    component_ids = reference_connected_components(
        ids,
        [
            (a, b)
            for a, b in combinations(ids, 2)
            if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 3
        ],
    )
    assert any(
        (fingerprints[n] ^ fingerprints[component_ids[n]]).bit_count() > 3 for n in ids
    )
    assert collect_by_id(near_duplicate_groups(make_documents(spark, texts))) == [
        (n, f"{fingerprints[n]:016x}", component_ids[n]) for n in ids
    ]


@pytest.mark.parametrize(
    ("distance", "page_size"), [(0, 4096), (3, 4096), (3, 60), (6, 4096)]
)
def test_index_preserves_connectivity_even_when_large_buckets_are_split(
    spark, distance, page_size
):
    rng = Random(distance)
    codes = {0, 1, 2**64 - 1, 2**63, *(rng.getrandbits(64) for _ in range(200))}
    base_code = rng.getrandbits(64)
    for _ in range(150):
        code = base_code ^ rng.getrandbits(48)
        for _ in range(4):
            codes.add(code)
            code ^= sum(
                1 << bit
                for bit in rng.sample(
                    range(64), rng.randint(max(distance, 1), distance + 1)
                )
            )
    signed_codes = [code - (code >> 63 << 64) for code in codes]
    reference_edges = [
        (a, b)
        for a, b in combinations(signed_codes, 2)
        if ((a ^ b) % 2**64).bit_count() <= distance
    ]
    edges = find_hamming_edges(
        make_df(spark, "fingerprint bigint", [(code,) for code in signed_codes]),
        distance,
        page_size,
    )
    assert reference_connected_components(
        signed_codes, edges.collect()
    ) == reference_connected_components(signed_codes, reference_edges)


def test_edge_count_is_bounded_for_dense_fingerprint_cluster(spark):
    cluster = [((1 << a) | (1 << b),) for a, b in combinations(range(40), 2)]
    assert (
        len(cluster) - 1
        <= find_hamming_edges(make_df(spark, "fingerprint bigint", cluster), 3).count()
        < 4 * len(cluster)
    )


def test_deduplication_keeps_one_row_per_group_with_all_columns(odd_documents):
    expected = odd_documents.filter("doc_id IS NULL OR doc_id NOT IN (1, 2)").distinct()
    assert to_multiset(drop_near_duplicates(odd_documents)) == to_multiset(expected)


def test_grouping_preserves_rows_with_null_or_duplicate_ids(odd_documents):
    component_ids = [
        row.component_id for row in collect_by_id(near_duplicate_groups(odd_documents))
    ]
    assert component_ids == [None, None, 0, 0, 0, 3, 4, 5, 6, 20, 20, 20]


def test_empty_input_returns_no_groups(no_documents):
    assert near_duplicate_groups(no_documents).collect() == []
