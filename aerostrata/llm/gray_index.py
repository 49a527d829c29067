"""An exact Hamming-distance self-join of 64-bit fingerprints over a Gray-order hierarchical index.

Fingerprints that are close in Gray order differ in few bits, so a contiguous range shares a bit pattern. Each index
node covers such a range and stores that ``pattern`` and the ``mask`` of the shared bits, which includes the masks of
its ancestors. The bits where both masks are set and the patterns differ give a lower bound on the distance between two
nodes. The bound tightens with depth, and a node pair is pruned with its subtrees once it exceeds the threshold. See
Tang et al., "Efficient Processing of Hamming-Distance-Based Similarity-Search Queries over MapReduce" (2015).

The upper nodes are rows that Spark aggregates and joins. A node that fits into a page is processed by a task, which
builds and traverses its subtree. To skip the widest part of the traversal, the index is built for ``distance + 1``
bit rotations: two fingerprints within the distance have an identical leading block in at least one of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce
from itertools import count, product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, expr, lit, shiftrightunsigned

from aerostrata.llm.workers import bounded_slices, ship_library
from aerostrata.operators.joins import prepare_lookup
from aerostrata.scratch import materialize, materialized, release

PAGE_SIZE = 4096
_BITS_PER_LEVEL = 4
_CODES_PER_BATCH = 1 << 16
_PAIR_BATCH_SIZE = 1 << 16


class _Level(NamedTuple):
    """One level of a forest. Each node has one or two ``children``, starting at index ``first`` in the level below."""

    mask: np.ndarray
    pattern: np.ndarray
    first: np.ndarray | None = None
    children: np.ndarray | None = None


def _build_forest(codes: np.ndarray, sizes: np.ndarray) -> list[_Level]:
    """Build one tree per page of ``codes`` bottom-up, storing the bits that siblings share in their parent."""
    levels = [_Level(~np.zeros_like(codes), codes)]
    while sizes.max() > 1:
        level = levels[-1]
        page_offsets = np.arange(sizes.sum()) - np.repeat(
            np.cumsum(sizes) - sizes, sizes
        )
        first = np.flatnonzero(page_offsets % 2 == 0)
        child_counts = np.diff(first, append=len(page_offsets))
        last = first + child_counts - 1
        mask = (
            level.mask[first]
            & level.mask[last]
            & ~(level.pattern[first] ^ level.pattern[last])
        )
        levels.append(_Level(mask, level.pattern[first] & mask, first, child_counts))
        sizes = (sizes + 1) // 2
    return levels


def _find_close_leaf_pairs(
    levels: list[_Level], root_pairs: np.ndarray, distance: int
) -> Iterator[np.ndarray]:
    """Yield the leaf pairs within ``distance``, traversing depth-first from ``root_pairs`` in bounded batches."""
    stack = [(len(levels) - 1, root_pairs)]
    while stack:
        height, (left, right) = stack.pop()
        mask, pattern, first, child_counts = levels[height]
        min_distances = np.bitwise_count(
            (pattern[left] ^ pattern[right]) & mask[left] & mask[right]
        )
        is_candidate = (min_distances <= distance) & (left <= right)
        left, right = left[is_candidate], right[is_candidate]
        if height == 0:
            yield np.stack([left, right])
            continue
        child_pairs = np.hstack(
            [
                np.stack([first[left] + i, first[right] + j])[
                    :, (child_counts[left] > i) & (child_counts[right] > j)
                ]
                for i, j in product((0, 1), repeat=2)
            ]
        )
        stack += [
            (height - 1, child_pairs[:, start : start + _PAIR_BATCH_SIZE])
            for start in range(0, child_pairs.shape[1], _PAIR_BATCH_SIZE)
        ]


def _union_sets(parents: np.ndarray, pairs: np.ndarray) -> None:
    """Union each pair's sets in place. On entry and exit, ``parents`` maps every element to its set's minimum."""
    while (pairs := parents[pairs[:, parents[pairs[0]] != parents[pairs[1]]]]).size:
        np.minimum.at(parents, pairs.max(axis=0), pairs.min(axis=0))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents[:] = grandparents


def _link_pages(pairs: pa.RecordBatch, distance: int) -> pa.RecordBatch:
    """Search page pairs and return each connected component as a star graph. A null ``other`` means a self-join."""
    has_other = pairs["other"].is_valid().to_numpy(zero_copy_only=False)
    pages = pa.concat_arrays(
        [pairs["page"].cast(pairs["other"].type), pairs["other"].drop_null()]
    )
    sizes = pages.value_lengths().to_numpy()
    ranks = pages.flatten().to_numpy().view(np.uint64)
    codes = ranks ^ (ranks >> 1)
    page_indices = np.arange(len(pairs))
    root_pairs = np.stack(
        [
            page_indices,
            np.where(has_other, len(pairs) + np.cumsum(has_other) - 1, page_indices),
        ]
    )

    rotations = pairs["rotation"].to_numpy().astype(np.uint64)
    rotations = np.repeat(np.concatenate([rotations, rotations[has_other]]), sizes)
    unrotated = (codes >> rotations | codes << (64 - rotations) % 64).view(np.int64)
    fingerprints, fingerprint_indices = np.unique(unrotated, return_inverse=True)
    parents = np.arange(len(fingerprints))
    for leaf_pairs in _find_close_leaf_pairs(
        _build_forest(codes, sizes), root_pairs, distance
    ):
        _union_sets(parents, fingerprint_indices[leaf_pairs])
    is_non_root = parents != np.arange(len(parents))
    return pa.record_batch(
        {
            "source": fingerprints[is_non_root],
            "target": fingerprints[parents[is_non_root]],
        }
    )


def _link_batches(
    batches: Iterator[pa.RecordBatch], distance: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = sum(
            batch[name].value_lengths().fill_null(0).to_numpy()
            for name in ("page", "other")
        )
        for row_slice in bounded_slices(sizes, _CODES_PER_BATCH):
            yield _link_pages(batch[row_slice], distance)


def _compute_gray_ranks(fingerprints: DataFrame, rotations: list[int]) -> DataFrame:
    """Compute the rank in the Gray code sequence for each rotation of each fingerprint."""
    entries = fingerprints.select(
        "fingerprint", explode(lit(rotations)).alias("rotation")
    ).selectExpr(
        "rotation",
        "shiftleft(fingerprint, rotation) | shiftrightunsigned(fingerprint, 64 - rotation) AS rank",
    )
    for shift in (1, 2, 4, 8, 16, 32):
        entries = entries.withColumn(
            "rank", expr(f"rank ^ shiftrightunsigned(rank, {shift})")
        )
    return entries


def _assign_nodes_at_depth(entries: DataFrame, depth: int) -> DataFrame:
    return entries.withColumn("node", shiftrightunsigned("rank", 64 - depth))


def _aggregate_nodes(entries: DataFrame) -> DataFrame:
    gray_code_sql = "rank ^ shiftrightunsigned(rank, 1)"
    return entries.groupBy("rotation", "node").agg(
        expr("count(*) AS size"),
        expr(f"bit_and({gray_code_sql}) | ~bit_or({gray_code_sql}) AS mask"),
        expr(f"bit_and({gray_code_sql}) AS pattern"),
    )


def _filter_entries_by_pairs(entries: DataFrame, pairs: DataFrame) -> DataFrame:
    nodes = pairs.selectExpr(
        "rotation", "explode(array_distinct(array(low, high))) AS node"
    )
    return entries.join(prepare_lookup(nodes), ["rotation", "node"], "left_semi")


def _find_close_child_pairs(
    pairs: DataFrame, children: DataFrame, distance: int
) -> DataFrame:
    def build_join_side(parent_col: str, alias: str) -> DataFrame:
        return children.selectExpr(
            "rotation",
            f"shiftrightunsigned(node, {_BITS_PER_LEVEL}) AS {parent_col}",
            f"struct(*) AS {alias}",
        )

    return (
        pairs.join(build_join_side("low", "a"), ["rotation", "low"])
        .join(build_join_side("high", "b"), ["rotation", "high"])
        .filter(
            f"a.node <= b.node AND bit_count((a.pattern ^ b.pattern) & a.mask & b.mask) <= {distance}"
        )
        .selectExpr(
            "rotation",
            "a.node AS low",
            "b.node AS high",
            "greatest(a.size, b.size) AS size",
        )
    )


def _search_pages(entries: DataFrame, pairs: DataFrame, distance: int) -> DataFrame:
    sorted_ranks = expr("sort_array(collect_list(rank)) AS page")
    pages = (
        _filter_entries_by_pairs(entries, pairs)
        .groupBy("rotation", "node")
        .agg(sorted_ranks)
    )
    return (
        pairs.join(pages.toDF("rotation", "low", "page"), ["rotation", "low"])
        .join(pages.toDF("rotation", "high", "other"), ["rotation", "high"])
        .selectExpr("rotation", "page", "IF(low <> high, other, NULL) AS other")
        .mapInArrow(
            partial(_link_batches, distance=distance), "source bigint, target bigint"
        )
    )


def find_hamming_edges(
    fingerprints: DataFrame, distance: int, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Return edges (``source``, ``target``) spanning the connected components of close, distinct ``fingerprint`` values.

    Two fingerprints are close if they differ in at most ``distance`` bits. Each task returns a spanning forest instead
    of all matching pairs. A node with more than ``page_size`` fingerprints is split until its parts fit, so a large
    cluster of near-duplicates is distributed across tasks and still searched exhaustively.
    """
    if not 0 <= distance < 32 or page_size < 1 << _BITS_PER_LEVEL:
        raise ValueError(
            f"distance must be from 0 to 31 and page_size at least {1 << _BITS_PER_LEVEL}"
        )
    ship_library(fingerprints.sparkSession)
    block_bits = min(64 // (distance + 1), 32)
    ranks = _compute_gray_ranks(
        fingerprints, [block_bits * i for i in range(distance + 1)]
    )
    entries = _assign_nodes_at_depth(ranks, block_bits)
    pairs = materialize(
        _aggregate_nodes(entries)
        .filter("size > 1")
        .selectExpr("rotation", "node AS low", "node AS high", "size")
    )
    edge_dfs = []
    for depth in count(block_bits + _BITS_PER_LEVEL, _BITS_PER_LEVEL):
        edge_dfs.append(
            materialize(
                _search_pages(entries, pairs.filter(col("size") <= page_size), distance)
            )
        )
        oversized_pairs = pairs.filter(col("size") > page_size)
        if oversized_pairs.isEmpty():
            break
        ranks = materialize(
            _filter_entries_by_pairs(entries, oversized_pairs), replacing=ranks
        )
        entries = _assign_nodes_at_depth(ranks, depth)
        with materialized(_aggregate_nodes(entries)) as children:
            pairs = materialize(
                _find_close_child_pairs(oversized_pairs, children, distance),
                replacing=pairs,
            )
    release(ranks, pairs)
    return reduce(DataFrame.unionByName, edge_dfs)
