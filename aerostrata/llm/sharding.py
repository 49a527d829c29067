"""Balanced sharding that co-locates linked documents, using balanced label propagation (Ugander and Backstrom, 2013).

Linked documents are initially hash-partitioned. Each iteration joins every document to its neighbours' shards and
proposes the move that minimises its cut edges. Each route (a pair of origin and target shards) gets a quota so that
net inflow cannot overflow a shard, and the highest-gain moves take priority. Finally, documents in excess of a shard's
target size are unassigned and used, along with the unlinked documents, to fill the remaining capacity. Everything runs
as DataFrame operations: only per-shard and per-route totals are collected, and no window spans a whole shard.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Sequence
from itertools import accumulate, pairwise

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    floor,
    from_json,
    greatest,
    lit,
    log2,
    pmod,
    struct,
    xxhash64,
)

from aerostrata.llm.columns import bucket_index, unused_column_names, text_digest
from aerostrata.operators.joins import prepare_lookup
from aerostrata.scratch import materialize, release
from aerostrata.session import get_shuffle_partitions

_BUCKETS_PER_PARTITION = 4
_MOVE_DIRECTIONS = ("lesser", "greater")


def exact_duplicate_edges(docs: DataFrame, digest: Column | None = None) -> DataFrame:
    """Return edges (``source``, ``target``) from each document to the minimum id with the same text or ``digest``.

    A group of n duplicates yields n - 1 edges. Null and empty texts are treated as equal.
    """
    digests = materialize(
        docs.select(
            "doc_id", (text_digest() if digest is None else digest).alias("digest")
        )
    )
    groups = digests.groupBy("digest").agg(
        F.min("doc_id").alias("target"), F.max("doc_id").alias("last")
    )
    canonical_ids = prepare_lookup(
        materialize(groups.filter("target < last").drop("last"))
    )
    return (
        digests.join(canonical_ids, "digest")
        .filter("doc_id <> target")
        .selectExpr("doc_id AS source", "target")
    )


def _with_preceding_weight(
    df: DataFrame, group_col: str, priority: Column, *tiebreakers: Column
) -> DataFrame:
    """Add ``ahead``, the exclusive running sum of ``weight`` per ``group_col``, by descending priority and then hash.

    Each group is split into buckets that are summed in parallel, so only the bucket totals are accumulated
    sequentially. ``priority`` must have low cardinality, and ``df`` is evaluated twice.
    """
    n_buckets = _BUCKETS_PER_PARTITION * get_shuffle_partitions(df.sparkSession)
    id_hash = xxhash64("doc_id", lit("queue"))
    bucketed = df.withColumn(
        "bucket", pmod(id_hash, lit(n_buckets)) - priority.cast("bigint") * n_buckets
    )

    def exclusive_sum(window: WindowSpec) -> Column:
        return F.sum("weight").over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        ) - col("weight")

    totals = bucketed.groupBy(group_col, "bucket").agg(F.sum("weight").alias("weight"))
    offsets = totals.select(
        group_col,
        "bucket",
        exclusive_sum(Window.partitionBy(group_col).orderBy("bucket")).alias("start"),
    )
    prefix_sum = col("start") + exclusive_sum(
        Window.partitionBy(group_col, "bucket").orderBy(
            id_hash, "doc_id", "weight", *tiebreakers
        )
    )
    return (
        bucketed.join(offsets, [group_col, "bucket"])
        .withColumn("ahead", prefix_sum)
        .drop("bucket", "start")
    )


def _filter_within_quota(
    df: DataFrame,
    group_col: str,
    quotas: Sequence[int],
    demand: Sequence[int],
    priority_col: str,
) -> DataFrame:
    """Keep the rows that fit their group's quota, ranked by descending order of magnitude of ``priority_col``."""
    if all(requested <= quota for requested, quota in zip(demand, quotas)):
        return df
    ranked = _with_preceding_weight(df, group_col, floor(log2(col(priority_col) + 1)))
    quota = from_json(lit(json.dumps(quotas)), "array<bigint>")[col(group_col)]
    return ranked.filter(col("ahead") + col("weight") <= quota).drop("ahead")


def compute_route_quotas(
    demand: Sequence[int], free_capacity: Sequence[int]
) -> list[int]:
    """Return a quota per route, indexed ``origin * n_shards + target``, that keeps net inflow within free capacity.

    All demand is granted initially. A shard that would overflow scales down its inflows proportionally, which leaves
    more load on their origin shards, so this repeats until no shard overflows.
    """
    n_shards, flow = len(free_capacity), list(demand)
    pending = set(range(n_shards))
    while pending:
        target = pending.pop()
        inflow = sum(flow[target::n_shards])
        max_inflow = free_capacity[target] + sum(
            flow[target * n_shards : (target + 1) * n_shards]
        )
        for route in range(target, len(flow), n_shards):
            if flow[route] and inflow > max_inflow:
                granted = flow[route] * max_inflow // inflow
                inflow, max_inflow, flow[route] = (
                    inflow - flow[route],
                    max_inflow - granted,
                    granted,
                )
                pending.add(route // n_shards)
    return flow


def _with_candidate_shard(placement: DataFrame, edges: DataFrame) -> DataFrame:
    """Add each document's ``degree``, its intra-shard edge count (``at_home``) and its best candidate shards.

    Two neighbours that move simultaneously could swap shards indefinitely. Iterations therefore alternate between
    following lower-id and higher-id neighbours; ``lesser`` and ``greater`` hold the candidate for each direction.
    """
    neighbours = placement.selectExpr("doc_id AS neighbour", "shard AS choice")
    votes = (
        edges.join(prepare_lookup(neighbours), "neighbour")
        .groupBy("doc_id", "choice")
        .agg(
            expr("count(*) AS votes"),
            expr("min(neighbour) AS least"),
            expr("max(neighbour) AS greatest"),
        )
    )
    candidate_sql = "max(IF(choice <> shard AND {0} {1} doc_id, struct(votes, xxhash64({0}) AS tie, choice), NULL))"
    return (
        placement.join(votes, "doc_id")
        .groupBy("doc_id", "weight", "shard")
        .agg(
            expr("sum(votes) AS degree"),
            expr("sum(IF(choice = shard, votes, 0)) AS at_home"),
            expr(candidate_sql.format("least", "<")).alias("lesser"),
            expr(candidate_sql.format("greatest", ">")).alias("greater"),
        )
    )


class _PlacementState:
    """A materialized placement of linked documents, with its edge ``cut``, per-shard ``load`` and per-route demand."""

    def __init__(self, placement: DataFrame, edges: DataFrame, n_shards: int) -> None:
        self.rows = materialize(
            _with_candidate_shard(placement, edges), replacing=placement
        )
        measures = ["'load', shard, weight", "'cut', 0, degree - at_home"]
        measures += [
            f"'{direction}', shard * {n_shards} + {direction}.choice, IF({direction}.votes > at_home, weight, 0)"
            for direction in _MOVE_DIRECTIONS
        ]
        unpivoted = self.rows.selectExpr(
            f"stack({len(measures)}, {', '.join(measures)}) AS (measure, place, amount)"
        )
        totals = Counter(
            {
                row[:2]: row[2]
                for row in unpivoted.groupBy("measure", "place").sum("amount").collect()
            }
        )
        self.cut = totals["cut", 0] // 2
        self.load = [totals["load", shard] for shard in range(n_shards)]
        self._demand = {
            direction: [totals[direction, route] for route in range(n_shards**2)]
            for direction in _MOVE_DIRECTIONS
        }

    def moved(self, direction: str, capacities: Sequence[int]) -> DataFrame | None:
        """Return the materialized placement after one iteration, or ``None`` if no document can move."""
        demand = self._demand[direction]
        quotas = compute_route_quotas(
            demand,
            [max(capacity - load, 0) for capacity, load in zip(capacities, self.load)],
        )
        if not any(quotas):
            return None
        route = f"shard * {len(capacities)} + {direction}.choice AS route"
        gain = f"{direction}.votes - at_home AS gain"
        candidates = self.rows.selectExpr(
            "doc_id", "weight", f"{direction}.choice", route, gain
        ).filter("gain > 0")
        moves = _filter_within_quota(
            candidates, "route", quotas, demand, "gain"
        ).select("doc_id", "choice")
        with_moves = self.rows.join(moves, "doc_id", "left")
        return materialize(
            with_moves.selectExpr(
                "doc_id", "weight", "coalesce(choice, shard) AS shard"
            )
        )


def _propagate_labels(
    df: DataFrame, links: DataFrame, capacities: Sequence[int], max_steps: int
) -> _PlacementState:
    """Iterate until neither direction reduces the edge cut. An iteration that does not reduce it is rolled back."""
    symmetric_links = links.selectExpr(
        "stack(2, source, target, target, source) AS (doc_id, neighbour)"
    )
    edges = materialize(symmetric_links.filter("doc_id <> neighbour").distinct())
    nodes = df.groupBy("doc_id").agg(F.sum("weight").alias("weight"))
    linked_nodes = nodes.join(edges.select("doc_id").distinct(), "doc_id")
    initial_shard = pmod(xxhash64("doc_id"), lit(len(capacities))).cast("int")
    state = _PlacementState(
        materialize(linked_nodes.withColumn("shard", initial_shard)),
        edges,
        len(capacities),
    )
    steps_without_improvement = 0
    for step in range(max_steps):
        steps_without_improvement += 1
        if (
            placement := state.moved(_MOVE_DIRECTIONS[step % 2], capacities)
        ) is not None:
            trial = _PlacementState(placement, edges, len(capacities))
            if trial.cut < state.cut:
                state, trial, steps_without_improvement = trial, state, 0
            release(trial.rows)
        if steps_without_improvement == 2:
            break
    release(edges)
    return state


def _assign_remaining_rows(
    df: DataFrame, target_sizes: Sequence[int], tiebreaker: Column
) -> DataFrame:
    """Distribute unassigned rows (shard -1) by cumulative weight to fill each shard up to its target size."""
    load = dict(df.groupBy("shard").sum("weight").collect())
    bounds = list(
        accumulate(size - load.get(shard, 0) for shard, size in enumerate(target_sizes))
    )
    unassigned = _with_preceding_weight(
        df.filter("shard < 0"), "shard", lit(0), tiebreaker
    )
    assigned = unassigned.withColumn(
        "shard", bucket_index(expr("ahead + weight DIV 2"), bounds[:-1])
    )
    return df.filter("shard >= 0").unionByName(assigned.drop("ahead"))


def assign_shards(
    docs: DataFrame,
    links: DataFrame,
    n_shards: int,
    weight: Column | None = None,
    slack: float = 0.05,
    max_steps: int = 12,
) -> DataFrame:
    """Assign each row a ``shard`` and a ``slot`` (its contiguous, 0-based position), reducing cross-shard ``links``.

    All columns of ``docs`` pass through, so drop the text first; existing ``shard`` and ``slot`` columns are replaced.
    ``links`` has ``source`` and ``target``. Edge direction, duplicates, self-loops, nulls and unknown ids are ignored.

    Without ``weight``, shard row counts differ by at most one. With it, a shard's total differs from the mean by at
    most the maximum weight, with null and negative weights treated as 0. During propagation, a shard may exceed its
    target size by the fraction ``slack``. Balance takes priority, so a group larger than a shard is split. Rows with
    the same id move together and each get a slot, and rows with a null id are treated as unlinked.
    """
    if n_shards < 1:
        raise ValueError("there must be at least one shard")
    row_weight = greatest((lit(1) if weight is None else weight).cast("bigint"), lit(0))
    df = materialize(
        docs.select("doc_id", row_weight.alias("weight"), struct("*").alias("row"))
    )
    total = df.agg(F.sum("weight")).first()[0] or 0
    target_sizes = [
        high - low
        for low, high in pairwise(
            total * shard // n_shards for shard in range(n_shards + 1)
        )
    ]

    state = _propagate_labels(
        df, links, [size + int(slack * size) + 1 for size in target_sizes], max_steps
    )
    within_quota = _filter_within_quota(
        state.rows, "shard", target_sizes, state.load, "at_home"
    )
    assignment = materialize(
        within_quota.select("doc_id", "shard"), replacing=state.rows
    )
    df = materialize(
        df.join(prepare_lookup(assignment), "doc_id", "left").fillna(-1, "shard"),
        replacing=df,
    )
    release(assignment)
    tiebreaker = xxhash64(col("row").cast("string"))
    df = materialize(_assign_remaining_rows(df, target_sizes, tiebreaker), replacing=df)
    numbered = _with_preceding_weight(
        df.withColumn("weight", lit(1)), "shard", lit(0), tiebreaker
    )
    output_row = (
        col("row").withField("shard", col("shard")).withField("slot", col("ahead"))
    )
    return numbered.select(output_row.alias("row")).select("row.*")


def write_shards(docs: DataFrame, assignment: DataFrame, output_dir: str) -> None:
    """Write the documents to ``output_dir/shard=N``, sorted by slot. The directory must not already exist.

    Rows that share a ``doc_id``, including null, all get the lowest (shard, slot) assigned to that id.
    """
    (join_key,) = unused_column_names(docs, "key")
    positions = assignment.groupBy(struct("doc_id").alias(join_key)).agg(
        expr("min(struct(shard, slot)) AS place")
    )
    keyed = docs.drop("shard", "slot").withColumn(join_key, struct("doc_id"))
    assigned = keyed.join(
        prepare_lookup(materialize(positions.select(join_key, "place.*"))), join_key
    ).drop(join_key)
    ordered = assigned.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(output_dir)
