"""Tests for sharding: exact balance, contiguous slots and a small edge cut."""

from collections import Counter
from itertools import combinations
from random import Random

import pyarrow.parquet as pq
from pyspark.sql.functions import col, lit

from aerostrata.llm import queries
from aerostrata.llm.sharding import (
    assign_shards,
    exact_duplicate_edges,
    compute_route_quotas,
    write_shards,
)
from tests.builders import make_df
from tests.llm.corpus import to_multiset, collect_by_id, make_documents

EDGE_SCHEMA = "source bigint, target bigint"


def assert_balanced_shards(rows, n_shards):
    sizes = Counter(row.shard for row in rows)
    assert {sizes[shard] for shard in range(n_shards)} <= {
        len(rows) // n_shards,
        -(-len(rows) // n_shards),
    }
    expected_slots = [
        (shard, slot) for shard in range(n_shards) for slot in range(sizes[shard])
    ]
    assert sorted((row.shard, row.slot) for row in rows) == expected_slots


def test_quotas_allow_swaps_between_full_shards_without_exceeding_capacity():
    assert compute_route_quotas([0, 5, 0, 0, 0, 9, 7, 0, 0], [0, 0, 1]) == [
        0,
        5,
        0,
        0,
        0,
        6,
        5,
        0,
        0,
    ]
    rng = Random(1)
    for _ in range(200):
        demand, spare_capacity = rng.choices([0, 0, 3, 50], k=25), rng.choices(
            range(9), k=5
        )
        flow = compute_route_quotas(demand, spare_capacity)
        assert all(
            0 <= granted <= requested for granted, requested in zip(flow, demand)
        )
        assert all(
            sum(flow[shard::5]) - sum(flow[5 * shard : 5 * shard + 5])
            <= spare_capacity[shard]
            for shard in range(5)
        )


def test_duplicates_are_colocated_in_balanced_shards(spark, sample_tables):
    rows = collect_by_id(queries.document_shards(spark, sample_tables))
    texts = [
        row.text
        for row in collect_by_id(
            spark.read.parquet(f"{sample_tables}/documents.parquet")
        )
    ]
    assert_balanced_shards(rows, queries.SHARDS)
    assert [row.size for row in rows] == [len(text.encode()) + 16 for text in texts]
    assert (
        len({(text, row.shard) for text, row in zip(texts, rows)})
        == len(set(texts))
        < len(texts)
    )


def test_communities_are_colocated_even_when_every_document_has_edges(spark):
    rng = Random(1)
    ids = rng.sample(range(10**6), 400)
    community_pairs = [
        pair
        for start in range(0, 400, 8)
        for pair in combinations(ids[start : start + 8], 2)
    ]
    edges = [pair for pair in community_pairs if rng.random() < 0.8] + [
        tuple(rng.sample(ids, 2)) for _ in range(30)
    ]
    docs = make_df(spark, "doc_id bigint", [(doc_id,) for doc_id in ids])
    rows = assign_shards(docs, make_df(spark, EDGE_SCHEMA, edges), 4).collect()
    assert_balanced_shards(rows, 4)
    shard_by_id = {row.doc_id: row.shard for row in rows}
    # Hash partitioning would cut about 75% of the edges.
    assert sum(shard_by_id[a] != shard_by_id[b] for a, b in edges) < 0.2 * len(edges)


def test_oversized_group_is_concentrated_and_result_is_independent_of_partitioning(
    spark,
):
    docs = make_documents(
        spark, ["copy" if i % 3 == 0 else f"text {i // 2}" for i in range(300)]
    )
    rows, repartitioned_rows = (
        collect_by_id(assign_shards(df, exact_duplicate_edges(df), 10))
        for df in (docs, docs.repartition(5))
    )
    assert_balanced_shards(rows, 10)
    assert max(Counter(row.shard for row in rows if row.text == "copy").values()) >= 25
    assert rows == repartitioned_rows


def test_shard_weights_are_within_one_document_of_the_mean(spark):
    rng = Random(2)
    docs = make_df(
        spark,
        "doc_id bigint, size int",
        [(n, rng.choice([None, 0, 5, 30, 100])) for n in range(600)],
    )
    edges = make_df(spark, EDGE_SCHEMA, [(n, n + 1) for n in range(0, 200, 2)])
    rows = collect_by_id(assign_shards(docs, edges, 7, col("size")))
    totals = [
        sum(row.size or 0 for row in rows if row.shard == shard) for shard in range(7)
    ]
    assert max(abs(total - sum(totals) / 7) for total in totals) <= 100
    assert all(rows[n].shard == rows[n + 1].shard for n in range(0, 200, 2))


def test_preserves_all_rows_and_columns_for_edge_case_input(
    spark, odd_documents, tmp_path
):
    docs = odd_documents.withColumn("shard", lit("stale"))
    dirty_edges = make_df(
        spark, EDGE_SCHEMA, [(3, 4), (4, 3), (3, 4), (5, 5), (None, 6), (6, 99)]
    )
    sharded_df = assign_shards(docs, exact_duplicate_edges(docs).union(dirty_edges), 2)
    rows = collect_by_id(sharded_df)
    assert_balanced_shards(rows, 2)
    assert to_multiset(sharded_df.drop("shard", "slot")) == to_multiset(odd_documents)
    assert rows[2].shard == rows[3].shard and rows[5].shard == rows[6].shard

    write_shards(docs, sharded_df, str(tmp_path / "out"))
    slots_by_shard = [
        pq.read_table(tmp_path / "out" / f"shard={shard}")["slot"].to_pylist()
        for shard in (0, 1)
    ]
    assert sum(map(len, slots_by_shard)) == len(rows) and all(
        slots == sorted(slots) for slots in slots_by_shard
    )


def test_handles_fewer_documents_than_shards_and_empty_input(spark, no_documents):
    docs = make_documents(spark, ["a", "a"])
    assert_balanced_shards(
        assign_shards(docs, exact_duplicate_edges(docs), 5).collect(), 5
    )
    assert (
        assign_shards(no_documents, exact_duplicate_edges(no_documents), 5).collect()
        == []
    )
