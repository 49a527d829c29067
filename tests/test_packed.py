"""Tests that large inputs are shuffled as compressed blocks and give the same results as an unpacked shuffle."""

import pytest
from pyspark.sql.functions import expr

from aerostrata import schema
from aerostrata.functions.times import MINUTE
from aerostrata.jobs import detail, mart, runner
from aerostrata.operators import merge, packed, repeats
from aerostrata.operators.constraints import ConstraintViolation
from aerostrata.operators.temporal import asof_join
from aerostrata.scratch import materialize, materialized
from aerostrata.sources import tables
from tests.builders import (
    SHARED_FACT_FIELDS,
    parse_ts,
    make_fact,
    make_flight,
    make_df,
    make_observation,
    collect_sorted,
)


@pytest.fixture(autouse=True)
def everything_is_large(monkeypatch):
    monkeypatch.setattr(repeats, "WORTH_SIFTING_BYTES", 0)
    monkeypatch.setattr(tables, "BYTES_WORTH_PACKING", 0)
    monkeypatch.setattr(tables, "_BULK_KEY_BYTES", 0)
    monkeypatch.setattr(packed, "_CELL_ROWS", 100)
    monkeypatch.setattr(packed, "_CHUNK_BYTES", 500)


@pytest.fixture
def plans_written(monkeypatch, capsys):
    """Capture the physical plan of the latest write to each table."""
    original_write = tables.ManagedTable._write
    plans = {}

    def write_spy(table, df, overwrite):
        df.explain()
        plans[table.spec.name] = capsys.readouterr().out
        original_write(table, df, overwrite)

    monkeypatch.setattr(tables.ManagedTable, "_write", write_spy)
    return plans


@pytest.fixture
def rows_copied(monkeypatch):
    """Return a helper that records the row count of each ``materialized`` call in the given modules."""

    def spy(*modules):
        row_counts = []
        for module in modules:
            monkeypatch.setattr(
                module,
                "materialized",
                lambda df: row_counts.append(df.count()) or materialized(df),
            )
        return row_counts

    return spy


def offset_timestamp_sql(seconds: str) -> str:
    return f"TIMESTAMP_NTZ '2021-03-12' + INTERVAL '1' SECOND * ({seconds})"


def test_packed_asof_join_matches_unpacked(spark):
    points_df = spark.range(2000).selectExpr(
        "id",
        "nullif(id % 7, 6) AS place",
        f"{offset_timestamp_sql('nullif(id, 9) * 420')} at",
    )
    observations_df = spark.range(30, 900).filter("id NOT BETWEEN 300 AND 700")
    observations_df = observations_df.selectExpr(
        "id % 5 AS key",
        f"{offset_timestamp_sql('id * 630')} start",
        "nullif(string(id % 9), '0') t",
    )
    join_args = (points_df, observations_df, "key", "start", {"found": ("place", "at")})
    unpacked_rows, packed_rows = (
        collect_sorted(asof_join(*join_args, tick=MINUTE, packed=use_packing))
        for use_packing in (False, True)
    )
    assert packed_rows == unpacked_rows
    assert (
        1000
        < sum(match is not None for *_, match in unpacked_rows)
        < len(unpacked_rows)
        == 2000
    )


def test_large_flight_load_uses_packed_weather_join(
    warehouse, airports, flight_log, weather_log, clock, plans_written
):
    flights_df = flight_log(
        *[make_flight(flight_date=f"1/{day}/2021") for day in range(1, 15)]
    )
    weather_df = weather_log(
        make_observation("2021-01-02 10:00", 1),
        make_observation("2021-01-09 10:00:01", 2),
    )
    runner.refresh_all(warehouse, flights_df, weather_df, airports, clock())
    facts_df = warehouse.read(schema.FACT_DEPARTURE).selectExpr(
        "day(flight_scheduled_ts) AS day", "t"
    )
    assert collect_sorted(facts_df) == [
        (day, 1 if day <= 9 else 2) for day in range(2, 15)
    ]
    assert "hashpartitioning(_cell" in plans_written["fact_departure"]
    assert (
        "_point_slot" not in plans_written["fact_departure"]
        and "REBALANCE" not in plans_written["fact_departure"]
    )


def test_packed_append_enforces_constraints_and_repartitions_by_day(
    spark, warehouse, plans_written
):
    table = warehouse.table(schema.FACT_DEPARTURE)
    facts_df = make_df(
        spark,
        SHARED_FACT_FIELDS,
        [
            make_fact(flight_scheduled_ts=f"2021-01-0{n % 3 + 1}", t=n)
            for n in range(30)
        ],
    )
    table.append(facts_df.repartition(4))
    assert "hashpartitioning(_cell" in plans_written["fact_departure"]
    with pytest.raises(ConstraintViolation, match="flight_number_not_null"):
        table.append(
            materialize(
                facts_df.withColumn("flight_number", expr("nullif(string(t), '7')"))
            )
        )
    assert collect_sorted(table.read(), *facts_df.columns) == collect_sorted(facts_df)
    assert len(table.read().inputFiles()) == 3


def test_merge_shuffles_hashes_of_smaller_side_per_day(spark):
    def make_versioned_df(key_filter: str, version: str):
        columns = (
            "id",
            f"{offset_timestamp_sql('id DIV 100 * 86400')} AS time",
            f"'{version}' AS version",
        )
        return materialize(spark.range(300).filter(key_filter).selectExpr(*columns))

    target_df = make_versioned_df("id BETWEEN 1 AND 204", "old")
    source_df = make_versioned_df("id < 3 OR id >= 150", "new")
    combined_df = target_df.union(source_df)
    increment = repeats.Increment("version = 'new'", "time", unique=True)
    assert (
        combined_df.filter(repeats._hash_weight(combined_df, increment) > 0).count()
        == 3 + 150 + 5
    )
    merged_df = merge.upsert_stored(
        target_df, source_df, ["id"], time="time", deduplicated=True
    )
    assert collect_sorted(merged_df, "id", "version") == [
        (n, "old" if 3 <= n < 150 else "new") for n in range(300)
    ]


def test_finds_unmatched_rows_on_skewed_and_mixed_days(spark):
    timestamp_sql = offset_timestamp_sql("nullif(id DIV 100, 3) * 86400")
    df = spark.range(400).selectExpr(
        "id", f"{timestamp_sql} AS time", "nullif(string(id % 3), '0') AS note"
    )
    target_df = materialize(df.filter("id BETWEEN 1 AND 204 OR id >= 350"))
    source_df = df.filter("id < 4 OR id >= 150").withColumn(
        "note", expr("IF(id IN (3, 153, 201), '', note)")
    )
    unmatched_df = repeats.find_unmatched_rows(
        materialize(source_df.union(source_df.filter("id = 0"))),
        target_df,
        ["id", "note"],
        "time",
    )
    assert collect_sorted(unmatched_df, "id") == [
        (n,) for n in (0, 0, 3, 153, 201, *range(205, 350))
    ]


def test_bulk_flight_increment_is_not_materialized(
    warehouse, airports, flight_log, weather_log, clock, rows_copied
):
    observations = [
        make_observation("2021-01-01", 1),
        make_observation("2021-01-04", 4, loaded_ts="2021-03-01"),
    ]
    new_flights = [
        make_flight(
            flight_date="1/6/2021", flight_number=number, loaded_ts="2021-03-01"
        )
        for number in range(5)
    ]
    runner.refresh_all(
        warehouse,
        flight_log(make_flight()),
        weather_log(observations[0]),
        airports,
        clock(),
    )
    runner.refresh_weather(warehouse, weather_log(*observations), airports, clock())
    materialized_counts = rows_copied(detail, mart)
    runner.refresh_flights(
        warehouse, flight_log(make_flight(), *new_flights), airports, clock()
    )
    mart.load_mart(warehouse, clock())
    assert max(materialized_counts) < len(new_flights)
    assert collect_sorted(warehouse.read(schema.FACT_DEPARTURE), "t") == [(4,)] * 6
    assert collect_sorted(warehouse.read(schema.ID_FLIGHTS), "dwh_id") == [
        (n,) for n in range(1, 7)
    ]


def test_recomputed_facts_are_upserted_only_if_new_or_changed(
    spark, warehouse, monkeypatch
):
    table = warehouse.table(schema.FACT_DEPARTURE)
    original_upsert = merge.upsert_stored
    upserted_keys = []

    def upsert_spy(target, source, *args, **kwargs):
        upserted_keys.extend(collect_sorted(source, "flight_number"))
        return original_upsert(target, source, *args, **kwargs)

    monkeypatch.setattr(merge, "upsert_stored", upsert_spy)
    table.append(
        make_df(
            spark,
            SHARED_FACT_FIELDS,
            [make_fact(flight_number=str(n)) for n in range(50)],
        )
    )
    recomputed_rows = [
        make_fact(flight_number=str(n), t=3 if n == 7 else None, loaded_ts="2021-03-01")
        for n in range(1, 51)
    ]
    source_df = materialize(make_df(spark, SHARED_FACT_FIELDS, recomputed_rows))
    table.rework(source_df.select(*schema.FACT_KEY), source_df, [20210105])
    assert upserted_keys == [("50",), ("7",)]
    assert collect_sorted(
        table.read().filter("loaded_ts > '2021-02-01'"), "flight_number", "t"
    ) == [("50", None), ("7", 3)]
    assert collect_sorted(table.read().groupBy("loaded_ts").count()) == [
        (parse_ts("2021-02-01"), 49),
        (parse_ts("2021-03-01"), 2),
    ]


def test_large_load_into_nearly_empty_mart_is_prefiltered(
    spark, warehouse, plans_written, monkeypatch
):
    monkeypatch.setattr(repeats, "WORTH_SIFTING_BYTES", 20_000)
    table = warehouse.table(schema.FACT_DEPARTURE)
    initial_df = make_df(spark, SHARED_FACT_FIELDS, [make_fact()])
    table.append(initial_df)
    flight_numbers_df = spark.range(5000).selectExpr(
        "IF(id = 0, '101', md5(string(id))) AS flight_number", "1 AS t"
    )
    source_df = materialize(
        initial_df.drop(*flight_numbers_df.columns).crossJoin(flight_numbers_df)
    )
    table.rework(source_df.select(*schema.FACT_KEY), source_df, [20210105])
    assert "LeftAnti" in plans_written["fact_departure"]
    assert collect_sorted(table.read().groupBy("t").count()) == [(1, 5000)]
