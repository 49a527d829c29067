"""Tests for stored tables: constraints, upserts, deletes and table state after a failed write."""

from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit

from aerostrata.jobs.warehouse import Warehouse
from aerostrata.operators.constraints import ConstraintViolation, require_unique
from aerostrata.sources.tables import Field, TableSpec
from tests.builders import parse_ts, make_df, collect_sorted, rows_written

NOTES = TableSpec(
    "test",
    "notes",
    (
        Field("time", "timestamp_ntz"),
        Field("size", "int"),
        Field("text", "string", width=3, default="'new'"),
    ),
    key=("time",),
    time_column="time",
    checks={"size_range": "size BETWEEN 1 AND 9"},
)
JANUARY = parse_ts("2021-01-31 23:59")
FEBRUARY = parse_ts("2021-02-01")
MARCH = parse_ts("2021-03-01")
EXISTING_ROWS = [(JANUARY, 1, "jan"), (FEBRUARY, None, "feb")]


@pytest.fixture
def notes(spark):
    return lambda *rows: make_df(spark, NOTES.fields, rows)


@pytest.fixture(params=[True, False], ids=["by day", "by month"])
def table(request, spark, warehouse, notes):
    table = Warehouse(spark, warehouse.location, by_day=request.param).table(NOTES)
    table.append(notes(*EXISTING_ROWS))
    return table


def test_upsert_replaces_whole_rows_without_rewriting_other_partitions(table, notes):
    february_files = table.read([20210201]).inputFiles()
    table.upsert(
        notes((JANUARY, None, None), (MARCH, 3, "mar")), on_update={"size": lit(9)}
    )
    assert collect_sorted(table.read()) == [
        (JANUARY, 9, None),
        EXISTING_ROWS[1],
        (MARCH, 3, "mar"),
    ]
    assert table.read([20210201]).inputFiles() == february_files != []


@pytest.mark.parametrize(
    ("rule", "row"),
    [
        ("unique_key", (JANUARY, 2, "a")),
        ("time_not_null", (None, 2, "a")),
        ("size_range", (MARCH, 10, "a")),
        ("text_width", (MARCH, 2, "long")),
    ],
)
def test_constraint_violation_leaves_table_unchanged(table, notes, rule, row):
    with pytest.raises(ConstraintViolation) as exc_info:
        table.upsert(notes((JANUARY, 2, "a"), (FEBRUARY, 2, "b"), row))
    assert exc_info.value.rule == rule
    assert collect_sorted(table.read()) == EXISTING_ROWS


def test_failed_overwrite_leaves_table_unchanged(table):
    with pytest.raises(ConstraintViolation, match="unique_key"):
        table.overwrite(
            require_unique(table.read().union(table.read([20210131])), NOTES.key)
        )
    assert collect_sorted(table.read()) == EXISTING_ROWS


def test_upsert_rejects_rows_outside_given_days(table, notes):
    with pytest.raises(ConstraintViolation, match="within_given_days"):
        table.upsert(notes((parse_ts("2021-02-01 12:00"), 2, "a")), days=[20210131])
    assert collect_sorted(table.read()) == EXISTING_ROWS


def test_delete_keeps_rows_with_null_predicate_and_drops_emptied_partitions(
    table, notes
):
    table.replace_where(col("size") < 5, notes())
    assert collect_sorted(table.read()) == EXISTING_ROWS[1:]
    assert {day // 100 for day in table.days()} == {202102}


def test_defaults_fill_omitted_columns_but_not_nulls(notes):
    df = notes((MARCH, 1, None))
    assert collect_sorted(NOTES.conform(df), "text") == [(None,)]
    assert collect_sorted(NOTES.conform(df.drop("text")), "text") == [("new",)]
    with pytest.raises(ValueError, match="size"):
        NOTES.conform(df.drop("size"))


def test_recreate_empties_table_and_preserves_schema(spark, warehouse, table):
    table.recreate()
    reopened_df = Warehouse(
        spark, warehouse.location, f"{warehouse.database}_again"
    ).read(NOTES)
    assert reopened_df.isEmpty()
    assert reopened_df.dtypes == [
        ("time", "timestamp_ntz"),
        ("size", "int"),
        ("text", "string"),
    ]


def test_new_catalog_discovers_existing_rows(spark, warehouse, table):
    reopened = Warehouse(spark, warehouse.location, f"{warehouse.database}_again")
    assert collect_sorted(reopened.read(NOTES)) == EXISTING_ROWS
    assert spark.sql(f"SELECT * FROM {reopened.database}.notes").count() == 2


def test_overwriting_one_day_preserves_rest_of_month(table, notes):
    table.upsert(notes((parse_ts("2021-01-02"), 2, "a")))
    assert collect_sorted(table.read([20210102])) == [(parse_ts("2021-01-02"), 2, "a")]
    table.overwrite(notes(), [20210102])
    assert collect_sorted(table.read()) == EXISTING_ROWS


def test_upsert_preserves_rows_appended_by_another_catalog_after_open(
    spark, warehouse, table, notes
):
    external_row = (MARCH, 3, "b")
    Warehouse(spark, warehouse.location, f"{warehouse.database}_again").table(
        NOTES
    ).append(notes(external_row))
    table.upsert(notes((parse_ts("2021-03-01 12:00"), 4, "a")))
    assert collect_sorted(table.read()) == [
        *EXISTING_ROWS,
        external_row,
        (parse_ts("2021-03-01 12:00"), 4, "a"),
    ]
    assert spark.table(table.name).count() == 4


def test_reconcile_writes_only_changed_partitions(table, notes):
    with rows_written(table) as written:
        table.reconcile(table.read(), notes(*EXISTING_ROWS), deletable=lit(True))
    assert written == {}
    february_files = table.read([20210201]).inputFiles()
    table.reconcile(table.read(), notes((MARCH, 3, None)), deletable=col("size") < 5)
    assert collect_sorted(table.read()) == [EXISTING_ROWS[1], (MARCH, 3, None)]
    assert table.read([20210201]).inputFiles() == february_files


def test_rejects_database_owned_by_another_warehouse(spark, warehouse, tmp_path):
    assert (
        Warehouse(spark, warehouse.location, warehouse.database).location
        == warehouse.location
    )
    with pytest.raises(ValueError, match="belongs to"):
        Warehouse(spark, str(tmp_path / "elsewhere"), warehouse.database)


def test_rejects_table_directory_with_unrelated_files(spark, tmp_path):
    (tmp_path / "test" / "notes").mkdir(parents=True)
    (tmp_path / "test" / "notes" / "mine.txt").touch()
    with pytest.raises(ValueError, match="not part of the table"):
        Warehouse(spark, str(tmp_path)).table(NOTES)


def test_reports_partition_missing_after_interrupted_commit(spark, warehouse, table):
    (partition_dir,) = Path(table.location.removeprefix("file:")).glob("part_*=202101*")
    staging_dir = partition_dir.with_name(".spark-staging-1")
    staging_dir.mkdir()
    (staging_dir / "_SUCCESS").touch()
    staged_partition = partition_dir.rename(staging_dir / partition_dir.name)
    with pytest.raises(RuntimeError, match="move .*=202101"):
        Warehouse(spark, warehouse.location).table(NOTES)
    staged_partition.rename(partition_dir)
    assert (
        collect_sorted(Warehouse(spark, warehouse.location).read(NOTES))
        == EXISTING_ROWS
    )
