"""Tests that large loads shuffle only rows with duplicate keys and give the same results as small loads."""

import re

import pytest

from aerostrata import schema
from aerostrata.jobs import queries as jobs
from aerostrata.jobs import sql as jobs_sql
from aerostrata.jobs.runner import refresh_flights
from aerostrata.operators import dedup, repeats
from aerostrata.operators.constraints import ConstraintViolation
from aerostrata.scratch import materialize
from aerostrata.session import writing_unsorted
from aerostrata.sources import tables
from tests.builders import make_fact, make_df
from tests.comparison import assert_matches_sql


@pytest.fixture(autouse=True)
def everything_is_large(monkeypatch):
    monkeypatch.setattr(repeats, "WORTH_SIFTING_BYTES", 0)
    monkeypatch.setattr(dedup, "SMALL_INPUT_BYTES", 0)
    monkeypatch.setattr(tables, "_BULK_KEY_BYTES", 0)


def test_unique_keys_skip_shuffle_and_bitmap_is_broadcast_once(spark, capsys):
    df = materialize(
        spark.range(20_000).selectExpr(
            "IF(id < 200, nullif(id % 100, 0), id) AS key", "id"
        )
    )
    shuffled_counts = []

    def keep_latest(candidates_df):
        shuffled_counts.append(candidates_df.count())
        return dedup.latest_per_key(candidates_df, ["key"], ["id"])

    deduplicated_df = repeats.resolve_duplicates(df, ["key"], keep_latest)
    assert sorted(row.id for row in deduplicated_df.collect()) == list(
        range(100, 20_000)
    )
    assert 200 <= shuffled_counts[0] < 400
    deduplicated_df.explain()
    assert (
        len(
            re.findall(
                "- BroadcastExchange",
                capsys.readouterr().out.partition("Initial Plan")[0],
            )
        )
        == 1
    )


def test_unsorted_writes_restore_session_config(spark):
    session = spark.newSession()
    conf_key = "spark.sql.maxConcurrentOutputFileWriters"
    with writing_unsorted(session, 4):
        with writing_unsorted(session, 4):
            pass
        assert session.conf.get(conf_key) == "5"
    assert session.conf.get(conf_key) == "0"
    session.conf.set(conf_key, "2")
    with writing_unsorted(session, 4):
        assert session.conf.get(conf_key) == "2"
    assert session.conf.get(conf_key) == "2"


def test_large_load_staging_matches_reference_sql(spark, awkward_tables):
    staged_df = jobs.job_staging_flights(spark, awkward_tables)
    assert_matches_sql(staged_df, jobs_sql.FLIGHTS_STAGED_IN_TWO_RUNS, awkward_tables)


def test_large_upsert_rejects_duplicate_source_keys(spark, warehouse):
    mart = warehouse.table(schema.FACT_DEPARTURE)
    with pytest.raises(ConstraintViolation, match="unique_key"):
        mart.upsert(
            make_df(
                spark,
                mart.spec.fields,
                [make_fact(), make_fact(airline="Q2"), make_fact(flight_number="7")],
            )
        )


def test_mart_upsert_from_large_raw_logs_matches_reference_sql(spark, awkward_tables):
    assert_matches_sql(
        jobs.shared_mart_upsert(spark, awkward_tables),
        jobs_sql.UPSERTED_SHARED_MART,
        awkward_tables,
    )
