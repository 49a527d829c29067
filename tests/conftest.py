"""Fixtures shared by all tests."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from datetime import datetime
from itertools import count
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from aerostrata.functions.times import DAY
from aerostrata.jobs.warehouse import Warehouse
from aerostrata.session import build_session
from tests.awkward_tables import write_edge_case_tables
from tests.builders import (
    AIRPORT_SCHEMA,
    AIRPORTS,
    RAW_FLIGHT_FIELDS,
    RAW_OBSERVATION_FIELDS,
    parse_ts,
    make_df,
)
from tests.comparison import assert_matches_sql


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    """Create a Spark session in a time zone with daylight saving. Results must not depend on the time zone."""
    session = build_session("aerostrata-tests", local_cores=8)
    session.conf.set("spark.sql.session.timeZone", "America/Chicago")
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_root() -> str:
    """Return the root directory of the sample data for all scale factors, or skip if it is not configured."""
    return os.environ.get("TEST_DATA_DIR") or pytest.skip("TEST_DATA_DIR is not set")


@pytest.fixture(scope="session")
def sample_tables(sample_root: str) -> str:
    """Return a directory with four months of realistic input data."""
    return f"{sample_root}/sf0.01"


@pytest.fixture(scope="session")
def awkward_tables(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a directory of small input tables that cover edge cases."""
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="module")
def comparisons(
    request: pytest.FixtureRequest, spark: SparkSession
) -> Iterator[dict[tuple, Future]]:
    """Yield a future for each selected case in the module, keyed by ``query``, ``sql`` and ``tables`` fixture name.

    Cases run concurrently because a single small query leaves most cores idle.
    """

    def compare(query, sql: str, input_dir: str) -> None:
        assert_matches_sql(query(spark, input_dir), sql, input_dir)

    cases = [
        tuple(item.callspec.params[name] for name in ("query", "sql", "tables"))
        for item in request.session.items
        if item.module is request.module and "comparisons" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(5)

    def submit(query, sql: str, fixture_name: str) -> Future:
        try:
            return pool.submit(
                compare, query, sql, request.getfixturevalue(fixture_name)
            )
        except pytest.skip.Exception as exc:
            return pool.submit(pytest.skip, exc.msg)

    yield {case: submit(*case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path: Path) -> Warehouse:
    """Create an empty catalog-backed warehouse, partitioned by day."""
    return Warehouse(spark, str(tmp_path / "ware house"))


@pytest.fixture
def airports(spark: SparkSession) -> DataFrame:
    """Return an airport lookup table in which LNK has a second entry with key 7."""
    return make_df(spark, AIRPORT_SCHEMA, AIRPORTS)


@pytest.fixture
def clock() -> Callable[[], datetime]:
    """Return a fake clock that advances one day per call."""
    days = count()
    return lambda: parse_ts("2022-01-01") + next(days) * DAY


@pytest.fixture
def flight_log(spark: SparkSession) -> Callable[..., DataFrame]:
    """Return a factory that builds a raw flight DataFrame from rows."""
    return lambda *rows: make_df(spark, RAW_FLIGHT_FIELDS, rows)


@pytest.fixture
def weather_log(spark: SparkSession) -> Callable[..., DataFrame]:
    """Return a factory that builds a raw weather DataFrame from rows."""
    return lambda *rows: make_df(spark, RAW_OBSERVATION_FIELDS, rows)
