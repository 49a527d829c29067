"""Incremental loads must produce the same warehouse state as a full load, however the raw logs are batched."""

import pyarrow.parquet as pq
import pytest

from aerostrata import schema
from aerostrata.audits import queries as audits
from aerostrata.jobs import queries as jobs
from aerostrata.jobs.detail import rebuild_detail_layer
from aerostrata.jobs.mart import delete_withdrawn_facts, load_mart
from aerostrata.jobs.runner import refresh_all
from aerostrata.jobs.sql import EXPORTED_HISTORY
from aerostrata.networks import queries as networks
from aerostrata.plans.sql import FACTS
from aerostrata.reports import queries as reports
from tests.builders import parse_ts
from tests.comparison import connect


@pytest.mark.parametrize(
    ("query", "rows"),
    [
        (jobs.load_window_multi, 4),
        (audits.constraint_report, 10),
        (reports.temperature_wind_cube, 0),
        (networks.fewest_legs_between_airports, 0),
    ],
)
def test_empty_input(spark, awkward_tables, tmp_path, query, rows):
    for name in (
        "src_flights",
        "src_weather",
        "airports",
        "flight_csv_lines",
        "weather_csv_lines",
    ):
        pq.write_table(
            pq.read_schema(f"{awkward_tables}/{name}.parquet").empty_table(),
            tmp_path / f"{name}.parquet",
        )
    assert query(spark, str(tmp_path)).count() == rows
