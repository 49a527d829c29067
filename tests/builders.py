"""Test data builders. All flights, aircraft and observations are synthetic."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from aerostrata.schema import FACT_FIELDS, FLIGHT_FIELDS, LOADED_TS, WEATHER_FIELDS
from aerostrata.sources.csv import Feed
from aerostrata.sources.tables import Field, Table

RAW_FLIGHT_FIELDS = (*FLIGHT_FIELDS, LOADED_TS)
RAW_OBSERVATION_FIELDS = (*WEATHER_FIELDS, LOADED_TS)
SHARED_FACT_FIELDS = (*FACT_FIELDS, LOADED_TS)
ARCHIVE_SCHEMA = "file_name string, line_no bigint, station string, delivered_ts timestamp_ntz, line_text string"
AIRPORT_SCHEMA = "airport_dk bigint, iata_code string, icao_code string"
AIRPORTS = [
    (1, "LNK", "KLNK"),
    (7, "LNK", "KLNK"),
    (2, "ORD", "KORD"),
    (3, "DEN", "KDEN"),
]

_ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}


def parse_ts(text: str) -> datetime:
    """Parse an ISO 8601 timestamp."""
    return datetime.fromisoformat(text)


def make_flight(**overrides: object) -> dict:
    """Build a valid raw flight record from LNK to ORD."""
    return {
        "year": 2021,
        "quarter": 1,
        "month": 1,
        "flight_date": "01/05/2021 00:00:00",
        "reporting_airline": "Q1",
        "tail_number": "Q100",
        "flight_number": 101,
        "origin": "LNK",
        "dest": "ORD",
        "dep_delay_minutes": 0,
        "cancelled": 0,
        "air_time": 60,
        "crs_dep_time": "1000",
        "distance": 466,
        "loaded_ts": "2021-02-01",
        **overrides,
    }


def make_observation(
    local_datetime: str | datetime, temperature: float = 5, **overrides: object
) -> dict:
    """Build a raw weather observation for the default station."""
    return {
        "icao_code": "LNK",
        "local_datetime": local_datetime,
        "t_air_temperature": temperature,
        "loaded_ts": "2021-02-01",
        **overrides,
    }


def make_fact(**overrides: object) -> dict:
    """Build a mart fact row for a flight from LNK to ORD."""
    return {
        "airport_origin_dk": 7,
        "airport_destination_dk": 2,
        "weather_type_dk": "000000",
        "flight_scheduled_ts": "2021-01-05 10:00",
        "flight_number": "101",
        "airline": "Q1",
        "dep_delay_min": 0.0,
        "cancelled": 0,
        "author": "2",
        "loaded_ts": "2021-02-01",
        **overrides,
    }


def _to_arrow_array(values: Iterable[object], spark_type: str) -> pa.Array:
    if spark_type.startswith("decimal"):
        precision, scale = map(int, spark_type[len("decimal(") : -1].split(","))
        return pa.array(
            [None if v is None else Decimal(str(v)) for v in values],
            pa.decimal128(precision, scale),
        )
    if spark_type == "timestamp_ntz":
        values = [
            parse_ts(value) if isinstance(value, str) else value for value in values
        ]
    return pa.array(values, _ARROW_TYPES[spark_type])


def _parse_fields(schema: Sequence[Field] | str) -> Sequence[Field]:
    return (
        [Field(*column.split()) for column in schema.split(", ")]
        if isinstance(schema, str)
        else schema
    )


def make_arrow_table(
    schema: Sequence[Field] | str, rows: Iterable[dict | tuple]
) -> pa.Table:
    """Build an Arrow table from tuples or dicts. Dicts may omit columns, and timestamps may be ISO strings."""
    schema = _parse_fields(schema)
    names = [field.name for field in schema]
    records = [
        row if isinstance(row, dict) else dict(zip(names, row, strict=True))
        for row in rows
    ]
    return pa.table(
        {
            field.name: _to_arrow_array(
                [r.get(field.name) for r in records], field.type
            )
            for field in schema
        }
    )


def make_df(
    spark: SparkSession, schema: Sequence[Field] | str, rows: Iterable[dict | tuple]
) -> DataFrame:
    """Build a DataFrame from rows using :func:`make_arrow_table`."""
    ddl = ", ".join(f"{field.name} {field.type}" for field in _parse_fields(schema))
    return spark.createDataFrame(make_arrow_table(schema, rows), ddl)


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with nulls first."""
    rows = [tuple(row) for row in df.select(*(columns or df.columns)).collect()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def write_csv(
    path: Path, feed: Feed, rows: Iterable[dict | str], line_terminator: str = "\n"
) -> str:
    """Write a CSV file in the feed's format. String rows are written verbatim."""
    lines = [feed.delimiter.join(feed.columns)]
    for row in rows:
        values = (
            [row] if isinstance(row, str) else [row.get(name) for name in feed.columns]
        )
        lines.append(
            feed.delimiter.join("" if value is None else str(value) for value in values)
        )
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("".join(line + line_terminator for line in lines).encode())
    return str(path)


@contextmanager
def rows_written(*tables: Table) -> Iterator[dict[str, Counter]]:
    """Yield a dict, populated on exit, of per-partition row counts in the new files of each changed table."""

    def list_files(table: Table) -> set[Path]:
        return set(Path(table.location.removeprefix("file:")).glob("*/*.parquet"))

    files_before = [list_files(table) for table in tables]
    counts_by_table = {}
    yield counts_by_table
    for table, old_files in zip(tables, files_before):
        for file in old_files ^ list_files(table):
            counts = counts_by_table.setdefault(table.spec.name, Counter())
            counts[int(file.parent.name.partition("=")[2])] += (
                0 if file in old_files else pq.read_metadata(file).num_rows
            )
