"""Small synthetic input tables that cover edge cases. Malformed text is intentional.

Low-cardinality keys and load timestamps make ties, corrections and format variants common. Dates cluster around
month ends and US daylight saving transitions, with a few outliers in the distant past and future.
"""

from __future__ import annotations

import math
from datetime import timedelta
from pathlib import Path
from random import Random

import pyarrow.parquet as pq

from aerostrata.schema import CONTRIBUTORS, FLIGHT_KEY, ID_FLIGHTS
from aerostrata.sources.csv import FLIGHT_FEED, WEATHER_FEED, Feed
from tests.builders import (
    AIRPORT_SCHEMA,
    AIRPORTS,
    ARCHIVE_SCHEMA,
    RAW_FLIGHT_FIELDS,
    RAW_OBSERVATION_FIELDS,
    SHARED_FACT_FIELDS,
    make_arrow_table,
    parse_ts,
    make_fact,
)

_DAYS = [
    parse_ts(day)
    for day in (
        "2023-11-05",
        "2023-12-31",
        "2024-01-01",
        "2024-02-29",
        "2024-03-01",
        "2024-03-10",
    )
]
_OUTLIER_DAYS = [parse_ts("1901-06-30"), parse_ts("2999-12-31")]
_LOAD_TIMESTAMPS = [
    parse_ts(timestamp)
    for timestamp in (
        "2024-01-02 03:00:00.000001",
        "2024-02-14 23:59:59.999999",
        "2024-02-15",
        "2024-03-10 02:30",
        "2024-04-01",
        "2024-04-15",
        "2024-07-01",
    )
]
_AIRPORT_LOOKUP = [
    *AIRPORTS,
    (4, "SFO", None),
    (5, None, "KXXX"),
    (6, "DEN ", "KDEN"),
    (8, "BOS", "KBOS"),
    (9, None, None),
]
# LNK has only its old key, DEN has no station, ORD and BOS have swapped stations, SFO is missing and "lnk" is later deleted.
_PREVIOUS_AIRPORT_LOOKUP = [
    (1, "LNK", "KLNK"),
    (2, "ORD", "KBOS"),
    (3, "DEN", None),
    (8, "BOS", "KORD"),
    (10, "lnk", "klnk"),
]
_AIRPORT_CODES = [
    "LNK",
    "LNK",
    "LNK",
    "ORD",
    "ORD",
    "BOS",
    "BOS",
    "DEN",
    "SFO",
    "lnk",
    "",
]
_STATIONS = ["LNK", "LNK", "KLNK", "KORD", "KBOS", "KDEN", "KXXX", "klnk", ""]
_BAD_DATES = [
    "2/30/2024",
    "1/1/24",
    " 1/1/2024",
    "1/1/2024\n",
    "1/1/2024\t0:00",
    "١/١/٢٠٢٤",
    "",
    "0/1/2024",
]
_HHMM_TIMES = [
    "0",
    "0000",
    "2400",
    "30",
    "0130",
    "130",
    "0230",
    "300",
    "0500",
    "0930",
    "1230",
    "1700",
    "2330",
    "2359",
]
_BAD_HHMM_TIMES = ["2401", "0060", "-1", "+930", "", "00000", "930\n", "９３０"]
_WEATHER_DESCRIPTIONS = [
    None,
    None,
    None,
    "",
    "Light SNOW",
    "rain, Mist",
    "thunderstorm,,snow ",
    "drainage",
    "FOG\t",
    "Гроза, É",
]


def _random_flight(rng: Random) -> dict:
    choice = rng.choice
    day = choice(_DAYS * 12 + _OUTLIER_DAYS)
    date = choice([f"{day.month}/{day.day}/{day.year}", f"{day:%m/%d/%Y}"])
    date += choice(["", "", " 12:00:00 AM", " 2:30", "  1:00"])
    return {
        "year": choice([day.year] * 9 + [24]),
        "quarter": choice([1, 1, 4] * 20 + [0]),
        "month": choice([day.month] * 60 + [13]),
        "flight_date": date if rng.random() < 0.96 else choice(_BAD_DATES),
        "reporting_airline": choice(["Q1", "Q1", "q1", "Ｚ", "𝒬", ""]),
        "tail_number": choice(
            [
                "Q1",
                "Q1",
                "Q1",
                "Q2",
                "Q3",
                "q2",
                "𝒬" * 10,
                "",
                "UNKNOWN",
                None,
                "Q234567890X",
            ]
        ),
        "flight_number": choice([9, 10, 2**40]),
        "origin": choice(_AIRPORT_CODES),
        "dest": choice(_AIRPORT_CODES),
        "dep_delay_minutes": choice(
            [None, 0, 0, -0.5, -90, 14.49, 14.5, 15, 30, 60, 61.5, 240, 9999.99]
        ),
        "cancelled": choice([0] * 12 + [1, 0.49, 0.5, -0.5]),
        "cancellation_code": choice([None] * 40 + list("AABBCD") + ["", "b"]),
        "dep_time": choice([None, "1000"]),
        "air_time": choice([None, 0, -5, 45, 45, 45, 45, 45.01, 46, 47.5, 75, 999.99]),
        "crs_dep_time": (
            choice(_HHMM_TIMES) if rng.random() < 0.96 else choice(_BAD_HHMM_TIMES)
        ),
        "distance": choice([0, 466.25]),
        "weather_delay": choice([None, 0, -1, 12.25]),
        "loaded_ts": choice(_LOAD_TIMESTAMPS),
    }


def _random_observation(rng: Random) -> dict:
    choice = rng.choice
    offset = timedelta(
        minutes=30 * rng.randrange(48), seconds=choice([0, 0, 0, 1, 59.5, -0.000001])
    )
    return {
        "icao_code": choice(_STATIONS),
        "local_datetime": choice(_DAYS[1:] * 30 + _DAYS[:1] + _OUTLIER_DAYS) + offset,
        "t_air_temperature": choice([-99.9, -10.5, -0.4, 0, 0.5, 14.5, 15, 15.1, 30.1]),
        "p0_sea_lvl": choice([None, 760, 760, 760]),
        "u_humidity": choice([None, -1, 50, 100]),
        "ff_wind_speed": choice([None, 0, 5, 6, 9, 10, 12]),
        "ff10_max_gust_value": choice([None, None, None, 14, 15]),
        "ww_present": choice(_WEATHER_DESCRIPTIONS),
        "ww_recent": choice(_WEATHER_DESCRIPTIONS[:6]),
        "c_total_clouds": choice([None, 'Few; "low"']),
        "vv_horizontal_visibility": choice([None, 0.3, 16]),
        "loaded_ts": choice(_LOAD_TIMESTAMPS),
    }


def _to_csv_line(row: dict, feed: Feed) -> str:
    def format_value(value: object) -> str:
        if isinstance(value, str):
            return '"' + value.replace('"', '""') + '"'
        return (
            ""
            if value is None
            else f"{value:%d.%m.%Y %H:%M:%S}" if hasattr(value, "year") else str(value)
        )

    return feed.delimiter.join(format_value(row.get(name)) for name in feed.columns)


def _build_archive(rng: Random, rows: list[dict], feed: Feed) -> list[dict]:
    """Build archived lines for 20 CSV files. The first five are each corrupted differently, and another has no header."""
    corruptions = [
        lambda line: "",
        lambda line: line + feed.delimiter,
        lambda line: '"' + line,
        lambda line: " " + line,
        lambda line: line[line.index(feed.delimiter) :],
    ]
    records = []
    for file_index in range(20):
        lines = ["header", *[_to_csv_line(row, feed) for row in rows[file_index::20]]]
        if file_index < len(corruptions):
            lines[-1] = corruptions[file_index](lines[-1])
        station, delivered_ts = rng.choice([None, *_STATIONS]), rng.choice(
            _LOAD_TIMESTAMPS
        )
        records += [
            {
                "file_name": (
                    ["", "_a b/ü%+.csv", "x" * 300][file_index - 5]
                    if 5 <= file_index < 8
                    else f"{file_index}.csv"
                ),
                "line_no": position * position,
                "station": rng.choice([station, None]),
                "delivered_ts": rng.choice([delivered_ts, _LOAD_TIMESTAMPS[0]]),
                "line_text": text,
            }
            for position, text in enumerate(lines, start=1)
            if (file_index, position) != (9, 1)
        ]
    return records


def _random_shared_facts(rng: Random) -> list[dict]:
    choice = rng.choice
    return [
        make_fact(
            airport_origin_dk=origin,
            airport_destination_dk=destination,
            flight_scheduled_ts=day,
            flight_number=flight_number,
            flight_actual_time=choice(
                [None, day, day + timedelta(minutes=3), day - timedelta(minutes=3)]
            ),
            dep_delay_min=choice([None, 0.0, -0.4, 2.5, -2.5, math.nan, math.inf]),
            weather_type_dk=choice([None, "010100", "010100\n", "01010", "010102"]),
            author=choice([None, "2", "02", "3", "99"]),
            loaded_ts=choice([None, *_LOAD_TIMESTAMPS[:2]]),
        )
        for origin in (1, 7, 5, 77)
        for destination in (1, 2, 7, 9)
        for day in _DAYS
        for flight_number in ("9", "09")
    ]


def write_edge_case_tables(output_dir: Path, seed: int = 1) -> str:
    """Write all input tables to ``output_dir`` as Parquet and return its path."""
    rng = Random(seed)
    flights = [_random_flight(rng) for _ in range(2000)]
    flights_to_correct = rng.choices(flights[:600], k=1200)
    flights += [
        _random_flight(rng) | {name: row[name] for name in FLIGHT_KEY}
        for row in flights_to_correct
    ]
    flights += flights[:50]
    weather = [_random_observation(rng) for _ in range(900)]
    weather += weather[:20]
    key_map = [
        {
            **row,
            "dwh_id": 2**33 + 3 * index,
            "system_n": rng.choice(["flights", "flights", "Flights"]),
        }
        for index, row in enumerate(flights[::7])
    ]
    tables = {
        "src_flights": make_arrow_table(RAW_FLIGHT_FIELDS, flights),
        "src_weather": make_arrow_table(RAW_OBSERVATION_FIELDS, weather),
        "airports": make_arrow_table(AIRPORT_SCHEMA, _AIRPORT_LOOKUP),
        "airports_earlier": make_arrow_table(AIRPORT_SCHEMA, _PREVIOUS_AIRPORT_LOOKUP),
        "flight_csv_lines": make_arrow_table(
            ARCHIVE_SCHEMA, _build_archive(rng, flights, FLIGHT_FEED)
        ).drop_columns("station"),
        "weather_csv_lines": make_arrow_table(
            ARCHIVE_SCHEMA, _build_archive(rng, weather, WEATHER_FEED)
        ),
        "flight_key_map": make_arrow_table(ID_FLIGHTS.fields, key_map).drop_columns(
            "scheduled_ts"
        ),
        "shared_departures": make_arrow_table(
            SHARED_FACT_FIELDS, _random_shared_facts(rng)
        ),
        "contributors": make_arrow_table(
            CONTRIBUTORS.fields, [(3, "a"), (3, "a"), (None, "b"), (2, None)]
        ),
    }
    for name, table in tables.items():
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)
