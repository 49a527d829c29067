"""DuckDB reference queries for tests: the expected output of each stream once all input has been processed."""

from __future__ import annotations

from aerostrata.plans import sql as layers
from aerostrata.plans.sql import (
    IS_USABLE_FLIGHT,
    NEWEST_OBSERVATION_FIRST,
    SCHEDULED_ROWS,
    STATION,
    WEATHER_HISTORY,
)
from aerostrata.sources.csv import FLIGHT_FEED
from aerostrata.sources.sql import FLIGHT_LINES

VALID_FLIGHT_LINES = f"""
SELECT {", ".join(FLIGHT_FEED.columns)}, loaded_ts, file_name FROM ({FLIGHT_LINES}) WHERE fault IS NULL
"""

_USABLE_ROWS = f"(SELECT * EXCLUDE (scheduled_date, clock, scheduled_ts) FROM ({SCHEDULED_ROWS}) WHERE {IS_USABLE_FLIGHT})"
FACTS_OF_USABLE_ROWS = layers.facts(
    layers.detail_flights(_USABLE_ROWS), WEATHER_HISTORY
)

HOURLY_DEPARTURES = f"""
SELECT origin, date_trunc('hour', scheduled_ts) AS window_start,
       count(DISTINCT row(scheduled_ts, flight_number, dest)) AS departures
FROM ({SCHEDULED_ROWS}) WHERE scheduled_ts IS NOT NULL
GROUP BY ALL
"""

DISRUPTION_SESSIONS = f"""
WITH disrupted AS (
    SELECT DISTINCT scheduled_ts, flight_number, origin, dest FROM ({SCHEDULED_ROWS})
    WHERE scheduled_ts IS NOT NULL AND (cancelled >= 0.5 OR dep_delay_minutes >= 60)
), spaced AS (
    SELECT *, date_diff('minute', lag(scheduled_ts) OVER in_order, scheduled_ts) AS gap
    FROM disrupted WINDOW in_order AS (PARTITION BY origin ORDER BY scheduled_ts)
)
SELECT origin, min(scheduled_ts) AS session_start, max(scheduled_ts) AS session_last, count(*) AS disrupted
FROM (SELECT *, count(*) FILTER (gap > 120) OVER (PARTITION BY origin ORDER BY scheduled_ts) AS episode FROM spaced)
GROUP BY origin, episode
"""

WIND_ALERTS = """
SELECT icao_code, date_trunc('hour', local_datetime) - to_hours(back) AS window_start, max(ff_wind_speed) AS peak_wind,
       max(ff10_max_gust_value) AS peak_gust, min(t_air_temperature) AS min_temperature
FROM (SELECT *, unnest([0, 1, 2]) AS back FROM src_weather)
GROUP BY ALL
HAVING peak_wind >= 10 OR peak_gust >= 15
"""

CURRENT_WEATHER = f"""
SELECT {STATION} AS station, local_datetime AS observed_ts, weather_type_dk, t, max_gws, w_speed
FROM ({layers.classify_observations("src_weather")})
QUALIFY row_number() OVER (PARTITION BY station ORDER BY local_datetime DESC, {NEWEST_OBSERVATION_FIRST}) = 1
"""
