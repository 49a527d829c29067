"""Reference implementation of the layers in DuckDB SQL, used by the tests to verify the Spark results.

Each function takes its source tables or parenthesised subqueries as arguments, so a layer can be computed
from either the full raw log or a subset.
"""

from __future__ import annotations

FLIGHT_KEY = "flight_date, flight_number, origin, dest, crs_dep_time"
DETAIL_KEY = (
    "flight_dep_scheduled_ts, flight_number_reporting_airline, origin_code, dest_code"
)
FACT_KEY = (
    "flight_scheduled_ts, flight_number, airport_origin_dk, airport_destination_dk"
)
OPEN_END = "TIMESTAMP '3000-01-01'"

NEWEST_FLIGHT_FIRST = """
    loaded_ts DESC, year DESC, quarter DESC, month DESC, flight_date DESC, reporting_airline DESC,
    tail_number DESC NULLS LAST, dep_delay_minutes DESC NULLS LAST, cancelled DESC,
    cancellation_code DESC NULLS LAST, dep_time DESC NULLS LAST, air_time DESC NULLS LAST, crs_dep_time DESC,
    distance DESC, weather_delay DESC NULLS LAST
"""
NEWEST_OBSERVATION_FIRST = """
    loaded_ts DESC, icao_code DESC, t_air_temperature DESC, p0_sea_lvl DESC NULLS LAST,
    p_station_lvl DESC NULLS LAST, u_humidity DESC NULLS LAST, dd_wind_direction DESC NULLS LAST,
    ff_wind_speed DESC NULLS LAST, ff10_max_gust_value DESC NULLS LAST, ww_present DESC NULLS LAST,
    ww_recent DESC NULLS LAST, c_total_clouds DESC NULLS LAST, vv_horizontal_visibility DESC NULLS LAST,
    td_temperature_dewpoint DESC NULLS LAST
"""
IS_VALID_FLIGHT = """(
    month BETWEEN 1 AND 12 AND quarter BETWEEN 1 AND 4
    AND (cancellation_code IS NULL OR cancellation_code IN ('A', 'B', 'C', 'D'))
)"""
IS_USABLE_FLIGHT = "(tail_number IS NOT NULL AND length(tail_number) <= 10 AND scheduled_ts IS NOT NULL)"
STATION = "CASE icao_code WHEN 'LNK' THEN 'KLNK' ELSE icao_code END"


def scheduled_flights(raw: str) -> str:
    """Return SQL that adds ``scheduled_date``, ``clock`` (minute of day) and ``scheduled_ts`` to flight rows."""
    return f"""
    SELECT * EXCLUDE (hhmm), scheduled_date + to_minutes(clock) AS scheduled_ts
    FROM (
        SELECT *, CASE WHEN hhmm <= '2400' AND hhmm[3:4] < '60' THEN hhmm[1:2]::INT * 60 + hhmm[3:4]::INT END AS clock
        FROM (
            SELECT *,
                   CASE WHEN regexp_full_match(split_part(flight_date, ' ', 1), '[0-9][0-9]?/[0-9][0-9]?/[0-9]{{4}}')
                        THEN try_strptime(split_part(flight_date, ' ', 1), '%m/%d/%Y')::DATE END AS scheduled_date,
                   CASE WHEN regexp_full_match(crs_dep_time, '[0-9]{{1,4}}') THEN lpad(crs_dep_time, 4, '0') END AS hhmm
            FROM {raw}
        )
    )"""


def staged_flights(raw: str) -> str:
    """Return SQL for the latest valid row per flight key, with its raw ``loaded_ts``."""
    return f"""
    SELECT * FROM {raw} WHERE {IS_VALID_FLIGHT}
    QUALIFY row_number() OVER (PARTITION BY {FLIGHT_KEY} ORDER BY {NEWEST_FLIGHT_FIRST}) = 1"""


def staged_weather(raw: str) -> str:
    """Return SQL for the latest row per station and time, with its raw ``loaded_ts``."""
    return f"""
    SELECT * FROM {raw}
    QUALIFY row_number() OVER (PARTITION BY icao_code, local_datetime ORDER BY {NEWEST_OBSERVATION_FIRST}) = 1"""


def flights_with_loaded_ts(raw: str) -> str:
    """Return SQL for the detail flights, each with the ``loaded_ts`` of its raw row."""
    return f"""
    SELECT year, quarter, month, scheduled_date AS flight_scheduled_date, actual_ts::DATE AS flight_actual_date,
           scheduled_ts AS flight_dep_scheduled_ts, actual_ts AS flight_dep_actual_ts,
           reporting_airline AS report_airline, tail_number,
           flight_number::VARCHAR AS flight_number_reporting_airline,
           o.current_dk AS airport_origin_dk, origin AS origin_code, d.current_dk AS airport_dest_dk, dest AS dest_code,
           dep_delay_minutes::DOUBLE AS dep_delay_minutes, round(cancelled)::INT AS cancelled, cancellation_code,
           weather_delay::DOUBLE AS weather_delay, air_time::DOUBLE AS air_time, distance::DOUBLE AS distance, loaded_ts
    FROM (
        SELECT *, scheduled_ts + to_minutes(round(dep_delay_minutes)::INT) AS actual_ts
        FROM ({scheduled_flights(f"({staged_flights(raw)})")})
        WHERE {IS_USABLE_FLIGHT}
        QUALIFY row_number() OVER (
            PARTITION BY scheduled_ts, flight_number, origin, dest ORDER BY {NEWEST_FLIGHT_FIRST}) = 1
    )
    LEFT JOIN (SELECT iata_code, max(airport_dk) AS current_dk FROM airports GROUP BY 1) o ON o.iata_code = origin
    LEFT JOIN (SELECT iata_code, max(airport_dk) AS current_dk FROM airports GROUP BY 1) d ON d.iata_code = dest"""


def detail_flights(raw: str) -> str:
    """Return SQL for the detail flights."""
    return f"SELECT * EXCLUDE (loaded_ts) FROM ({flights_with_loaded_ts(raw)})"


def classify_observations(observations: str) -> str:
    """Return SQL that adds weather flags, the weather type and the mart's measures to observations."""
    return f"""
    SELECT * EXCLUDE (said), concat(cold, rain, snow, thunderstorm, drizzle, fog_mist) AS weather_type_dk,
           round(t_air_temperature)::INT AS t, ff10_max_gust_value AS max_gws, ff_wind_speed AS w_speed,
           local_datetime AS date_start
    FROM (
        SELECT *, (t_air_temperature < 0)::SMALLINT AS cold, contains(said, 'rain')::SMALLINT AS rain,
               contains(said, 'snow')::SMALLINT AS snow, contains(said, 'thunderstorm')::SMALLINT AS thunderstorm,
               contains(said, 'drizzle')::SMALLINT AS drizzle, regexp_matches(said, 'fog|mist')::SMALLINT AS fog_mist
        FROM (SELECT *, lower(concat(ww_present, '|', ww_recent)) AS said FROM {observations})
    )"""


def observations_with_airport(observations: str) -> str:
    """Return SQL that adds ``airport_dk`` to observations, dropping unmatched stations."""
    return f"""
    SELECT * EXCLUDE (listed) FROM {observations}
    JOIN (SELECT icao_code AS listed, max(airport_dk) AS airport_dk FROM airports GROUP BY 1) ON listed = {STATION}"""


def weather_history(raw: str) -> str:
    """Return SQL for the weather validity intervals, each with its source observation."""
    deduped = f"""(
        SELECT * FROM ({observations_with_airport(f"({staged_weather(raw)})")})
        QUALIFY row_number() OVER (PARTITION BY airport_dk, local_datetime ORDER BY {NEWEST_OBSERVATION_FIRST}) = 1
    )"""
    return f"""
    SELECT *, lead(date_start, 1, {OPEN_END}) OVER (PARTITION BY airport_dk ORDER BY date_start) AS date_end
    FROM ({classify_observations(deduped)})"""


def facts(flights: str, history: str) -> str:
    """Return SQL that builds the mart with an as-of join of detail flights to the weather history."""
    return f"""
    SELECT airport_origin_dk, airport_dest_dk AS airport_destination_dk, weather_type_dk,
           flight_dep_scheduled_ts AS flight_scheduled_ts, flight_dep_actual_ts AS flight_actual_time,
           flight_number_reporting_airline AS flight_number, distance, tail_number, report_airline AS airline,
           dep_delay_minutes AS dep_delay_min, cancelled, cancellation_code, t, max_gws, w_speed, air_time,
           '2' AS author
    FROM ({flights})
    ASOF JOIN ({history}) ON airport_dk = airport_origin_dk AND flight_dep_scheduled_ts >= date_start
    WHERE airport_dest_dk IS NOT NULL AND flight_dep_scheduled_ts < date_end"""


def validity_join_condition(alias: str, airport_key: str, time: str) -> str:
    """Return the join condition matching an airport and time to a validity interval in the history table ``alias``."""
    return f"{alias}.airport_dk = {airport_key} AND {alias}.date_start <= {time} AND {time} < {alias}.date_end"


SCHEDULED_ROWS = scheduled_flights("src_flights")
STAGED_FLIGHTS = staged_flights("src_flights")
STAGED_WEATHER = staged_weather("src_weather")
DETAIL_FLIGHTS = detail_flights("src_flights")
WEATHER_HISTORY = weather_history("src_weather")
FACTS = facts(DETAIL_FLIGHTS, WEATHER_HISTORY)
FACTS_WITH_KNOWN_DELAY = (
    f"SELECT * FROM ({FACTS}) WHERE cancelled = 0 AND dep_delay_min IS NOT NULL"
)
ARRIVAL = "CASE WHEN air_time > 0 THEN flight_dep_actual_ts + to_minutes(ceil(air_time)::INT) END"
