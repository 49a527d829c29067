"""The audits stated in plain DuckDB SQL, for the tests to compare with."""

from __future__ import annotations

from aerostrata.audits.weather import MEASURES
from aerostrata.jobs.sql import CURRENT_AIRPORT_KEYS
from aerostrata.plans.sql import (
    DETAIL_FLIGHTS,
    DETAIL_KEY,
    FACTS,
    FLIGHT_KEY,
    IS_USABLE_FLIGHT,
    IS_VALID_FLIGHT,
    NEWEST_FLIGHT_FIRST,
    OPEN_END,
    SCHEDULED_ROWS,
    STAGED_FLIGHTS,
    STAGED_WEATHER,
    STATION,
    WEATHER_HISTORY,
    validity_join_condition,
    scheduled_flights,
)
from aerostrata.schema import FLIGHT_VALUE_COLUMNS

_VALUES = f"row({', '.join(FLIGHT_VALUE_COLUMNS)})"
_CHANGED_COLUMNS = ", ".join(
    f"IF({name} IS DISTINCT FROM lag({name}) OVER loads, '{name}', NULL)"
    for name in FLIGHT_VALUE_COLUMNS
)
_FLAG_WORDS = "(rain|snow|thunderstorm|drizzle|fog|mist)"

DUPLICATE_KEYS = f"""
SELECT {FLIGHT_KEY}, count(*) AS raw_rows, count(DISTINCT loaded_ts) AS loads, count(DISTINCT {_VALUES}) AS variants,
       min(loaded_ts) AS first_loaded_ts, max(loaded_ts) AS last_loaded_ts,
       count(DISTINCT {_VALUES}) FILTER (loaded_ts = last_load) > 1 AS tied
FROM (SELECT *, max(loaded_ts) OVER (PARTITION BY {FLIGHT_KEY}) AS last_load FROM src_flights)
GROUP BY {FLIGHT_KEY}
HAVING count(*) > 1
"""

VERSION_HISTORY = f"""
SELECT {FLIGHT_KEY}, (row_number() OVER versions)::INT AS version_no, loaded_ts AS valid_from,
       lead(loaded_ts) OVER versions AS valid_to, changed_columns, tail_number, dep_delay_minutes, cancelled
FROM (
    SELECT *, IF(row_number() OVER loads > 1, concat_ws(',', {_CHANGED_COLUMNS}), NULL) AS changed_columns
    FROM (
        FROM src_flights
        QUALIFY row_number() OVER (PARTITION BY {FLIGHT_KEY}, loaded_ts ORDER BY {NEWEST_FLIGHT_FIRST}) = 1
    )
    WINDOW loads AS (PARTITION BY {FLIGHT_KEY} ORDER BY loaded_ts)
)
WHERE changed_columns IS DISTINCT FROM ''
WINDOW versions AS (PARTITION BY {FLIGHT_KEY} ORDER BY loaded_ts)
"""

DATE_FORMAT_PROFILE = f"""
SELECT flight_date, count(*) AS raw_rows, scheduled_date + time_part AS parsed_ts,
       strftime(scheduled_date, '%Y%m%d') AS date_key,
       IF(scheduled_date IS NULL, NULL, epoch(time_part))::INT AS shift_seconds
FROM (
    SELECT *, IF(regexp_full_match(split_part(flight_date, ' ', 2), '([01]?[0-9]|2[0-3])(:[0-5][0-9]){{1,2}}'),
                 split_part(flight_date, ' ', 2), '00:00')::TIME AS time_part
    FROM ({SCHEDULED_ROWS})
)
GROUP BY flight_date, scheduled_date, time_part
"""

KEY_FORMAT_COLLISIONS = f"""
SELECT scheduled_ts AS flight_dep_scheduled_ts, flight_number::VARCHAR AS flight_number_reporting_airline,
       origin AS origin_code, dest AS dest_code, count(*) AS spellings,
       string_agg(flight_date || '@' || crs_dep_time, '|' ORDER BY flight_date || '@' || crs_dep_time) AS spelling_list,
       count(DISTINCT row(reporting_airline, tail_number, dep_delay_minutes, cancelled)) > 1 AS conflicting
FROM ({scheduled_flights(f"({STAGED_FLIGHTS})")})
WHERE {IS_USABLE_FLIGHT}
GROUP BY ALL
HAVING count(*) > 1
"""

CALENDAR_MISMATCHES = f"""
SELECT report_airline, date_trunc('month', flight_scheduled_date)::DATE AS month_start, count(*) AS flights,
       count(*) FILTER (year <> year(flight_scheduled_date)) AS wrong_year,
       count(*) FILTER (quarter <> quarter(flight_scheduled_date)) AS wrong_quarter,
       count(*) FILTER (month <> month(flight_scheduled_date)) AS wrong_month
FROM ({DETAIL_FLIGHTS})
GROUP BY ALL
"""

CARRIER_CONFLICTS = f"""
SELECT {FLIGHT_KEY}, count(*) AS airlines, first(reporting_airline ORDER BY {NEWEST_FLIGHT_FIRST}) AS kept_airline,
       last(reporting_airline ORDER BY {NEWEST_FLIGHT_FIRST}) AS first_displaced_airline
FROM (
    FROM src_flights WHERE {IS_VALID_FLIGHT}
    QUALIFY row_number() OVER (PARTITION BY {FLIGHT_KEY}, reporting_airline ORDER BY {NEWEST_FLIGHT_FIRST}) = 1
)
GROUP BY {FLIGHT_KEY}
HAVING count(*) > 1
"""

DEPARTURE_MISMATCHES = f"""
SELECT {FLIGHT_KEY}, reporting_airline, dep_time, dep_delay_minutes,
       (CASE WHEN ahead >= 720 THEN ahead - 1440 WHEN ahead < -720 THEN ahead + 1440 ELSE ahead END)::INT AS minutes_off
FROM (
    SELECT *, date_diff('minute', TIME '00:00' + to_minutes(clock + round(dep_delay_minutes)::INT),
                        try_strptime(replace(lpad(dep_time, 4, '0'), '2400', '0000'), '%H%M')::TIME) AS ahead
    FROM ({scheduled_flights(f"({STAGED_FLIGHTS})")})
    WHERE regexp_full_match(dep_time, '[0-9]{{1,4}}')
)
WHERE abs(minutes_off) > 1
"""

KEY_MAP_HEALTH = f"""
SELECT system_n, count(*) AS ids, count(DISTINCT flight) AS keys,
       count(DISTINCT flight) FILTER (namesakes > 1) AS ambiguous_keys,
       count(DISTINCT flight) FILTER (is_delivered IS NULL) AS orphaned_keys,
       min(dwh_id) AS min_id, max(dwh_id) AS max_id
FROM (
    SELECT *, row({FLIGHT_KEY}) AS flight, count(*) OVER (PARTITION BY system_n, {FLIGHT_KEY}) AS namesakes
    FROM flight_key_map
)
LEFT JOIN (SELECT DISTINCT {FLIGHT_KEY}, true AS is_delivered FROM src_flights) USING ({FLIGHT_KEY})
GROUP BY system_n
"""

LOAD_LATENESS = """
SELECT loaded_ts, count(*) FILTER (is_known) AS redelivered, count(*) FILTER (NOT is_known AND is_behind) AS late,
       count(*) FILTER (NOT is_known AND NOT is_behind) AS fresh, count(DISTINCT icao_code) AS stations,
       max(epoch_us(loaded_ts) - epoch_us(local_datetime)) / 3.6e9 AS max_lag_hours
FROM (
    SELECT *, loaded_ts > min(loaded_ts) OVER (PARTITION BY icao_code, local_datetime) AS is_known,
           coalesce(local_datetime < max(local_datetime) OVER earlier_loads, false) AS is_behind
    FROM src_weather
    WINDOW earlier_loads AS (
        PARTITION BY icao_code ORDER BY epoch_us(loaded_ts) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
GROUP BY loaded_ts
"""

STATION_PROFILE = " UNION ALL ".join(f"""
    SELECT icao_code, '{name}' AS measure, count(*) AS raw_rows, count(*) - count({name}) AS null_rows,
           count(DISTINCT {name}) AS distinct_values, min({name})::DOUBLE AS min_value, max({name})::DOUBLE AS max_value
    FROM src_weather GROUP BY icao_code""" for name in MEASURES)

PHRASE_COVERAGE = f"""
SELECT phrase, count(*) FILTER (is_present) AS present_count, count(*) FILTER (NOT is_present) AS recent_count,
       count(DISTINCT icao_code) AS stations,
       CASE WHEN regexp_matches(' ' || phrase || ' ', '[^a-z]{_FLAG_WORDS}[^a-z]') THEN 'word'
            WHEN regexp_matches(phrase, '{_FLAG_WORDS}') THEN 'inside' ELSE 'none' END AS coverage
FROM (
    SELECT *, translate(trim(piece, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS phrase
    FROM (
        SELECT icao_code, true AS is_present, unnest(string_split(ww_present, ',')) AS piece FROM ({STAGED_WEATHER})
        UNION ALL SELECT icao_code, false, unnest(string_split(ww_recent, ',')) FROM ({STAGED_WEATHER})
    )
)
WHERE phrase <> ''
GROUP BY phrase
"""

TEMPERATURE_SPIKES = f"""
SELECT icao_code, local_datetime, t_air_temperature, lag(t_air_temperature) OVER station AS previous_t,
       lead(t_air_temperature) OVER station AS next_t
FROM ({STAGED_WEATHER})
WINDOW station AS (PARTITION BY icao_code ORDER BY local_datetime)
QUALIFY (t_air_temperature > previous_t + 15 AND t_air_temperature > next_t + 15)
     OR (t_air_temperature < previous_t - 15 AND t_air_temperature < next_t - 15)
"""

OBSERVATION_GAPS = f"""
SELECT airport_dk, date_start AS gap_start, nullif(date_end, {OPEN_END}) AS gap_end,
       (epoch_us(nullif(date_end, {OPEN_END})) - epoch_us(date_start)) / 6e7 AS gap_minutes,
       count(flight_scheduled_ts) AS stale_departures
FROM ({WEATHER_HISTORY}) w
LEFT JOIN ({FACTS}) f ON {validity_join_condition("w", "airport_origin_dk", "flight_scheduled_ts")}
                     AND flight_scheduled_ts > date_start + INTERVAL 180 MINUTE
GROUP BY airport_dk, date_start, date_end
HAVING gap_minutes > 180 OR stale_departures > 0
"""

CONSTRAINT_VIOLATIONS = f"""
SELECT rule_name, checked, violations FROM (
    SELECT count(*) AS checked, count(*) FILTER (month NOT BETWEEN 1 AND 12) AS month_range,
           count(*) FILTER (quarter NOT BETWEEN 1 AND 4) AS quarter_domain,
           count(*) FILTER (cancellation_code NOT IN ('A', 'B', 'C', 'D')) AS cancellation_code_domain,
           count(*) - count(tail_number) AS tail_not_null, count(*) FILTER (length(tail_number) > 10) AS tail_width,
           count(*) - count(scheduled_date) AS date_form, count(*) - count(clock) AS clock_form,
           count(*) - count(DISTINCT row({FLIGHT_KEY})) AS flight_key_unique
    FROM ({SCHEDULED_ROWS})
) UNPIVOT (violations FOR rule_name IN (COLUMNS(* EXCLUDE (checked))))
UNION ALL
SELECT 'weather_key_unique', count(*), count(*) - count(DISTINCT row(icao_code, local_datetime)) FROM src_weather
UNION ALL
SELECT 'station_known', count(*), count(*) FILTER (({STATION} IN (SELECT icao_code FROM airports)) IS NOT TRUE)
FROM src_weather
"""

CODE_RESOLUTION = """
SELECT role, code, raw_rows, count(airport_dk) AS matches, max(airport_dk) AS airport_dk,
       CASE count(airport_dk) WHEN 0 THEN 'unknown' WHEN 1 THEN 'resolved' ELSE 'ambiguous' END AS status
FROM (
    SELECT 'origin' AS role, origin AS code, count(*) AS raw_rows FROM src_flights GROUP BY origin
    UNION ALL SELECT 'dest', dest, count(*) FROM src_flights GROUP BY dest
    UNION ALL SELECT 'station', icao_code, count(*) FROM src_weather GROUP BY icao_code
)
LEFT JOIN airports ON IF(role = 'station', icao_code = IF(code = 'LNK', 'KLNK', code), iata_code = code)
GROUP BY role, code, raw_rows
"""

UNMATCHED_DEPARTURES = f"""
WITH w AS ({WEATHER_HISTORY})
SELECT {DETAIL_KEY}, report_airline,
       CASE WHEN airport_origin_dk IS NULL THEN 'unknown_origin'
            WHEN airport_origin_dk NOT IN (SELECT airport_dk FROM w) THEN 'no_weather'
            WHEN w.airport_dk IS NULL THEN 'outside_history' ELSE 'unknown_destination' END AS reason
FROM ({DETAIL_FLIGHTS}) LEFT JOIN w ON {validity_join_condition("w", "airport_origin_dk", "flight_dep_scheduled_ts")}
WHERE w.airport_dk IS NULL OR airport_dest_dk IS NULL
"""

ROW_COUNT_RECONCILIATION = f"""
WITH screened AS (
    SELECT *, CASE WHEN NOT {IS_VALID_FLIGHT} THEN 'invalid'
                   WHEN row_number() OVER (PARTITION BY {FLIGHT_KEY}, {IS_VALID_FLIGHT} ORDER BY {NEWEST_FLIGHT_FIRST}) > 1
                        THEN 'superseded'
                   WHEN tail_number IS NULL THEN 'no_tail' WHEN NOT {IS_USABLE_FLIGHT} THEN 'unreadable' END AS loss
    FROM ({SCHEDULED_ROWS})
), ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY loss, scheduled_ts, flight_number, origin, dest ORDER BY {NEWEST_FLIGHT_FIRST}) AS place
    FROM screened
)
SELECT loaded_ts,
       coalesce(loss, CASE WHEN place > 1 THEN 'respelled' WHEN reason IS NULL THEN 'in_mart' END, 'unmatched') AS fate,
       count(*) AS raw_rows
FROM ranked
LEFT JOIN ({UNMATCHED_DEPARTURES}) ON flight_dep_scheduled_ts = scheduled_ts AND origin_code = origin
                                  AND dest_code = dest AND flight_number_reporting_airline = flight_number::VARCHAR
GROUP BY ALL
"""

MART_INTEGRITY = f"""
SELECT author, (author IN (SELECT author::VARCHAR FROM contributors)) IS TRUE AS registered, count(*) AS facts,
       count(*) FILTER (o.airport_dk IS NULL OR d.airport_dk IS NULL) AS unknown_airport,
       count(*) FILTER (o.current_dk > o.airport_dk OR d.current_dk > d.airport_dk) AS outdated_airport,
       count(*) FILTER (regexp_full_match(weather_type_dk, '[01]{{6}}') IS NOT TRUE) AS bad_weather_key,
       count(*) FILTER (NOT isfinite(dep_delay_min) OR flight_actual_time IS DISTINCT FROM
                        flight_scheduled_ts + to_minutes(try_cast(round(dep_delay_min) AS INT))) AS wrong_actual_time
FROM shared_departures
LEFT JOIN ({CURRENT_AIRPORT_KEYS}) o ON o.airport_dk = airport_origin_dk
LEFT JOIN ({CURRENT_AIRPORT_KEYS}) d ON d.airport_dk = airport_destination_dk
GROUP BY author
"""
