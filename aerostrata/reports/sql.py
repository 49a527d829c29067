"""DuckDB reference queries for testing the reports, written with plain joins and window functions."""

from __future__ import annotations

from aerostrata.functions.conditions import FLAGS
from aerostrata.plans import sql as layers
from aerostrata.plans.sql import (
    ARRIVAL,
    DETAIL_FLIGHTS,
    DETAIL_KEY,
    FACT_KEY,
    FACTS,
    NEWEST_OBSERVATION_FIRST,
    OPEN_END,
    FACTS_WITH_KNOWN_DELAY,
    WEATHER_HISTORY,
    validity_join_condition,
)
from aerostrata.reports.flight_weather import CORRELATED_MEASURES

_LEGS = f"(SELECT * FROM ({DETAIL_FLIGHTS}) WHERE cancelled = 0 AND tail_number NOT IN ('', 'UNKNOWN'))"


def _runs_subquery(value_expr: str) -> str:
    return f"""(
        SELECT *, {value_expr} AS run_value,
               row_number() OVER (PARTITION BY airport_dk ORDER BY date_start)
               - row_number() OVER (PARTITION BY airport_dk, {value_expr} ORDER BY date_start) AS run
        FROM ({WEATHER_HISTORY})
    )"""


DELAY_BY_WEATHER_TYPE = f"""
SELECT weather_type_dk, count(*) AS departures, count(*) FILTER (cancelled <> 0) AS cancellations,
       count(delay) AS timed, count(*) FILTER (delay >= 15) AS late, avg(delay) AS mean_delay,
       median(delay) AS median_delay, max(delay) AS max_delay
FROM (SELECT *, IF(cancelled = 0, dep_delay_min, NULL) AS delay FROM ({FACTS}))
GROUP BY weather_type_dk
"""

FLAG_IMPACT = f"""
SELECT airport_origin_dk, {list(FLAGS)}[digit] AS flag,
       count(*) FILTER (weather_type_dk[digit] = '1') AS flights_with,
       count(*) FILTER (weather_type_dk[digit] = '0') AS flights_without,
       avg((dep_delay_min >= 15)::INT) FILTER (weather_type_dk[digit] = '1') AS late_rate_with,
       avg((dep_delay_min >= 15)::INT) FILTER (weather_type_dk[digit] = '0') AS late_rate_without,
       late_rate_with / nullif(late_rate_without, 0) AS risk_ratio
FROM (SELECT *, unnest(range(1, 7)) AS digit FROM ({FACTS_WITH_KNOWN_DELAY}))
GROUP BY airport_origin_dk, digit
"""

ADJUSTED_AIRLINE_SCORE = f"""
SELECT airline, count(*) AS flights, count(*) FILTER (dep_delay_min >= 15) AS late, sum(expectation) AS expected_late,
       late / nullif(expected_late, 0) AS late_ratio
FROM (
    SELECT *, avg((dep_delay_min >= 15)::INT) OVER (PARTITION BY airport_origin_dk, weather_type_dk) AS expectation
    FROM ({FACTS_WITH_KNOWN_DELAY})
)
GROUP BY airline
"""

MONTHLY_PUNCTUALITY = f"""
WITH monthly AS (
    SELECT report_airline, date_trunc('month', flight_scheduled_date)::DATE AS month_start, count(*) AS flights,
           count(dep_delay_minutes) FILTER (cancelled = 0) AS timed,
           count(*) FILTER (cancelled = 0 AND dep_delay_minutes < 15) / nullif(timed, 0) AS on_time_rate
    FROM ({DETAIL_FLIGHTS})
    GROUP BY 1, 2
)
SELECT *,
       IF(on_time_rate IS NULL, NULL, (
           SELECT 1 + count(*) FROM monthly r WHERE r.month_start = m.month_start AND r.on_time_rate > m.on_time_rate
       ))::INT AS month_rank,
       (SELECT on_time_rate FROM monthly p
        WHERE p.report_airline = m.report_airline AND p.month_start + INTERVAL 1 MONTH = m.month_start) AS previous_rate
FROM monthly m
"""

CANCELLATION_CAUSES = f"""
SELECT airport_origin_dk, date_trunc('month', flight_scheduled_ts)::DATE AS month_start, count(*) AS departures,
       count(*) FILTER (cause = 'A') AS code_a, count(*) FILTER (cause = 'B') AS code_b,
       count(*) FILTER (cause = 'C') AS code_c, count(*) FILTER (cause = 'D') AS code_d,
       count(*) FILTER (cause = 'none') AS no_code,
       count(*) FILTER (cause = 'B' AND weather_type_dk = '000000') AS weather_unsupported
FROM (SELECT *, IF(cancelled = 0, NULL, coalesce(cancellation_code, 'none')) AS cause FROM ({FACTS}))
GROUP BY ALL
"""

TEMPERATURE_WIND_CUBE = f"""
SELECT grouping(airline, temperature_band, wind_band)::INT AS grouping_level, airline, temperature_band, wind_band,
       count(*) AS departures, count(*) FILTER (cancelled <> 0) AS cancellations,
       avg(dep_delay_min) FILTER (cancelled = 0) AS mean_delay
FROM (
    SELECT *, coalesce(max_gws, w_speed) AS wind,
           CASE WHEN t >= 15 THEN 'warm' WHEN t >= 0 THEN 'cool' WHEN t >= -10 THEN 'freezing'
                ELSE 'severe' END AS temperature_band,
           CASE WHEN wind >= 12 THEN 'strong' WHEN wind >= 6 THEN 'moderate' WHEN wind < 6 THEN 'light'
                ELSE 'unknown' END AS wind_band
    FROM ({FACTS})
)
GROUP BY CUBE (airline, temperature_band, wind_band)
HAVING count(*) > 0
"""

WORST_WEATHER_ROUTES = f"""
SELECT airport_origin_dk,
       (row_number() OVER (PARTITION BY airport_origin_dk ORDER BY lost_minutes DESC, airport_destination_dk))::INT
           AS route_rank,
       airport_destination_dk, o.iata_code AS origin_code, d.iata_code AS dest_code, flights, lost_minutes
FROM (
    SELECT airport_origin_dk, airport_destination_dk, count(*) AS flights,
           sum(floor(dep_delay_min + 0.5))::BIGINT AS lost_minutes
    FROM ({FACTS_WITH_KNOWN_DELAY})
    WHERE dep_delay_min > 0 AND weather_type_dk NOT LIKE '_00000'
    GROUP BY ALL
)
JOIN airports o ON o.airport_dk = airport_origin_dk
JOIN airports d ON d.airport_dk = airport_destination_dk
QUALIFY route_rank <= 3
"""

ROLLING_AIRPORT_DELAY = f"""
WITH f AS (SELECT * FROM ({DETAIL_FLIGHTS}) WHERE cancelled = 0 AND dep_delay_minutes IS NOT NULL)
SELECT d.*, count(*) AS flights_7d, avg(dep_delay_minutes) AS mean_delay_7d,
       avg((dep_delay_minutes >= 15)::INT) AS late_rate_7d, count(DISTINCT tail_number) AS aircraft_7d
FROM (
    SELECT origin_code, flight_scheduled_date, count(*) AS flights, avg(dep_delay_minutes) AS mean_delay
    FROM f GROUP BY ALL
) d
JOIN f ON f.origin_code = d.origin_code AND d.flight_scheduled_date - f.flight_scheduled_date BETWEEN 0 AND 6
GROUP BY ALL
"""

WEATHER_TYPES = f"""
SELECT weather_type_dk, cold, rain, snow, thunderstorm, drizzle, fog_mist,
       IF(weather_type_dk = '000000', 'clear',
          concat_ws(', ', ['cold'][cold], ['rain'][rain], ['snow'][snow], ['thunderstorm'][thunderstorm],
                    ['drizzle'][drizzle], ['fog or mist'][fog_mist])) AS weather_name,
       count(*) AS observations, count(DISTINCT airport_dk) AS airports, min(date_start) AS first_observed_ts,
       max(date_start) AS last_observed_ts
FROM ({WEATHER_HISTORY})
GROUP BY ALL
"""

WEATHER_SPELLS = f"""
SELECT airport_dk, min(date_start) AS spell_start, nullif(max(date_end), {OPEN_END}) AS spell_end, weather_type_dk,
       count(*) AS observations, min(t) AS min_t, max(t) AS max_t, max(max_gws) AS peak_gust
FROM {_runs_subquery("weather_type_dk")}
GROUP BY airport_dk, weather_type_dk, run
"""

DAILY_EXPOSURE = f"""
SELECT airport_dk, midnight::DATE AS weather_day, sum(covered) / 6e7 AS covered_minutes,
       {", ".join(f"sum(covered * {flag}) / 6e7 AS {flag}_minutes" for flag in FLAGS)}
FROM (
    SELECT *, epoch_us(least(date_end, midnight + INTERVAL 1 DAY)) - epoch_us(greatest(date_start, midnight)) AS covered
    FROM (
        SELECT *, unnest(range(date_start::DATE::TIMESTAMP, date_end, INTERVAL 1 DAY)) AS midnight
        FROM ({WEATHER_HISTORY}) WHERE date_end <> {OPEN_END}
    )
)
GROUP BY ALL
"""

HOURLY_GRID = f"""
SELECT airport_dk, hour_ts, date_start AS observed_ts, weather_type_dk, t, max_gws, w_speed
FROM (SELECT *, date_trunc('hour', date_start) + to_hours(unnest(range(25))) AS hour_ts FROM ({WEATHER_HISTORY}))
WHERE hour_ts >= date_start AND hour_ts < least(nullif(date_end, {OPEN_END}), date_start + INTERVAL 24 HOUR)
"""

DELAY_CORRELATION = f"""
WITH paired AS (
    SELECT airport_origin_dk, dep_delay_min, unnest({list(CORRELATED_MEASURES)}) AS measure,
           unnest([{", ".join(f"{name}::DOUBLE" for name in CORRELATED_MEASURES)}]) AS reading
    FROM ({FACTS_WITH_KNOWN_DELAY}) JOIN ({WEATHER_HISTORY}) w ON {validity_join_condition("w", "airport_origin_dk", "flight_scheduled_ts")}
)
SELECT airport_origin_dk, measure, count(reading) AS pairs,
       IF(count(DISTINCT reading) > 1 AND count(DISTINCT dep_delay_min) FILTER (reading IS NOT NULL) > 1,
          corr(reading, dep_delay_min), NULL) AS correlation
FROM paired
GROUP BY airport_origin_dk, measure
"""

DELAY_CLAIMS = f"""
WITH w AS ({WEATHER_HISTORY})
SELECT report_airline,
       CASE WHEN o.weather_type_dk NOT LIKE '_00000' THEN 'origin'
            WHEN d.weather_type_dk NOT LIKE '_00000' THEN 'destination'
            WHEN o.airport_dk IS NULL OR d.airport_dk IS NULL THEN 'unknown' ELSE 'none' END AS evidence,
       count(*) AS flights, sum(weather_delay) AS claimed_minutes,
       sum(weather_delay) / sum(sum(weather_delay)) OVER (PARTITION BY report_airline) AS airline_share
FROM ({DETAIL_FLIGHTS})
LEFT JOIN w o ON {validity_join_condition("o", "airport_origin_dk", "flight_dep_scheduled_ts")}
LEFT JOIN w d ON {validity_join_condition("d", "airport_dest_dk", "flight_dep_scheduled_ts")}
WHERE weather_delay > 0
GROUP BY 1, 2
"""

WEATHER_ALONG_FLIGHT = f"""
WITH w AS ({WEATHER_HISTORY})
SELECT {DETAIL_KEY}, arrival_ts, s.weather_type_dk AS scheduled_type, a.weather_type_dk AS actual_type,
       d.weather_type_dk AS arrival_type
FROM (SELECT *, {ARRIVAL} AS arrival_ts FROM ({DETAIL_FLIGHTS}))
LEFT JOIN w s ON {validity_join_condition("s", "airport_origin_dk", "flight_dep_scheduled_ts")}
LEFT JOIN w a ON {validity_join_condition("a", "airport_origin_dk", "flight_dep_actual_ts")}
LEFT JOIN w d ON {validity_join_condition("d", "airport_dest_dk", "arrival_ts")}
"""

WEATHER_LOOKBACK = f"""
SELECT {FACT_KEY}, count(date_start) AS intervals, coalesce(sum(overlap * snow), 0) / 6e7 AS snow_minutes,
       coalesce(sum(overlap * thunderstorm), 0) / 6e7 AS thunderstorm_minutes,
       min(t) AS min_t, max(max_gws) AS peak_gust
FROM (
    SELECT *, epoch_us(least(date_end, flight_scheduled_ts)) - epoch_us(greatest(date_start, opens)) AS overlap
    FROM (SELECT {FACT_KEY}, flight_scheduled_ts - INTERVAL 6 HOUR AS opens FROM ({FACTS}))
    LEFT JOIN ({WEATHER_HISTORY})
           ON airport_dk = airport_origin_dk AND date_start < flight_scheduled_ts AND date_end > opens
)
GROUP BY ALL
"""

WEATHER_AS_KNOWN = f"""
WITH versions AS MATERIALIZED (
    SELECT airport_dk, date_start, loaded_ts, weather_type_dk, t
    FROM ({layers.classify_observations(f"({layers.observations_with_airport('src_weather')})")})
    QUALIFY row_number() OVER (PARTITION BY airport_dk, date_start, loaded_ts ORDER BY {NEWEST_OBSERVATION_FIRST}) = 1
), traced AS MATERIALIZED (
    SELECT f.*, r.loaded_ts AS known_ts
    FROM ({FACTS}) f
    JOIN ({layers.flights_with_loaded_ts("src_flights")}) r
      ON r.flight_dep_scheduled_ts = f.flight_scheduled_ts AND r.flight_number_reporting_airline = f.flight_number
     AND r.airport_origin_dk = f.airport_origin_dk AND r.airport_dest_dk = f.airport_destination_dk
), history_per_load AS MATERIALIZED (
    SELECT *, lead(date_start, 1, {OPEN_END}) OVER (PARTITION BY known_ts, airport_dk ORDER BY date_start) AS date_end
    FROM (
        SELECT * FROM (SELECT DISTINCT known_ts FROM traced) JOIN versions ON loaded_ts <= known_ts
        QUALIFY loaded_ts = max(loaded_ts) OVER (PARTITION BY known_ts, airport_dk, date_start)
    )
)
SELECT {FACT_KEY}, f.known_ts, w.date_start AS known_observed_ts, w.weather_type_dk AS known_type, w.t AS known_t,
       (w.weather_type_dk = f.weather_type_dk AND w.t = f.t) IS NOT TRUE AS revised
FROM traced f
LEFT JOIN history_per_load w
       ON w.known_ts = f.known_ts AND {validity_join_condition("w", "f.airport_origin_dk", "f.flight_scheduled_ts")}
"""

STORM_RECOVERY = f"""
SELECT airport_dk, storm_start, nullif(ends, {OPEN_END}) AS storm_end,
       count(*) FILTER (flight_scheduled_ts < ends) AS flights_during,
       count(*) FILTER (flight_scheduled_ts < ends AND disrupted) AS disrupted_during,
       count(*) FILTER (flight_scheduled_ts >= ends) AS flights_after,
       count(*) FILTER (flight_scheduled_ts >= ends AND disrupted) AS disrupted_after
FROM (
    SELECT airport_dk, min(date_start) AS storm_start, max(date_end) AS ends
    FROM {_runs_subquery("snow + thunderstorm > 0")} WHERE run_value GROUP BY airport_dk, run
)
LEFT JOIN (SELECT *, cancelled <> 0 OR dep_delay_min >= 15 AS disrupted FROM ({FACTS}))
       ON airport_origin_dk = airport_dk AND flight_scheduled_ts >= storm_start
      AND flight_scheduled_ts < ends + INTERVAL 6 HOUR
GROUP BY airport_dk, storm_start, ends
"""

TURNAROUNDS = f"""
SELECT {DETAIL_KEY}, tail_number, lag(dep_delay_minutes) OVER legs AS previous_delay,
       lag(dest_code) OVER legs = origin_code AS connected,
       date_diff('minute', lag({ARRIVAL}) OVER legs, flight_dep_actual_ts) AS ground_minutes
FROM {_LEGS}
WINDOW legs AS (PARTITION BY tail_number ORDER BY {DETAIL_KEY})
QUALIFY row_number() OVER legs > 1
"""

CONGESTION = f"""
WITH flown AS (SELECT * FROM ({DETAIL_FLIGHTS}) WHERE cancelled = 0),
others AS (
    SELECT origin_code AS origin, flight_dep_scheduled_ts AS due, flight_dep_actual_ts AS gone,
           unnest(generate_series((due - INTERVAL 30 MINUTE)::DATE, greatest(gone, due + INTERVAL 30 MINUTE)::DATE,
                                  INTERVAL 1 DAY))::DATE AS day
    FROM flown
)
SELECT {DETAIL_KEY}, count(*) FILTER (abs(date_diff('minute', due, flight_dep_scheduled_ts)) <= 30) - 1 AS nearby,
       count(*) FILTER (due < flight_dep_scheduled_ts AND gone > flight_dep_scheduled_ts) AS backlog
FROM flown JOIN others ON origin = origin_code AND day = flight_dep_scheduled_ts::DATE
GROUP BY ALL
"""

AIR_TIME_OUTLIERS = f"""
SELECT {DETAIL_KEY}, air_time, route_median,
       median(abs(air_time - route_median)) OVER (PARTITION BY origin_code, dest_code) AS route_mad
FROM (
    SELECT *, median(air_time) OVER (PARTITION BY origin_code, dest_code) AS route_median
    FROM ({DETAIL_FLIGHTS}) WHERE cancelled = 0 AND air_time IS NOT NULL
)
QUALIFY abs(air_time - route_median) > greatest(30, 6 * route_mad) + 1e-9
"""

DELAY_CHAINS = f"""
WITH RECURSIVE late AS MATERIALIZED (
    SELECT {DETAIL_KEY}, tail_number, airport_origin_dk, row_number() OVER legs AS leg,
           (lag(dep_delay_minutes) OVER legs >= 15 AND lag(dest_code) OVER legs = origin_code
            AND lag(flight_dep_scheduled_ts) OVER legs + INTERVAL 12 HOUR >= flight_dep_scheduled_ts) IS TRUE AS follows
    FROM {_LEGS}
    WINDOW legs AS (PARTITION BY tail_number ORDER BY {DETAIL_KEY})
    QUALIFY dep_delay_minutes >= 15
), chain AS (
    SELECT tail_number, leg, 0 AS depth, flight_dep_scheduled_ts AS root_scheduled_ts, origin_code AS root_origin,
           airport_origin_dk AS root_airport
    FROM late WHERE NOT follows
    UNION ALL
    SELECT late.tail_number, late.leg, depth + 1, root_scheduled_ts, root_origin, root_airport
    FROM chain JOIN late ON late.tail_number = chain.tail_number AND late.leg = chain.leg + 1 AND follows
)
SELECT {DETAIL_KEY}, tail_number, depth, root_scheduled_ts, root_origin, weather_type_dk AS root_weather_type
FROM late JOIN chain USING (tail_number, leg)
LEFT JOIN ({WEATHER_HISTORY}) w ON {validity_join_condition("w", "root_airport", "root_scheduled_ts")}
"""
