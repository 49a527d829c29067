"""Reference implementations of the network analyses in recursive DuckDB SQL, used to verify results in tests."""

from __future__ import annotations

from aerostrata.plans.sql import ARRIVAL, DETAIL_FLIGHTS

_VALID_ROUTE_FLIGHTS = """(
    SELECT * FROM src_flights
    WHERE origin <> dest AND origin IN (SELECT iata_code FROM airports) AND dest IN (SELECT iata_code FROM airports)
)"""

AIRPORT_RANK = f"""
WITH RECURSIVE routes AS MATERIALIZED (
    SELECT origin, dest, count(DISTINCT row(flight_date, flight_number, crs_dep_time)) AS weight
    FROM {_VALID_ROUTE_FLIGHTS} GROUP BY origin, dest
), nodes AS MATERIALIZED (
    SELECT code, sum(weight)::BIGINT AS departures, count(*) OVER () AS n
    FROM (SELECT origin AS code, weight FROM routes UNION ALL SELECT dest, 0 FROM routes) GROUP BY code
), moves AS MATERIALIZED (
    SELECT a.code AS from_code, b.code AS to_code, a.n,
           IF(a.departures = 0, 1 / a.n, coalesce(weight, 0) / a.departures) AS share
    FROM nodes a JOIN nodes b USING (n) LEFT JOIN routes ON origin = a.code AND dest = b.code
), ranks AS (
    SELECT 0 AS step, code, 1 / n AS score FROM nodes
    UNION ALL
    SELECT step + 1, to_code, 0.15::DOUBLE / n + 0.85::DOUBLE * sum(score * share)
    FROM ranks JOIN moves ON from_code = code WHERE step < 20 GROUP BY step, to_code, n
)
SELECT code AS airport_code, departures, score FROM ranks JOIN nodes USING (code) WHERE step = 20
"""

FEWEST_LEGS = f"""
WITH RECURSIVE routes AS MATERIALIZED (SELECT DISTINCT origin, dest FROM {_VALID_ROUTE_FLIGHTS}),
trips AS (
    SELECT origin AS from_code, dest AS to_code, 1 AS legs FROM routes
    UNION
    SELECT from_code, dest, legs + 1 FROM trips JOIN routes ON origin = to_code
    WHERE legs < (SELECT count(DISTINCT origin) FROM routes)
)
SELECT from_code, to_code, min(legs) AS legs FROM trips WHERE from_code <> to_code GROUP BY from_code, to_code
"""

AIRLINE_COMPONENTS = f"""
WITH RECURSIVE links AS MATERIALIZED (
    SELECT DISTINCT reporting_airline, unnest([origin, dest]) AS airport_code, unnest([dest, origin]) AS neighbour
    FROM {_VALID_ROUTE_FLIGHTS}
), reach AS (
    SELECT * FROM links
    UNION
    SELECT reach.reporting_airline, reach.airport_code, links.neighbour
    FROM reach JOIN links ON links.reporting_airline = reach.reporting_airline AND links.airport_code = reach.neighbour
)
SELECT reporting_airline, airport_code, min(neighbour) AS component, count(*) AS component_size FROM reach GROUP BY ALL
"""

EARLIEST_ARRIVALS = f"""
WITH RECURSIVE legs AS MATERIALIZED (
    SELECT *, {ARRIVAL} AS arrival FROM ({DETAIL_FLIGHTS})
    WHERE cancelled = 0 AND airport_origin_dk IS NOT NULL AND airport_dest_dk IS NOT NULL AND arrival IS NOT NULL
), journeys AS (
    SELECT flight_scheduled_date, dest_code, arrival, 1 AS flown FROM legs WHERE origin_code = 'LNK'
    UNION
    SELECT l.flight_scheduled_date, l.dest_code, l.arrival, flown + 1
    FROM journeys j JOIN legs l ON l.flight_scheduled_date = j.flight_scheduled_date AND l.origin_code = j.dest_code
                               AND l.flight_dep_actual_ts >= j.arrival + INTERVAL 45 MINUTE
)
SELECT flight_scheduled_date, dest_code, min(arrival) AS earliest_arrival, min(flown) AS fewest_legs
FROM journeys WHERE dest_code <> 'LNK' GROUP BY ALL
"""
