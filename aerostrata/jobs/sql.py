"""Reference DuckDB SQL defining the expected output of each job, for comparison in tests."""

from __future__ import annotations

from aerostrata.plans import sql as layers
from aerostrata.plans.sql import (
    DETAIL_FLIGHTS,
    DETAIL_KEY,
    FACT_KEY,
    FACTS,
    FLIGHT_KEY,
    IS_USABLE_FLIGHT,
    IS_VALID_FLIGHT,
    NEWEST_FLIGHT_FIRST,
    OPEN_END,
    SCHEDULED_ROWS,
    STAGED_FLIGHTS,
    STAGED_WEATHER,
    WEATHER_HISTORY,
)
from aerostrata.sources.csv import FLIGHT_FEED, WEATHER_FEED
from aerostrata.sources.sql import (
    ACCEPTED_FLIGHT_ROWS,
    ACCEPTED_WEATHER_ROWS,
    FLIGHT_LINES,
    FLIGHT_ROWS_WITH_LINEAGE,
    WEATHER_ROWS_WITH_LINEAGE,
    WEATHER_LINES,
    exclude_longest_file,
)

_FIRST_RUN = "TIMESTAMP '2024-02-15'"
_SECOND_RUN = "TIMESTAMP '2024-06-01'"
_EARLY_FLIGHTS = f"(SELECT * FROM src_flights WHERE loaded_ts < {_FIRST_RUN})"
_EARLY_WEATHER = f"(SELECT * FROM src_weather WHERE loaded_ts < {_FIRST_RUN})"
_EARLY_DETAIL = layers.detail_flights(_EARLY_FLIGHTS)
_EARLY_HISTORY = layers.weather_history(_EARLY_WEATHER)
_EARLY_FACTS = layers.facts(_EARLY_DETAIL, _EARLY_HISTORY)


def _upsert_sql(key: str, *versions: str) -> str:
    union_sql = " UNION ALL BY NAME ".join(
        f"SELECT *, {version} AS version FROM ({query})"
        for version, query in enumerate(versions)
    )
    return f"SELECT * EXCLUDE (version) FROM ({union_sql}) QUALIFY version = max(version) OVER (PARTITION BY {key})"


def _any_changed_sql(columns: str) -> str:
    return (
        "("
        + " OR ".join(
            f"n.{column} IS DISTINCT FROM o.{column}" for column in columns.split()
        )
        + ")"
    )


def _with_run_timestamps_sql(staged_sql: str, first_run_source: str) -> str:
    return f"""
    SELECT * REPLACE (IF(loaded_ts < (SELECT max(loaded_ts) FROM {first_run_source}), {_FIRST_RUN}, {_SECOND_RUN}) AS loaded_ts)
    FROM ({staged_sql})"""


_MERGED_DETAIL = _upsert_sql(DETAIL_KEY, _EARLY_DETAIL, DETAIL_FLIGHTS)
_MERGED_FACTS = layers.facts(_MERGED_DETAIL, WEATHER_HISTORY)
_WEATHER_CHANGED = _any_changed_sql("weather_type_dk t max_gws w_speed")
_FLIGHT_CHANGED = _any_changed_sql(
    "flight_actual_time distance tail_number airline dep_delay_min cancelled cancellation_code air_time"
)
_VALUES_CHANGED = _any_changed_sql(
    "year quarter month reporting_airline tail_number dep_delay_minutes cancelled cancellation_code dep_time "
    "air_time distance weather_delay"
)

FLIGHTS_STAGED_IN_TWO_RUNS = _with_run_timestamps_sql(STAGED_FLIGHTS, _EARLY_FLIGHTS)
WEATHER_STAGED_IN_TWO_RUNS = _with_run_timestamps_sql(STAGED_WEATHER, _EARLY_WEATHER)

LOAD_VALIDATION_RESULTS = f"""
SELECT *, CASE WHEN check_failures > 0 THEN 'refused' WHEN detail_failures > 0 THEN 'staged_only'
               ELSE 'accepted' END AS verdict
FROM (
    SELECT loaded_ts, count(*) AS raw_rows, count(*) FILTER (place = 1) AS candidates,
           count(*) FILTER (place = 1 AND NOT {IS_VALID_FLIGHT}) AS check_failures,
           count(*) FILTER (place = 1 AND {IS_VALID_FLIGHT} AND tail_number IS NOT NULL AND NOT {IS_USABLE_FLIGHT}) AS detail_failures
    FROM (
        SELECT *, row_number() OVER (PARTITION BY loaded_ts, {FLIGHT_KEY} ORDER BY {NEWEST_FLIGHT_FIRST}) AS place
        FROM ({SCHEDULED_ROWS})
    )
    GROUP BY loaded_ts
)
"""

PENDING_INCREMENT = f"""
SELECT n.*, CASE WHEN o.loaded_ts IS NULL THEN 'insert' WHEN {_VALUES_CHANGED} THEN 'update' ELSE 'restamp' END AS action
FROM ({STAGED_FLIGHTS}) n
LEFT JOIN ({layers.staged_flights(_EARLY_FLIGHTS)}) o USING ({FLIGHT_KEY})
WHERE n.loaded_ts >= coalesce((SELECT max(loaded_ts) FROM {_EARLY_FLIGHTS}), n.loaded_ts)
"""

BACKLOG_PER_MARKER = f"""
SELECT marker_case, marker, min(loaded_ts) AS ts1, max(loaded_ts) AS ts2,
       count(*) FILTER (log = 'flights') AS flight_rows, count(*) FILTER (log = 'weather') AS weather_rows
FROM (
    VALUES ('none', NULL), ('mid', {_FIRST_RUN}), ('last_flights', (SELECT max(loaded_ts) FROM src_flights)),
           ('future', TIMESTAMP '2100-01-01')
) markers (marker_case, marker)
LEFT JOIN (
    SELECT 'flights' AS log, loaded_ts FROM src_flights UNION ALL SELECT 'weather', loaded_ts FROM src_weather
) ON loaded_ts >= coalesce(marker, TIMESTAMP '-infinity')
GROUP BY marker_case, marker
"""

EXPORTED_HISTORY = f"""
SELECT airport_dk, weather_type_dk, cold, rain, snow, thunderstorm, drizzle, fog_mist, t, max_gws, w_speed,
       date_start, strftime(date_end, '%Y-%m-%d %H:%M:%S') AS date_end
FROM ({WEATHER_HISTORY})
"""

DEFAULT_STATION_HISTORY = f"""
SELECT (SELECT max(airport_dk) FROM airports WHERE icao_code = 'KLNK') AS airport_dk,
       weather_type_dk, t, max_gws, w_speed, date_start,
       strftime(lead(date_start, 1, {OPEN_END}) OVER (ORDER BY date_start), '%Y-%m-%d %H:%M:%S') AS date_end
FROM ({layers.classify_observations(f"({STAGED_WEATHER})")})
WHERE icao_code = 'LNK'
"""

FLIGHT_CHANGES = f"""
WITH o AS ({_EARLY_DETAIL}), n AS ({DETAIL_FLIGHTS})
SELECT *, 'inserted' AS status FROM n ANTI JOIN o USING ({DETAIL_KEY})
UNION ALL SELECT *, 'retained' FROM o ANTI JOIN n USING ({DETAIL_KEY})
UNION ALL SELECT *, 'updated' FROM (FROM n EXCEPT FROM o) SEMI JOIN o USING ({DETAIL_KEY})
UNION ALL SELECT *, 'unchanged' FROM (FROM n INTERSECT FROM o)
"""

REPAIRED_INTERVALS = f"""
WITH o AS ({_EARLY_HISTORY}), n AS ({WEATHER_HISTORY})
SELECT o.airport_dk, o.date_start, strftime(o.date_end, '%Y-%m-%d %H:%M:%S') AS old_date_end,
       min(n.date_start) AS new_date_end, IF(o.date_end = {OPEN_END}, 'closed', 'split') AS repair, count(*) AS inserted
FROM o JOIN n ON n.airport_dk = o.airport_dk AND n.date_start > o.date_start AND n.date_start < o.date_end
GROUP BY o.airport_dk, o.date_start, o.date_end
"""

REBUILD_ROW_COUNTS = f"""
SELECT table_name, airport_dk, count(*) FILTER (earlier) AS rows_before, count(*) FILTER (later) AS rows_after
FROM (
    SELECT 'flights' AS table_name, airport_origin_dk AS airport_dk, true AS earlier, false AS later
    FROM ({_MERGED_DETAIL})
    UNION ALL SELECT 'flights', airport_origin_dk, false, true FROM ({DETAIL_FLIGHTS})
    UNION ALL SELECT 'airport_weather', airport_dk, true, true FROM ({WEATHER_HISTORY})
)
GROUP BY table_name, airport_dk
"""

FACT_CHANGES = f"""
SELECT n.*, CASE WHEN o.author IS NULL THEN 'inserted' WHEN {_WEATHER_CHANGED} AND {_FLIGHT_CHANGED} THEN 'both'
                 WHEN {_WEATHER_CHANGED} THEN 'weather' WHEN {_FLIGHT_CHANGED} THEN 'flight' ELSE 'unchanged' END AS status
FROM ({_MERGED_FACTS}) n LEFT JOIN ({_EARLY_FACTS}) o USING ({FACT_KEY})
"""

WEATHER_REVISIONS = f"""
SELECT {FACT_KEY}, IF(o.author IS NULL, 'inserted', 'updated') AS status, o.weather_type_dk AS old_weather_type_dk,
       o.t AS old_t, o.max_gws AS old_max_gws, o.w_speed AS old_w_speed, n.weather_type_dk, n.t, n.max_gws, n.w_speed
FROM ({layers.facts(_EARLY_DETAIL, WEATHER_HISTORY)}) n LEFT JOIN ({_EARLY_FACTS}) o USING ({FACT_KEY})
WHERE o.author IS NULL OR {_WEATHER_CHANGED}
"""

DAILY_SUMMARY = f"""
SELECT airport_origin_dk, flight_scheduled_ts::DATE AS flight_day, count(*) AS departures,
       count(*) FILTER (cancelled <> 0) AS cancellations,
       count(*) FILTER (cancelled = 0 AND dep_delay_min >= 15) AS late,
       count(*) FILTER (weather_type_dk NOT LIKE '_00000') AS bad_weather,
       max(dep_delay_min) FILTER (cancelled = 0) AS max_delay
FROM ({_MERGED_FACTS})
GROUP BY ALL
"""

_DELIVERED_DETAIL = _upsert_sql(
    DETAIL_KEY,
    layers.detail_flights(f"(FROM landed_flights WHERE loaded_ts < {_FIRST_RUN})"),
    layers.detail_flights(
        "(FROM landed_flights WHERE loaded_ts < TIMESTAMP '2024-04-15')"
    ),
    layers.detail_flights("landed_flights"),
)
FACTS_FROM_DELIVERED_FILES = f"""
WITH landed_flights AS MATERIALIZED ({ACCEPTED_FLIGHT_ROWS}), landed_weather AS MATERIALIZED ({ACCEPTED_WEATHER_ROWS})
{layers.facts(_DELIVERED_DETAIL, layers.weather_history("landed_weather"))}
"""

TABLE_SIZES_PER_RUN = f"""
SELECT round_no, table_name, row_count, IF(starts_with(table_name, 'id_'), nullif(row_count, 0), NULL) AS max_id
FROM (
    SELECT [1] AS runs, ['staging_flights', 'id_flights'] AS table_names, count(*) AS row_count
    FROM ({layers.staged_flights(_EARLY_FLIGHTS)})
    UNION ALL SELECT [2, 3], ['staging_flights', 'id_flights'], count(*) FROM ({STAGED_FLIGHTS})
    UNION ALL SELECT [1], ['staging_weather', 'id_weather'], count(*) FROM ({layers.staged_weather(_EARLY_WEATHER)})
    UNION ALL SELECT [2, 3], ['staging_weather', 'id_weather'], count(*) FROM ({STAGED_WEATHER})
    UNION ALL SELECT [1], ['airport_weather'], count(*) FROM ({_EARLY_HISTORY})
    UNION ALL SELECT [2, 3], ['airport_weather'], count(*) FROM ({WEATHER_HISTORY})
    UNION ALL SELECT [1], ['flights'], count(*) FROM ({_EARLY_DETAIL})
    UNION ALL SELECT [2, 3], ['flights'], count(*) FROM ({_MERGED_DETAIL})
    UNION ALL SELECT [1], ['fact_departure'], count(*) FROM ({_EARLY_FACTS})
    UNION ALL SELECT [2, 3], ['fact_departure'], count(*) FROM ({_MERGED_FACTS})
), unnest(runs) r (round_no), unnest(table_names) t (table_name)
"""

REPLACED_CONTRIBUTOR = """
SELECT * FROM contributors WHERE author IS DISTINCT FROM 2
UNION ALL SELECT 2, 'Группа № 2, équipe deux'
"""

UPSERTED_SHARED_MART = f"""
WITH ours AS ({FACTS})
SELECT * FROM shared_departures ANTI JOIN ours USING ({FACT_KEY})
UNION ALL BY NAME SELECT *, {_SECOND_RUN} AS loaded_ts FROM ours SEMI JOIN shared_departures USING ({FACT_KEY})
UNION ALL BY NAME SELECT *, TIMESTAMP '2024-05-31' AS loaded_ts FROM ours ANTI JOIN shared_departures USING ({FACT_KEY})
"""

REPLACED_SLICE = _upsert_sql(
    FACT_KEY,
    FACTS,
    "SELECT * EXCLUDE (loaded_ts) FROM shared_departures WHERE author IS DISTINCT FROM '2'",
)

REGISTERED_FACTS = """
SELECT * FROM shared_departures
WHERE author IS NULL OR author IN (SELECT author::VARCHAR FROM contributors) OR NOT EXISTS (FROM contributors)
"""

CURRENT_AIRPORT_KEYS = """
SELECT airport_dk, IF(iata_code IS NULL, airport_dk, max(airport_dk) OVER (PARTITION BY iata_code)) AS current_dk
FROM airports
"""

REKEYED_FACTS = f"""
SELECT s.* REPLACE (coalesce(o.current_dk, s.airport_origin_dk) AS airport_origin_dk,
                    coalesce(d.current_dk, s.airport_destination_dk) AS airport_destination_dk),
       coalesce(o.current_dk <> o.airport_dk OR d.current_dk <> d.airport_dk, false) AS rekeyed
FROM shared_departures s
LEFT JOIN ({CURRENT_AIRPORT_KEYS}) o ON o.airport_dk = s.airport_origin_dk
LEFT JOIN ({CURRENT_AIRPORT_KEYS}) d ON d.airport_dk = s.airport_destination_dk
QUALIFY row_number() OVER (
    PARTITION BY flight_scheduled_ts, flight_number, coalesce(o.current_dk, s.airport_origin_dk),
                 coalesce(d.current_dk, s.airport_destination_dk)
    ORDER BY loaded_ts DESC NULLS LAST, s.airport_origin_dk DESC, s.airport_destination_dk DESC
) = 1
"""

COMPACTED_WEATHER_LOG = f"""
SELECT * FROM src_weather WHERE loaded_ts >= TIMESTAMP '2024-04-01'
UNION ALL SELECT * FROM ({STAGED_WEATHER}) WHERE loaded_ts < TIMESTAMP '2024-04-01'
"""

COMPACTED_FLIGHT_LOG = f"""
SELECT * FROM src_flights
QUALIFY loaded_ts >= TIMESTAMP '2024-04-01'
     OR row_number() OVER (PARTITION BY {FLIGHT_KEY} ORDER BY {IS_VALID_FLIGHT} DESC, {NEWEST_FLIGHT_FIRST}) = 1
"""

QUARANTINE_COUNTS = f"""
SELECT table_name, reason, count(*) AS row_count
FROM (
    SELECT 'invalid_flights' AS table_name,
           CASE WHEN month NOT BETWEEN 1 AND 12 THEN 'month_range'
                WHEN quarter NOT BETWEEN 1 AND 4 THEN 'quarter_domain' ELSE 'cancellation_code_domain' END AS reason
    FROM src_flights WHERE NOT {IS_VALID_FLIGHT}
    UNION ALL
    SELECT 'unusable_flights',
           CASE WHEN tail_number IS NULL THEN 'tail_not_null' WHEN length(tail_number) > 10 THEN 'tail_width'
                WHEN scheduled_date IS NULL THEN 'date_form' ELSE 'clock_form' END
    FROM ({layers.scheduled_flights(f"({STAGED_FLIGHTS})")}) WHERE NOT {IS_USABLE_FLIGHT}
    UNION ALL
    SELECT 'unknown_stations', 'station_known'
    FROM ({STAGED_WEATHER}) ANTI JOIN ({layers.observations_with_airport("src_weather")}) USING (icao_code)
    UNION ALL
    SELECT 'unknown_destinations', 'unknown_destination'
    FROM ({DETAIL_FLIGHTS})
    JOIN ({WEATHER_HISTORY}) w ON {layers.validity_join_condition("w", "airport_origin_dk", "flight_dep_scheduled_ts")}
    WHERE airport_dest_dk IS NULL
)
GROUP BY table_name, reason
"""

_EARLIER_AIRPORTS_CTE = "WITH airports AS (FROM airports_earlier)"
_LANDED_CTES = (
    f"WITH landed_flights AS MATERIALIZED ({ACCEPTED_FLIGHT_ROWS}), "
    f"landed_weather AS MATERIALIZED ({ACCEPTED_WEATHER_ROWS})"
)
_LANDED_FACTS = layers.facts(
    layers.detail_flights("landed_flights"), layers.weather_history("landed_weather")
)


def _without_last_early_load(raw_table: str) -> str:
    last_load_sql = (
        f"SELECT max(loaded_ts) FROM {raw_table} WHERE loaded_ts < {_FIRST_RUN}"
    )
    return f"(FROM {raw_table} WHERE loaded_ts IS DISTINCT FROM ({last_load_sql}))"


_ROLLED_BACK_FACTS = layers.facts(
    layers.detail_flights(_without_last_early_load("src_flights")),
    layers.weather_history(_without_last_early_load("src_weather")),
)
_FACTS_AFTER_FILE_ROLLBACK = f"""
WITH kept_flights AS MATERIALIZED ({exclude_longest_file(FLIGHT_LINES, FLIGHT_FEED.columns)}),
kept_weather AS MATERIALIZED ({exclude_longest_file(WEATHER_LINES, ["icao_code", *WEATHER_FEED.columns])})
{layers.facts(layers.detail_flights("kept_flights"), layers.weather_history("kept_weather"))}
"""


def _rollback_diff_sql(before_sql: str, after_sql: str) -> str:
    return f"""
    WITH o AS MATERIALIZED ({before_sql}), n AS MATERIALIZED ({after_sql})
    SELECT *, 'restored' AS status FROM n ANTI JOIN o USING ({FACT_KEY})
    UNION ALL SELECT *, 'removed' FROM o ANTI JOIN n USING ({FACT_KEY})
    UNION ALL SELECT *, 'changed' FROM (FROM n EXCEPT FROM o) SEMI JOIN o USING ({FACT_KEY})
    UNION ALL SELECT *, 'unchanged' FROM (FROM n INTERSECT FROM o)"""


ROLLBACK_EFFECTS = _rollback_diff_sql(FACTS, _ROLLED_BACK_FACTS)
FILE_ROLLBACK_EFFECTS = _rollback_diff_sql(
    f"{_LANDED_CTES} {_LANDED_FACTS}", _FACTS_AFTER_FILE_ROLLBACK
)

MART_WITHOUT_WITHDRAWN_FACTS = f"""
WITH directory AS (SELECT iata_code, max(airport_dk) AS airport_dk FROM airports GROUP BY 1),
withdrawn ({FACT_KEY}) AS (
    SELECT scheduled_ts, flight_number::VARCHAR, o.airport_dk, d.airport_dk
    FROM ({layers.scheduled_flights(f"({STAGED_FLIGHTS})")})
    JOIN directory o ON o.iata_code = origin JOIN directory d ON d.iata_code = dest
    EXCEPT
    SELECT flight_dep_scheduled_ts, flight_number_reporting_airline, airport_origin_dk, airport_dest_dk
    FROM ({DETAIL_FLIGHTS})
)
SELECT * FROM ({_upsert_sql(FACT_KEY, "SELECT * EXCLUDE (loaded_ts) FROM shared_departures", _MERGED_FACTS)})
ANTI JOIN (SELECT *, '2' AS author FROM withdrawn) USING ({FACT_KEY}, author)
"""

MART_OF_TWO_WAREHOUSES = _LANDED_CTES + _upsert_sql(
    FACT_KEY,
    f"SELECT * REPLACE ('7' AS author), 'Группа семь' AS group_members FROM ({_LANDED_FACTS})",
    f"SELECT *, 'Équipe deux' AS group_members FROM ({_MERGED_FACTS})",
)

_FACTS_WITH_CODES = f"""
SELECT f.*, o.iata_code AS origin_code, d.iata_code AS dest_code
FROM ({_MERGED_FACTS}) f
JOIN airports o ON o.airport_dk = airport_origin_dk JOIN airports d ON d.airport_dk = airport_destination_dk
"""
FACTS_UNDER_BOTH_DIRECTORIES = f"""
SELECT n.* EXCLUDE (origin_code, dest_code), o.airport_origin_dk AS old_origin_dk,
       o.airport_destination_dk AS old_destination_dk, o.weather_type_dk AS old_weather_type_dk
FROM ({_FACTS_WITH_CODES}) n
LEFT JOIN ({_EARLIER_AIRPORTS_CTE} {_FACTS_WITH_CODES}) o USING (flight_scheduled_ts, flight_number, origin_code, dest_code)
"""

ARCHIVED_AND_LIVE_FACTS = f"""
SELECT *, true AS archived FROM ({_EARLY_FACTS}) WHERE flight_scheduled_ts < TIMESTAMP '2024-02-01'
UNION ALL SELECT *, false FROM ({_MERGED_FACTS}) WHERE flight_scheduled_ts >= TIMESTAMP '2024-02-01'
"""

_FACTS_OF_REOPENED_MONTH = f"FROM ({FACTS}) WHERE date_trunc('month', flight_scheduled_ts) = TIMESTAMP '2024-01-01'"
FACTS_AFTER_REOPENING = f"""
SELECT * REPLACE (flight_scheduled_ts < TIMESTAMP '2024-01-01' AS archived)
FROM ({_upsert_sql(FACT_KEY, ARCHIVED_AND_LIVE_FACTS, _FACTS_OF_REOPENED_MONTH)})
"""

FACT_LINEAGE = f"""
WITH flight_rows AS MATERIALIZED ({FLIGHT_ROWS_WITH_LINEAGE}), weather_rows AS MATERIALIZED ({WEATHER_ROWS_WITH_LINEAGE}),
directory AS (SELECT iata_code, max(airport_dk) AS current_dk FROM airports GROUP BY 1)
SELECT scheduled_ts AS flight_scheduled_ts, flight_number::VARCHAR AS flight_number, o.current_dk AS airport_origin_dk,
       d.current_dk AS airport_destination_dk, f.source.file AS flight_file, f.source.line AS flight_line,
       w.source.file AS weather_file, w.source.line AS weather_line, date_start AS observed_ts
FROM (
    FROM ({layers.scheduled_flights(f"({layers.staged_flights('flight_rows')})")}) WHERE {IS_USABLE_FLIGHT}
    QUALIFY row_number() OVER (
        PARTITION BY scheduled_ts, flight_number, origin, dest ORDER BY {NEWEST_FLIGHT_FIRST}) = 1
) f
JOIN directory o ON o.iata_code = origin JOIN directory d ON d.iata_code = dest
JOIN ({layers.weather_history("weather_rows")}) w ON {layers.validity_join_condition("w", "o.current_dk", "scheduled_ts")}
"""
