"""DuckDB reference SQL for parsing archived CSV lines, used by the tests to compute expected results."""

from __future__ import annotations

from aerostrata.sources.csv import FLIGHT_FEED, WEATHER_FEED, Feed
from aerostrata.sources.tables import Field


def _cast_field_sql(field: Field, text_col: str) -> str:
    if field.type == "string":
        return text_col
    if field.type == "timestamp_ntz":
        pattern = r"\d\d\.\d\d\.\d{4} ([01]\d|2[0-3]):\d\d(:\d\d)?"
        cast_expr = f"try_strptime({text_col}, ['%d.%m.%Y %H:%M', '%d.%m.%Y %H:%M:%S'])"
    else:
        pattern = (
            r"[+-]?(\d+\.?\d*|\.\d+)"
            if field.type.startswith("decimal")
            else r"[+-]?\d+"
        )
        cast_expr = f"try_cast({text_col} AS {field.type})"
    return f"CASE WHEN regexp_full_match({text_col}, '{pattern}') THEN {cast_expr} END"


def parse_lines_sql(feed: Feed, archive: str) -> str:
    """Build SQL that parses archived data lines into typed columns, the first ``fault`` and the file's ``loaded_ts``."""
    line_pattern = feed.delimiter.join(
        [f'("(?:[^"]|"")*"|[^"{feed.delimiter}]*)'] * len(feed.fields)
    )
    text_exprs, cast_exprs, error_cases = [], [], []
    for field in feed.fields:
        token = f"pieces['{field.name}']"
        text_col = f"{field.name}_text"
        text_exprs.append(
            f"""IF({token} LIKE '"%', replace({token}[2:-2], '""', '"'), nullif({token}, '')) AS {text_col}"""
        )
        cast_exprs.append(f"{_cast_field_sql(field, text_col)} AS {field.name}")
        error_cases += [
            f"WHEN {field.required} AND {text_col} IS NULL THEN ['missing', '{field.name}']",
            f"WHEN {text_col} IS NOT NULL AND {field.name} IS NULL THEN ['type', '{field.name}']",
            f"WHEN length({text_col}) > {field.width or 'NULL'} THEN ['width', '{field.name}']",
        ]
    return f"""
    SELECT *, CASE WHEN NOT regexp_full_match(line_text, '{line_pattern}') THEN ['shape', NULL] {" ".join(error_cases)} END AS fault
    FROM (
        SELECT *, {", ".join(text_exprs)}, {", ".join(cast_exprs)}
        FROM (
            SELECT *, regexp_extract(line_text, '^{line_pattern}$', {feed.columns}) AS pieces,
                   max(delivered_ts) OVER (PARTITION BY file_name) AS loaded_ts
            FROM {archive}
        )
        WHERE line_no <> 1
    )"""


_WEATHER_ARCHIVE = """(
    SELECT *, coalesce(max(station) OVER (PARTITION BY file_name), 'LNK') AS icao_code FROM weather_csv_lines
)"""
FLIGHT_LINES = parse_lines_sql(FLIGHT_FEED, "flight_csv_lines")
WEATHER_LINES = parse_lines_sql(WEATHER_FEED, _WEATHER_ARCHIVE)

ACCEPTED_FLIGHT_ROWS = f"""
SELECT {", ".join(FLIGHT_FEED.columns)}, loaded_ts FROM ({FLIGHT_LINES})
QUALIFY count(fault) OVER (PARTITION BY file_name) = 0
"""

ACCEPTED_WEATHER_ROWS = f"""
SELECT icao_code, {", ".join(WEATHER_FEED.columns)}, loaded_ts FROM ({WEATHER_LINES})
QUALIFY count(fault) OVER (PARTITION BY file_name) = 0
"""


def exclude_longest_file(lines_sql: str, columns: list[str]) -> str:
    """Build SQL that selects the accepted parsed lines, excluding the accepted file with the most rows."""
    accepted_sql = (
        f"FROM ({lines_sql}) QUALIFY count(fault) OVER (PARTITION BY file_name) = 0"
    )
    longest_file_sql = f"SELECT file_name FROM ({accepted_sql}) GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1"
    return f"SELECT {', '.join(columns)}, loaded_ts FROM ({accepted_sql}) WHERE file_name <> ({longest_file_sql})"


_FIRST_SOURCE = "min(struct_pack(file := file_name, line := line_no)) AS source"

FLIGHT_ROWS_WITH_LINEAGE = f"""
SELECT {", ".join(FLIGHT_FEED.columns)}, loaded_ts, {_FIRST_SOURCE}
FROM (FROM ({FLIGHT_LINES}) QUALIFY count(fault) OVER (PARTITION BY file_name) = 0)
GROUP BY ALL
"""

WEATHER_ROWS_WITH_LINEAGE = f"""
SELECT icao_code, {", ".join(WEATHER_FEED.columns)}, loaded_ts, {_FIRST_SOURCE}
FROM (FROM ({WEATHER_LINES}) QUALIFY count(fault) OVER (PARTITION BY file_name) = 0)
GROUP BY ALL
"""

BAD_LINES = f"""
SELECT feed, file_name, line_no, fault[1] AS reason, fault[2] AS field_name
FROM (
    SELECT 'flights' AS feed, file_name, line_no, fault FROM ({FLIGHT_LINES})
    UNION ALL
    SELECT 'weather', file_name, line_no, fault FROM ({WEATHER_LINES})
)
WHERE fault IS NOT NULL
"""

FILE_VALIDATION_RESULTS = f"""
SELECT feed, file_name, max(delivered_ts) AS loaded_ts, count(reason) = 0 AS accepted,
       count(*) FILTER (line_no <> 1) AS data_lines, count(reason) AS bad_lines
FROM (
    SELECT 'flights' AS feed, file_name, line_no, delivered_ts FROM flight_csv_lines
    UNION ALL
    SELECT 'weather', file_name, line_no, delivered_ts FROM weather_csv_lines
)
LEFT JOIN ({BAD_LINES}) USING (feed, file_name, line_no)
GROUP BY feed, file_name
"""
