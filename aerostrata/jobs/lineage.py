"""Row-level lineage from each fact to the source file lines of its flight and weather observation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from aerostrata import schema
from aerostrata.jobs.mart import written_by
from aerostrata.jobs.warehouse import Warehouse
from aerostrata.operators.dedup import latest_per_key
from aerostrata.plans.departures import FACT_COLUMN_RENAMES, OWN_AUTHOR, with_weather
from aerostrata.plans.flights import (
    FLIGHT_NATURAL_KEY,
    usable_flights,
    valid_flights,
    with_schedule,
)
from aerostrata.plans.weather import airport_observations
from aerostrata.schema import DETAIL_KEY, FACT_KEY, FLIGHT_COLUMNS, FLIGHT_KEY
from aerostrata.sources.tables import Field, TableSpec

FACT_LINEAGE = TableSpec(
    "mart",
    "fact_lineage",
    (
        *sorted(
            schema.FACT_DEPARTURE.pick(*FACT_KEY),
            key=lambda field: FACT_KEY.index(field.name),
        ),
        Field("flight_file", "string"),
        Field("flight_line", "bigint"),
        Field("weather_file", "string"),
        Field("weather_line", "bigint"),
        Field("observed_ts", "timestamp_ntz"),
    ),
    key=FACT_KEY,
    time_column="flight_scheduled_ts",
)
_SOURCE_COLUMNS = ("file_name", "line_no")


def _get_flight_lineage(warehouse: Warehouse) -> DataFrame:
    """Return the fact key of each detail flight with its source file and line number.

    A detail row identifies its source load by ``raw_loaded_ts``. Within that load, a variant still in staging takes
    precedence over a superseded one, which is only used as a fallback for flights withdrawn from staging.
    """
    version_key = [*FLIGHT_KEY, "raw_loaded_ts"]
    raw = valid_flights(warehouse.read(schema.SRC_FLIGHTS)).withColumnRenamed(
        "loaded_ts", "raw_loaded_ts"
    )
    staged = warehouse.read(schema.STAGING_FLIGHTS).select(
        *version_key, lit(True).alias("is_staged")
    )
    usable = usable_flights(
        with_schedule(latest_per_key(raw, version_key, FLIGHT_COLUMNS, _SOURCE_COLUMNS))
    )
    variants = usable.join(staged, version_key, "left")
    deduplicated = latest_per_key(
        variants, (*FLIGHT_NATURAL_KEY, "raw_loaded_ts"), ("is_staged", *FLIGHT_COLUMNS)
    )
    source_lines = deduplicated.withColumn(
        "flight_number", col("flight_number").cast("string")
    )
    source_lines = source_lines.select(
        *FLIGHT_NATURAL_KEY, "raw_loaded_ts", *_SOURCE_COLUMNS
    )
    source_lines = source_lines.toDF(
        *DETAIL_KEY, "raw_loaded_ts", "flight_file", "flight_line"
    )
    lineage = warehouse.read(schema.FLIGHTS).join(
        source_lines, [*DETAIL_KEY, "raw_loaded_ts"]
    )
    return lineage.withColumnsRenamed(FACT_COLUMN_RENAMES).select(
        *FACT_KEY, "flight_file", "flight_line"
    )


def write_fact_lineage(
    warehouse: Warehouse, airports: DataFrame, author: int = OWN_AUTHOR
) -> None:
    """Overwrite :data:`FACT_LINEAGE` with one row for each of the author's facts. The warehouse must be up to date.

    Duplicate raw rows resolve to the lowest file name and line number. Both are null if the raw row has no source
    file or was deleted by compaction.
    """
    facts = (
        warehouse.read(schema.FACT_DEPARTURE)
        .filter(written_by(author))
        .select(*FACT_KEY)
    )
    raw_weather = warehouse.read(schema.SRC_WEATHER).withColumnRenamed(
        "loaded_ts", "raw_loaded_ts"
    )
    origin_lookup = {"weather": ("airport_origin_dk", "flight_scheduled_ts")}
    weather_lineage = with_weather(
        facts,
        airport_observations(raw_weather, airports, _SOURCE_COLUMNS),
        origin_lookup,
        *_SOURCE_COLUMNS,
    ).selectExpr(
        *FACT_KEY,
        "weather.file_name AS weather_file",
        "weather.line_no AS weather_line",
        "weather.date_start AS observed_ts",
    )
    warehouse.table(FACT_LINEAGE).overwrite(
        weather_lineage.join(_get_flight_lineage(warehouse), list(FACT_KEY), "left")
    )
