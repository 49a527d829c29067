"""Transform raw flight records into typed detail-layer flights."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from aerostrata.functions.schedule import clock_minutes, leading_date
from aerostrata.functions.times import add_minutes
from aerostrata.operators.columns import with_columns_evaluated_once
from aerostrata.operators.constraints import first_violated_rule
from aerostrata.operators.dedup import repartition_if_small, key_window, latest_per_key
from aerostrata.operators.repeats import Increment, should_prefilter, resolve_duplicates
from aerostrata.plans.airports import with_airport_key
from aerostrata.schema import (
    DETAIL_KEY,
    FLIGHT_CHECKS,
    FLIGHT_COLUMNS,
    FLIGHT_KEY,
    TAIL_NUMBER_WIDTH,
)

# Keep the latest load. Break ties by column values so the result does not depend on row order.
FLIGHT_DEDUP_ORDER = ("raw_loaded_ts", *FLIGHT_COLUMNS)
# Key columns shared by all versions and date/time format variants of a flight.
SERVICE_KEY = ("flight_number", "origin", "dest")
# Identifies a flight regardless of how its raw date and time are formatted.
FLIGHT_NATURAL_KEY = ("scheduled_ts", *SERVICE_KEY)
# Validation rules a staged flight must pass to enter the detail layer.
DETAIL_CHECKS = {
    "tail_not_null": "tail_number IS NOT NULL",
    "tail_width": f"length(tail_number) <= {TAIL_NUMBER_WIDTH}",
    "date_form": "scheduled_date IS NOT NULL",
    "clock_form": "scheduled_minute IS NOT NULL",
}


def with_schedule(flights: DataFrame) -> DataFrame:
    """Add ``scheduled_date``, ``scheduled_minute`` (minute of day) and the combined ``scheduled_ts``.

    A time of 2400 rolls ``scheduled_ts`` over to the next day but leaves ``scheduled_date`` unchanged.
    Any time component in ``flight_date`` is ignored.
    """
    parsed = with_columns_evaluated_once(
        flights,
        scheduled_date=leading_date("flight_date"),
        scheduled_minute=clock_minutes("crs_dep_time"),
    )
    return parsed.withColumn(
        "scheduled_ts",
        add_minutes("CAST(scheduled_date AS TIMESTAMP_NTZ)", "scheduled_minute"),
    )


def valid_flights(raw: DataFrame) -> DataFrame:
    """Return the raw rows that pass the staging checks."""
    return raw.filter(first_violated_rule(FLIGHT_CHECKS).isNull())


def staged_flights(raw: DataFrame) -> DataFrame:
    """Return the latest valid row per flight key, with its schedule parsed."""
    versions = valid_flights(repartition_if_small(raw, SERVICE_KEY)).withColumnRenamed(
        "loaded_ts", "raw_loaded_ts"
    )
    # scheduled_ts is derived from the key. Putting it first leaves the rows nearly sorted for the next deduplication.
    return latest_per_key(
        with_schedule(versions), ("scheduled_ts", *FLIGHT_KEY), FLIGHT_DEDUP_ORDER
    )


def usable_flights(staged: DataFrame) -> DataFrame:
    """Return the staged rows that pass the detail-layer checks."""
    return staged.filter(first_violated_rule(DETAIL_CHECKS).isNull())


def unusable_flights(staged: DataFrame) -> DataFrame:
    """Return the staged rows that fail the detail-layer checks, with the rejection ``reason``."""
    return staged.withColumn("reason", first_violated_rule(DETAIL_CHECKS)).filter(
        "reason IS NOT NULL"
    )


def _deduplicate_flights(staged: DataFrame) -> DataFrame:
    return latest_per_key(
        usable_flights(staged), FLIGHT_NATURAL_KEY, FLIGHT_DEDUP_ORDER
    )


def typed_flights(staged: DataFrame) -> DataFrame:
    """Build detail flights without airport keys from the latest usable row per natural key."""
    return _to_detail_columns(_deduplicate_flights(staged))


def typed_raw_flights(raw: DataFrame) -> DataFrame:
    """Compute :func:`typed_flights` from a raw log. For large inputs, only rows with duplicate keys are shuffled."""
    if not should_prefilter(raw):
        return typed_flights(staged_flights(raw))

    def deduplicate(df: DataFrame) -> DataFrame:
        return _deduplicate_flights(
            latest_per_key(df, ("scheduled_ts", *FLIGHT_KEY), FLIGHT_DEDUP_ORDER)
        )

    versions = with_schedule(
        valid_flights(raw).withColumnRenamed("loaded_ts", "raw_loaded_ts")
    )
    return _to_detail_columns(
        usable_flights(resolve_duplicates(versions, FLIGHT_NATURAL_KEY, deduplicate))
    )


def typed_stored_flights(staged: DataFrame) -> DataFrame:
    """Compute :func:`typed_flights` from stored rows. For large inputs, only rows with duplicate keys are shuffled."""

    def deduplicate(df: DataFrame) -> DataFrame:
        return _deduplicate_flights(repartition_if_small(df, FLIGHT_NATURAL_KEY))

    return _to_detail_columns(
        resolve_duplicates(usable_flights(staged), FLIGHT_NATURAL_KEY, deduplicate)
    )


def typed_changed_flights(staged: DataFrame, is_changed: Column) -> DataFrame:
    """Compute :func:`typed_stored_flights` for flights where any staged row, usable or not, matches ``is_changed``."""

    def deduplicate(df: DataFrame) -> DataFrame:
        any_changed = F.max("_changed").over(key_window(df, FLIGHT_NATURAL_KEY))
        return _deduplicate_flights(df.withColumn("_changed", any_changed))

    scheduled = staged.filter("scheduled_ts IS NOT NULL").withColumn(
        "_changed", is_changed
    )
    deduped = resolve_duplicates(
        scheduled,
        FLIGHT_NATURAL_KEY,
        deduplicate,
        increment=Increment("_changed", "scheduled_ts"),
    )
    return _to_detail_columns(usable_flights(deduped).filter("_changed"))


def _to_detail_columns(deduped: DataFrame) -> DataFrame:
    """Project deduplicated flights onto the detail-layer columns.

    The actual departure is the scheduled departure plus the delay rounded to whole minutes. The reported
    ``dep_time`` has no date and is not used.
    """
    actual_ts = add_minutes("scheduled_ts", "CAST(round(dep_delay_minutes) AS INT)")
    return deduped.withColumn("flight_dep_actual_ts", actual_ts).selectExpr(
        "year",
        "quarter",
        "month",
        "scheduled_date AS flight_scheduled_date",
        "CAST(flight_dep_actual_ts AS DATE) AS flight_actual_date",
        "scheduled_ts AS flight_dep_scheduled_ts",
        "flight_dep_actual_ts",
        "reporting_airline AS report_airline",
        "tail_number",
        "CAST(flight_number AS STRING) AS flight_number_reporting_airline",
        "origin AS origin_code",
        "dest AS dest_code",
        "CAST(dep_delay_minutes AS DOUBLE) AS dep_delay_minutes",
        "CAST(round(cancelled) AS INT) AS cancelled",
        "cancellation_code",
        "CAST(weather_delay AS DOUBLE) AS weather_delay",
        "CAST(air_time AS DOUBLE) AS air_time",
        "CAST(distance AS DOUBLE) AS distance",
        "raw_loaded_ts",
    )


def detail_keys(staged: DataFrame) -> DataFrame:
    """Select the detail key columns from rows with a parsed schedule."""
    return staged.selectExpr(
        "scheduled_ts", "CAST(flight_number AS STRING)", "origin", "dest"
    ).toDF(*DETAIL_KEY)


def with_airports(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Add origin and destination airport keys to typed flights. Unmatched codes get a null key."""
    with_origin = with_airport_key(
        flights, airports, "iata_code", col("origin_code"), "airport_origin_dk"
    )
    return with_airport_key(
        with_origin, airports, "iata_code", col("dest_code"), "airport_dest_dk"
    )


def arrival_time() -> Column:
    """Return a detail flight's actual departure plus its air time rounded up to whole minutes, or null if unknown."""
    return add_minutes("flight_dep_actual_ts", "IF(air_time > 0, ceil(air_time), NULL)")
