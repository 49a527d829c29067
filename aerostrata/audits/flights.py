"""Data quality audits for raw and staged flights."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    expr,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    row_number,
    struct,
    trunc,
    when,
)

from aerostrata.functions.schedule import clock_minutes, leading_date, trailing_seconds
from aerostrata.functions.times import DAY, MINUTE
from aerostrata.operators.columns import with_columns_evaluated_once
from aerostrata.operators.dedup import key_window, latest_per_key
from aerostrata.operators.merge import differs
from aerostrata.plans.flights import FLIGHT_NATURAL_KEY, usable_flights, valid_flights
from aerostrata.schema import (
    DETAIL_KEY,
    FLIGHT_COLUMNS,
    FLIGHT_KEY,
    FLIGHT_VALUE_COLUMNS,
)


def find_duplicate_keys(raw_flights: DataFrame) -> DataFrame:
    """Return flight keys with multiple raw rows, counting their ``loads`` and distinct rows (``variants``).

    A key is ``tied`` if its latest load contains conflicting rows, so load time alone cannot deduplicate it.
    """
    row_counts = raw_flights.selectExpr(
        *FLIGHT_KEY, "loaded_ts", "1L AS raw_rows", "0L AS variants"
    )
    # Count each variant in the latest load that contains it.
    variant_counts = (
        raw_flights.groupBy(*FLIGHT_COLUMNS)
        .agg(F.max("loaded_ts").alias("loaded_ts"))
        .selectExpr(*FLIGHT_KEY, "loaded_ts", "0L AS raw_rows", "1L AS variants")
    )
    sum_exprs = [F.sum(name).alias(name) for name in ("raw_rows", "variants")]
    return (
        row_counts.unionByName(variant_counts)
        .groupBy(*FLIGHT_KEY, "loaded_ts")
        .agg(*sum_exprs)
        .groupBy(*FLIGHT_KEY)
        .agg(
            *sum_exprs,
            count("*").alias("loads"),
            F.min("loaded_ts").alias("first_loaded_ts"),
            F.max("loaded_ts").alias("last_loaded_ts"),
            expr("max_by(variants, loaded_ts) > 1 AS tied"),
        )
        .filter("raw_rows > 1")
        .select(
            *FLIGHT_KEY,
            "raw_rows",
            "loads",
            "variants",
            "first_loaded_ts",
            "last_loaded_ts",
            "tied",
        )
    )


def build_version_history(raw_flights: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each flight key by load time, listing the columns changed in each version.

    Rows are first deduplicated per key and load, so each window partition has at most one row per load.
    """
    deduplicated = latest_per_key(
        raw_flights, (*FLIGHT_KEY, "loaded_ts"), FLIGHT_COLUMNS
    )
    window = key_window(raw_flights, FLIGHT_KEY).orderBy("loaded_ts")
    changed_columns = concat_ws(
        ",", *[when(differs([name]), name) for name in FLIGHT_VALUE_COLUMNS]
    )
    return (
        deduplicated.withColumn("old", lag(struct(*FLIGHT_VALUE_COLUMNS)).over(window))
        .filter(isnull("old") | differs(FLIGHT_VALUE_COLUMNS))
        .select(
            *FLIGHT_KEY,
            row_number().over(window).alias("version_no"),
            col("loaded_ts").alias("valid_from"),
            lead("loaded_ts").over(window).alias("valid_to"),
            when(isnotnull("old"), changed_columns).alias("changed_columns"),
            "tail_number",
            "dep_delay_minutes",
            "cancelled",
        )
    )


def profile_date_formats(raw_flights: DataFrame) -> DataFrame:
    """Parse each distinct ``flight_date`` string as a timestamp and report the offset its time part would add."""
    return (
        raw_flights.groupBy("flight_date")
        .agg(count("*").alias("raw_rows"))
        .withColumn("date", leading_date("flight_date"))
        .withColumn(
            "shift_seconds", when(isnotnull("date"), trailing_seconds("flight_date"))
        )
        .selectExpr(
            "flight_date",
            "raw_rows",
            "CAST(date AS TIMESTAMP_NTZ) + INTERVAL '1' SECOND * shift_seconds AS parsed_ts",
            "replace(CAST(date AS STRING), '-', '') AS date_key",
            "shift_seconds",
        )
    )


def find_key_format_collisions(staged_flights: DataFrame) -> DataFrame:
    """Return flights staged under multiple date or time formats, flagging those with conflicting values."""
    usable = usable_flights(staged_flights)
    compared_values = struct(
        "reporting_airline", "tail_number", "dep_delay_minutes", "cancelled"
    )
    return (
        usable.withColumn(
            "spellings", count("*").over(key_window(usable, FLIGHT_NATURAL_KEY))
        )
        .filter("spellings > 1")
        .groupBy(*FLIGHT_NATURAL_KEY, "spellings")
        .agg(
            expr(
                "array_join(sort_array(collect_list(concat(flight_date, '@', crs_dep_time))), '|')"
            ),
            F.min(compared_values) != F.max(compared_values),
        )
        .withColumn("flight_number", col("flight_number").cast("string"))
        .toDF(*DETAIL_KEY, "spellings", "spelling_list", "conflicting")
    )


def count_calendar_mismatches(flights: DataFrame) -> DataFrame:
    """Count detail flights whose reported year, quarter or month does not match their scheduled date.

    Counts are per airline and scheduled month. Staging only range-checks these fields, so reports that group
    by them can assign flights to the wrong period.
    """
    mismatch_counts = [
        expr(f"count_if({part} <> {part}(flight_scheduled_date)) AS wrong_{part}")
        for part in ("year", "quarter", "month")
    ]
    month_start = trunc("flight_scheduled_date", "month").alias("month_start")
    return flights.groupBy("report_airline", month_start).agg(
        count("*").alias("flights"), *mismatch_counts
    )


def find_carrier_conflicts(raw_flights: DataFrame) -> DataFrame:
    """Return flight keys reported by multiple airlines, with the airline staging keeps and the first overwritten.

    The key excludes the airline, so one carrier's flight silently overwrites another's with the same number,
    route and scheduled departure.
    """
    airlines_per_key = (
        valid_flights(raw_flights)
        .groupBy(*FLIGHT_KEY, "reporting_airline")
        .agg(
            expr(
                "max(struct(loaded_ts, year, quarter, month, reporting_airline)) AS newest"
            )
        )
        .groupBy(*FLIGHT_KEY)
        .agg(
            count("*").alias("airlines"),
            F.max("newest").alias("kept"),
            F.min("newest").alias("displaced"),
        )
    )
    return airlines_per_key.filter("airlines > 1").selectExpr(
        *FLIGHT_KEY,
        "airlines",
        "kept.reporting_airline AS kept_airline",
        "displaced.reporting_airline AS first_displaced_airline",
    )


def find_departure_mismatches(
    staged_flights: DataFrame, tolerance_minutes: int = 1
) -> DataFrame:
    """Return flights whose ``dep_time`` differs from scheduled time plus delay by more than ``tolerance_minutes``.

    The warehouse derives the actual departure and ignores ``dep_time``, so this is the only check on the delay.
    ``dep_time`` has no date, so ``minutes_off`` is the shortest signed difference modulo 24 hours.
    """
    minutes_per_day = DAY // MINUTE
    diff_sql = (
        "reported_minute - scheduled_minute - CAST(round(dep_delay_minutes) AS INT)"
    )
    return (
        with_columns_evaluated_once(
            staged_flights, reported_minute=clock_minutes("dep_time")
        )
        .withColumn(
            "minutes_off",
            expr(
                f"pmod({diff_sql} + {minutes_per_day // 2}, {minutes_per_day}) - {minutes_per_day // 2}"
            ),
        )
        .filter(F.abs("minutes_off") > tolerance_minutes)
        .select(
            *FLIGHT_KEY,
            "reporting_airline",
            "dep_time",
            "dep_delay_minutes",
            "minutes_off",
        )
    )


def audit_key_map(key_map: DataFrame, raw_flights: DataFrame) -> DataFrame:
    """Summarize a flight key map per source system: keys with multiple IDs, keys with no raw row, and ID range."""
    raw_keys = (
        raw_flights.select(*FLIGHT_KEY).distinct().withColumn("is_delivered", lit(True))
    )
    id_range = [F.min("min_id").alias("min_id"), F.max("max_id").alias("max_id")]
    return (
        key_map.groupBy("system_n", *FLIGHT_KEY)
        .agg(
            count("*").alias("ids"),
            F.min("dwh_id").alias("min_id"),
            F.max("dwh_id").alias("max_id"),
        )
        .join(raw_keys, list(FLIGHT_KEY), "left")
        .groupBy("system_n")
        .agg(
            F.sum("ids").alias("ids"),
            count("*").alias("keys"),
            expr("count_if(ids > 1) AS ambiguous_keys"),
            expr("count_if(is_delivered IS NULL) AS orphaned_keys"),
            *id_range,
        )
    )
