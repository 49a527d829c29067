"""Cross-table audits for constraint violations, unresolved codes and rows missing from the mart."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    isnull,
    lit,
    when,
    zeroifnull,
)

from aerostrata.functions.conditions import FLAGS, normalize_station_code
from aerostrata.functions.times import micros_to_minutes, micros_between
from aerostrata.jobs.shared_mart import registered_authors, with_current_airports
from aerostrata.operators.constraints import violates, first_violated_rule
from aerostrata.plans.departures import (
    weather_history_starts,
    with_mart_rejection_reason,
)
from aerostrata.plans.flights import DETAIL_CHECKS, with_schedule
from aerostrata.plans.weather import with_station_airport
from aerostrata.schema import DETAIL_KEY, FLIGHT_CHECKS, FLIGHT_KEY, WEATHER_KEY
from aerostrata.scratch import materialize


def _count_violations_by_rule(
    df: DataFrame, key: tuple[str, ...], uniqueness_rule: str, rules: Mapping[str, str]
) -> DataFrame:
    counts_per_key = df.groupBy(*key).agg(
        count("*").alias("checked"),
        (count("*") - 1).alias(uniqueness_rule),
        *[
            count_if(violates(condition)).alias(name)
            for name, condition in rules.items()
        ],
    )
    totals = counts_per_key.agg(
        *[
            zeroifnull(F.sum(name)).alias(name)
            for name in ("checked", uniqueness_rule, *rules)
        ]
    )
    return totals.unpivot(
        "checked", [*rules, uniqueness_rule], "rule_name", "violations"
    )


def count_constraint_violations(
    raw_flights: DataFrame, raw_weather: DataFrame, airports: DataFrame
) -> DataFrame:
    """Count the raw rows that violate each staging and detail rule, scanning each raw table once."""
    flight_violations = _count_violations_by_rule(
        with_schedule(raw_flights),
        FLIGHT_KEY,
        "flight_key_unique",
        {**FLIGHT_CHECKS, **DETAIL_CHECKS},
    )
    weather_violations = _count_violations_by_rule(
        with_station_airport(raw_weather, airports),
        WEATHER_KEY,
        "weather_key_unique",
        {"station_known": "airport_dk IS NOT NULL"},
    )
    return flight_violations.unionByName(weather_violations).select(
        "rule_name", "checked", "violations"
    )


def audit_code_resolution(
    raw_flights: DataFrame, raw_weather: DataFrame, airports: DataFrame
) -> DataFrame:
    """Classify each raw airport and station code as ``unknown``, ``resolved`` or ``ambiguous`` in ``airports``."""
    code_counts = (
        raw_flights.unpivot([], ["origin", "dest"], "role", "code")
        .unionByName(raw_weather.selectExpr("'station' AS role", "icao_code AS code"))
        .groupBy("role", "code")
        .agg(count("*").alias("raw_rows"))
        .withColumns(
            {
                "listed_as": expr("IF(role = 'station', 'icao_code', 'iata_code')"),
                "listed_code": when(
                    col("role") == "station", normalize_station_code("code")
                ).otherwise(col("code")),
            }
        )
    )
    code_lookup = (
        airports.unpivot(
            "airport_dk", ["iata_code", "icao_code"], "listed_as", "listed_code"
        )
        .groupBy("listed_as", "listed_code")
        .agg(count("*").alias("matches"), F.max("airport_dk").alias("airport_dk"))
    )
    return code_counts.join(
        code_lookup, ["listed_as", "listed_code"], "left"
    ).selectExpr(
        "role",
        "code",
        "raw_rows",
        "zeroifnull(matches) AS matches",
        "airport_dk",
        "CASE WHEN matches = 1 THEN 'resolved' WHEN matches > 1 THEN 'ambiguous' ELSE 'unknown' END AS status",
    )


def find_unmatched_departures(flights: DataFrame, observations: DataFrame) -> DataFrame:
    """Return detail flights that produce no fact row, each with the first applicable rejection ``reason``."""
    unmatched = with_mart_rejection_reason(
        flights, materialize(weather_history_starts(observations))
    ).filter("reason IS NOT NULL")
    return unmatched.select(*DETAIL_KEY, "report_airline", "reason")


def reconcile_row_counts(
    raw_flights: DataFrame,
    staged_flights: DataFrame,
    flights: DataFrame,
    observations: DataFrame,
) -> DataFrame:
    """Count the raw flight rows per load that reach the mart or are dropped at each step.

    This uses aggregate counts rather than row-level lineage. Each layer adds its rows to their new outcome
    (``fate``) and subtracts them from the one the previous layer assigned, so the totals match the raw row count.
    """

    def count_outcomes(
        df: DataFrame,
        load_ts_column: str,
        outcome: Column,
        previous_outcome: str | None,
    ) -> DataFrame:
        counts = df.groupBy(
            col(load_ts_column).alias("loaded_ts"), outcome.alias("fate")
        ).agg(count("*").alias("raw_rows"))
        if previous_outcome is None:
            return counts
        adjustments_sql = f"stack(2, fate, raw_rows, '{previous_outcome}', -raw_rows) AS (fate, raw_rows)"
        return counts.selectExpr("loaded_ts", adjustments_sql)

    raw_outcome = when(
        first_violated_rule(FLIGHT_CHECKS).isNull(), "superseded"
    ).otherwise("invalid")
    staged_outcome = (
        when(isnull("tail_number"), "no_tail")
        .when(first_violated_rule(DETAIL_CHECKS).isNotNull(), "unreadable")
        .otherwise("respelled")
    )
    flights_with_reason = with_mart_rejection_reason(
        flights, materialize(weather_history_starts(observations))
    )
    detail_outcome = expr("IF(reason IS NULL, 'in_mart', 'unmatched')")
    return (
        count_outcomes(raw_flights, "loaded_ts", raw_outcome, None)
        .unionByName(
            count_outcomes(
                staged_flights, "raw_loaded_ts", staged_outcome, "superseded"
            )
        )
        .unionByName(
            count_outcomes(
                flights_with_reason, "raw_loaded_ts", detail_outcome, "respelled"
            )
        )
        .groupBy("loaded_ts", "fate")
        .agg(F.sum("raw_rows").alias("raw_rows"))
        .filter("raw_rows <> 0")
    )


def audit_mart_integrity(
    facts: DataFrame, airports: DataFrame, contributors: DataFrame
) -> DataFrame:
    """Count shared mart facts with unknown or outdated airport keys or inconsistent derived columns, per author."""
    is_valid_weather_key = (
        col("weather_type_dk").rlike(rf"^[01]{{{len(FLAGS)}}}\z").eqNullSafe(True)
    )
    actual_delay = micros_to_minutes(
        micros_between("flight_scheduled_ts", "flight_actual_time")
    )
    violation_counts = (
        with_current_airports(facts, airports)
        .groupBy("author")
        .agg(
            count("*").alias("facts"),
            expr(
                "count_if(current_origin IS NULL OR current_destination IS NULL) AS unknown_airport"
            ),
            count_if("outdated").alias("outdated_airport"),
            count_if(~is_valid_weather_key).alias("bad_weather_key"),
            count_if(~actual_delay.eqNullSafe(F.round("dep_delay_min"))).alias(
                "wrong_actual_time"
            ),
        )
    )
    registered = registered_authors(contributors).withColumn("registered", lit(True))
    return (
        violation_counts.join(registered, "author", "left")
        .fillna({"registered": False})
        .select("author", "registered", *violation_counts.columns[1:])
    )
