"""Raw-to-staging jobs: validate records and deduplicate to the latest record per key."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_add,
    isnull,
    lead,
    lit,
    row_number,
    when,
)

from aerostrata.functions.schedule import clock_minutes, leading_date
from aerostrata.functions.times import DAY, MINUTE, timestamp_literal
from aerostrata.jobs.load_window import (
    LoadWindow,
    get_day_ranges,
    compute_load_window,
    loaded_after,
    loaded_at_or_after,
)
from aerostrata.jobs.warehouse import Warehouse
from aerostrata.operators.constraints import Rules, first_violated_rule, require_unique
from aerostrata.operators.dedup import (
    repartition_if_small,
    latest_per_key,
    latest_first_window,
)
from aerostrata.operators.joins import prepare_lookup, split_by_keys
from aerostrata.operators.merge import differs, with_previous_version
from aerostrata.operators.repeats import Increment, resolve_duplicates
from aerostrata.plans.flights import (
    DETAIL_CHECKS,
    FLIGHT_DEDUP_ORDER,
    valid_flights,
    with_schedule,
)
from aerostrata.plans.weather import OBSERVATION_DEDUP_ORDER
from aerostrata.schema import (
    AIRPORT_WEATHER,
    ARCHIVED_FACTS,
    FLIGHT_CHECKS,
    FLIGHT_COLUMNS,
    FLIGHT_KEY,
    FLIGHT_VALUE_COLUMNS,
    FLIGHTS,
    INVALID_FLIGHTS,
    LOADED_TS,
    STAGING_FLIGHTS,
    STAGING_WEATHER,
)
from aerostrata.scratch import materialized
from aerostrata.session import run_concurrently
from aerostrata.sources.tables import Days, Field, Table, TableSpec

LOAD_VALIDATION_RESULTS = TableSpec(
    "control",
    "load_verdicts",
    (
        LOADED_TS,
        Field("raw_rows", "bigint"),
        Field("candidates", "bigint"),
        Field("check_failures", "bigint"),
        Field("detail_failures", "bigint"),
        Field("verdict", "string"),
    ),
    key=("loaded_ts",),
)
FLIGHT_INCREMENT = TableSpec(
    "control",
    "flight_increment",
    (*STAGING_FLIGHTS.pick(*FLIGHT_COLUMNS, "loaded_ts"), Field("action", "string")),
    key=FLIGHT_KEY,
)


def add_staging_timestamps(raw: DataFrame, now: datetime) -> DataFrame:
    """Set ``loaded_ts`` and ``changed_ts`` to ``now``, keeping the original load time as ``raw_loaded_ts``."""
    return raw.withColumns(
        {
            "raw_loaded_ts": col("loaded_ts"),
            "loaded_ts": timestamp_literal(now),
            "changed_ts": timestamp_literal(now),
        }
    )


def upsert_latest_versions(
    staging_table: Table, raw: DataFrame, days: Days, now: datetime, *, restamp: bool
) -> None:
    """Upsert raw rows into staging, keeping the latest version per key. Matching staged rows must fall within ``days``.

    The result is independent of arrival order. ``changed_ts``, which drives the downstream layers, is updated only when
    the raw row is the latest version. With ``restamp``, ``loaded_ts`` is updated for every key that was read. Table
    constraints are checked before rows reach the writer, and any violation leaves the table unchanged.
    """
    spec = staging_table.spec
    # The time column is functionally dependent on the key. Putting it first writes the rows in time order.
    key = list(dict.fromkeys((spec.time_column, *spec.key)))
    dedup_order = (
        *(FLIGHT_DEDUP_ORDER if spec is STAGING_FLIGHTS else OBSERVATION_DEDUP_ORDER),
        "_is_staged",
    )
    matched_df, unmatched_df = split_by_keys(
        staging_table.read(days), raw.select(*spec.key)
    )
    incoming_df = spec.conform(add_staging_timestamps(raw, now)).withColumn(
        "_is_staged", lit(False)
    )

    def deduplicate(df: DataFrame) -> DataFrame:
        versions_df = repartition_if_small(df, spec.key)
        if restamp and staging_table.holds_any(days):
            window_spec = latest_first_window(versions_df, key, dedup_order)
            top_two_df = versions_df.withColumn(
                "_rank", row_number().over(window_spec)
            ).filter("_rank <= 2")
            loaded_ts = when(
                lead("_rank").over(window_spec).isNull(), col("loaded_ts")
            ).otherwise(timestamp_literal(now))
            latest_df = top_two_df.withColumn("loaded_ts", loaded_ts).filter(
                "_rank = 1"
            )
        else:
            latest_df = latest_per_key(versions_df, key, dedup_order)
        return spec.conform(
            require_unique(latest_df, key) if spec is STAGING_WEATHER else latest_df
        )

    combined_df = incoming_df.unionByName(
        matched_df.withColumn("_is_staged", lit(True))
    )
    increment = (
        Increment("NOT _is_staged", spec.time_column)
        if staging_table.holds_any(days)
        else None
    )
    staging_table.overwrite(
        resolve_duplicates(
            combined_df, spec.key, deduplicate, increment=increment
        ).unionByName(unmatched_df),
        days,
    )


def compute_flight_window(raw: DataFrame) -> LoadWindow | None:
    """Compute the load window for pending raw flights.

    The departure time affects the day only when it is unparseable or rolls over to the next midnight, so each date is
    parsed once per load and day offset.
    """
    days_later = (
        (clock_minutes("crs_dep_time") == DAY // MINUTE).cast("int").alias("days_later")
    )
    dates_df = raw.select("loaded_ts", "flight_date", days_later).distinct()
    return compute_load_window(
        get_day_ranges(
            dates_df.withColumn(
                "day", date_add(leading_date("flight_date"), "days_later")
            ),
            "day",
        )
    )


def get_open_period_rules(warehouse: Warehouse) -> Rules:
    """Return the rule that excludes closed-period flights from staging, or no rules if no period is closed."""
    cutoff = warehouse.marker(ARCHIVED_FACTS)
    return (
        {"period_open": f"scheduled_ts >= TIMESTAMP_NTZ '{cutoff}'"} if cutoff else {}
    )


def stage_flights(
    warehouse: Warehouse, raw: DataFrame, now: datetime, reread: bool = True
) -> None:
    """Upsert raw flights loaded since the watermark into staging, and quarantine invalid or closed-period rows.

    The load at the watermark is reprocessed to pick up late-arriving rows. Callers that rewind the watermark whenever
    such rows arrive, as the landing job does, can disable ``reread``.
    """
    staging_table = warehouse.table(STAGING_FLIGHTS)
    watermark = warehouse.begin(STAGING_FLIGHTS, now, reader=FLIGHTS)
    load_window = compute_flight_window(
        raw.filter(loaded_at_or_after(watermark) if reread else loaded_after(watermark))
    )
    if load_window is None:
        return
    reason = first_violated_rule({**FLIGHT_CHECKS, **get_open_period_rules(warehouse)})
    validated_df = with_schedule(raw.filter(load_window.holds())).withColumn(
        "reason", reason
    )

    def upsert_valid() -> None:
        upsert_latest_versions(
            staging_table,
            validated_df.filter("reason IS NULL"),
            load_window.days,
            now,
            restamp=True,
        )

    def quarantine_invalid() -> None:
        quarantine_table = warehouse.table(INVALID_FLIGHTS)
        invalid_df = validated_df.filter("reason IS NOT NULL").hint("rebalance")
        quarantine_table.replace_where(
            load_window.holds(),
            invalid_df,
            quarantine_table.days(since=load_window.first),
        )

    run_concurrently(warehouse.spark, upsert_valid, quarantine_invalid)
    warehouse.advance_marker(STAGING_FLIGHTS, load_window.last)


def stage_weather(
    warehouse: Warehouse, raw: DataFrame, now: datetime, reread: bool = True
) -> None:
    """Upsert raw observations loaded since the watermark into staging. See :func:`stage_flights` for ``reread``."""
    staging_table = warehouse.table(STAGING_WEATHER)
    watermark = warehouse.begin(STAGING_WEATHER, now, reader=AIRPORT_WEATHER)
    pending_df = raw.filter(
        loaded_at_or_after(watermark) if reread else loaded_after(watermark)
    )
    load_window = compute_load_window(get_day_ranges(pending_df, "local_datetime"))
    if load_window is None:
        return
    upsert_latest_versions(
        staging_table,
        raw.filter(load_window.holds()),
        load_window.days,
        now,
        restamp=True,
    )
    warehouse.advance_marker(STAGING_WEATHER, load_window.last)


def _validate_loads(pending_df: DataFrame, candidates_df: DataFrame) -> DataFrame:
    fails_staging = first_violated_rule(FLIGHT_CHECKS).isNotNull()
    fails_detail = (
        ~fails_staging
        & col("tail_number").isNotNull()
        & first_violated_rule(DETAIL_CHECKS).isNotNull()
    )
    failure_counts_df = candidates_df.groupBy("loaded_ts").agg(
        count("*").alias("candidates"),
        count_if(fails_staging).alias("check_failures"),
        count_if(fails_detail).alias("detail_failures"),
    )
    status = (
        when(col("check_failures") > 0, "refused")
        .when(col("detail_failures") > 0, "staged_only")
        .otherwise("accepted")
    )
    row_counts_df = pending_df.groupBy("loaded_ts").agg(count("*").alias("raw_rows"))
    return row_counts_df.join(failure_counts_df, "loaded_ts").withColumn(
        "verdict", status
    )


def stage_flights_strictly(warehouse: Warehouse, raw: DataFrame, now: datetime) -> None:
    """Stage each pending load on an all-or-nothing basis and record its status in :data:`LOAD_VALIDATION_RESULTS`.

    Only the latest row per key in each load is validated. If any of these is invalid, the load is ``refused``. A load
    that passes but contains flights that fail the detail layer's checks is ``staged_only``.
    """
    staging_table = warehouse.table(STAGING_FLIGHTS)
    results_table = warehouse.table(LOAD_VALIDATION_RESULTS)
    watermark = warehouse.begin(STAGING_FLIGHTS, now, reader=FLIGHTS)
    load_window = compute_flight_window(raw.filter(loaded_at_or_after(watermark)))
    if load_window is None:
        return
    pending_df = raw.filter(load_window.holds())
    with materialized(
        with_schedule(
            latest_per_key(pending_df, (*FLIGHT_KEY, "loaded_ts"), FLIGHT_COLUMNS)
        )
    ) as candidates_df:
        results_table.upsert(_validate_loads(pending_df, candidates_df))
        valid_df = candidates_df.join(
            prepare_lookup(results_table.read().filter("verdict <> 'refused'")),
            "loaded_ts",
            "left_semi",
        )
        in_open_period = first_violated_rule(get_open_period_rules(warehouse)).isNull()
        upsert_latest_versions(
            staging_table,
            valid_df.filter(in_open_period),
            load_window.days,
            now,
            restamp=True,
        )
    warehouse.advance_marker(STAGING_FLIGHTS, load_window.last)


def snapshot_flight_increment(warehouse: Warehouse, raw: DataFrame) -> None:
    """Dry-run :func:`stage_flights`, writing its pending changes only to :data:`FLIGHT_INCREMENT`.

    ``action`` is ``insert`` for a new key, ``update`` for changed values, or ``restamp`` for a timestamp-only update.
    """
    pending_df = valid_flights(
        raw.filter(loaded_at_or_after(warehouse.marker(STAGING_FLIGHTS)))
    )
    increment_df = latest_per_key(
        pending_df, FLIGHT_KEY, ("loaded_ts", *FLIGHT_COLUMNS)
    )
    load_window = compute_flight_window(pending_df)
    staged_df = (
        warehouse.table(STAGING_FLIGHTS)
        .read(load_window.days if load_window else [])
        .select(*FLIGHT_COLUMNS)
    )
    action = (
        when(isnull("old"), "insert")
        .when(differs(FLIGHT_VALUE_COLUMNS), "update")
        .otherwise("restamp")
    )
    changes_df = with_previous_version(increment_df, staged_df, FLIGHT_KEY).withColumn(
        "action", action
    )
    warehouse.table(FLIGHT_INCREMENT).overwrite(changes_df)
