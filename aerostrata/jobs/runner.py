"""Job orchestration. The flight and weather branches are independent until the mart, so they run concurrently."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from aerostrata.functions.times import utc_now
from aerostrata.jobs.detail import load_detail_flights, load_detail_weather
from aerostrata.jobs.directory import rekey_detail_layer
from aerostrata.jobs.landing import land_files, unstaged_rows
from aerostrata.jobs.mart import load_mart
from aerostrata.jobs.shared_mart import register_contributor
from aerostrata.jobs.staging import stage_flights, stage_weather
from aerostrata.jobs.warehouse import Warehouse
from aerostrata.plans.departures import OWN_AUTHOR
from aerostrata.schema import CONTRIBUTORS, LOADED_TABLES
from aerostrata.session import run_concurrently
from aerostrata.sources.csv import FLIGHT_FEED, WEATHER_FEED, Delivery, Feed, TimeFormat


def refresh_flights(
    warehouse: Warehouse, raw_flights: DataFrame, airports: DataFrame, now: datetime
) -> None:
    """Refresh the staging and detail flight tables from a raw flight log."""
    stage_flights(warehouse, raw_flights, now)
    load_detail_flights(warehouse, airports, now)


def refresh_weather(
    warehouse: Warehouse, raw_weather: DataFrame, airports: DataFrame, now: datetime
) -> None:
    """Refresh the staged observations and the weather history from a raw weather log."""
    stage_weather(warehouse, raw_weather, now)
    load_detail_weather(warehouse, airports, now)


def refresh_detail(
    warehouse: Warehouse,
    raw_flights: DataFrame,
    raw_weather: DataFrame,
    airports: DataFrame,
    now: datetime,
) -> None:
    """Refresh the staging and detail layers from both raw logs."""
    run_concurrently(
        warehouse.spark,
        lambda: refresh_flights(warehouse, raw_flights, airports, now),
        lambda: refresh_weather(warehouse, raw_weather, airports, now),
    )


def refresh_all(
    warehouse: Warehouse,
    raw_flights: DataFrame,
    raw_weather: DataFrame,
    airports: DataFrame,
    now: datetime,
    author: int = OWN_AUTHOR,
) -> None:
    """Refresh every layer from both raw logs. Each job resumes from its own watermark."""
    refresh_detail(warehouse, raw_flights, raw_weather, airports, now)
    load_mart(warehouse, now, author)


def run_warehouse(
    spark: SparkSession,
    location: str,
    airports: DataFrame,
    flight_files: Delivery | Sequence[str] = (),
    weather_files: Delivery | Sequence[str] = (),
    *,
    now: datetime | None = None,
    author: int = OWN_AUTHOR,
    members: str | None = None,
    time_formats: Sequence[TimeFormat] = WEATHER_FEED.time_formats,
    full_refresh: bool = False,
    republish: bool = False,
    database: str | None = None,
    mart_location: str | None = None,
    register_location: str | None = None,
    by_day: bool = True,
) -> Warehouse:
    """Load CSV files through all layers into the mart of the warehouse at ``location``.

    Call once per batch of files. Creates missing tables, skips files that were already ingested, and resumes
    an interrupted run. A run without new files does not write to any layer.

    - ``members`` replaces the author's entry in the contributor registry.
    - ``time_formats`` lists the timestamp formats accepted in weather files.
    - ``full_refresh`` propagates airport directory changes to all stored data, and implies ``republish``.
    - ``republish`` rewrites all of the author's facts, including those overwritten by another contributor.

    The remaining options are passed to :class:`Warehouse`.
    """
    warehouse = Warehouse(
        spark,
        location,
        database,
        mart_location=mart_location,
        register_location=register_location,
        by_day=by_day,
    )
    run_concurrently(spark, *[partial(warehouse.table, spec) for spec in LOADED_TABLES])
    now = now or utc_now()
    if members is not None:
        register_contributor(warehouse.table(CONTRIBUTORS), author, members)
    if full_refresh:
        rekey_detail_layer(warehouse, airports, now, author)

    def load_feed(
        feed: Feed,
        files: Delivery | Sequence[str],
        stage: Callable,
        load_detail: Callable,
    ) -> None:
        batch = files if isinstance(files, Delivery) else Delivery(files)
        if batch.paths:
            land_files(warehouse, feed, batch, now)
        stage(warehouse, unstaged_rows(warehouse, feed), now, reread=False)
        load_detail(warehouse, airports, now)

    weather_feed = replace(WEATHER_FEED, time_formats=time_formats)
    run_concurrently(
        spark,
        lambda: load_feed(
            FLIGHT_FEED, flight_files, stage_flights, load_detail_flights
        ),
        lambda: load_feed(
            weather_feed, weather_files, stage_weather, load_detail_weather
        ),
    )
    load_mart(warehouse, now, author, full_refresh or republish)
    return warehouse
