"""Readers for a directory of input tables, each stored as ``NAME.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aerostrata.sources import files
from aerostrata.sources.csv import FLIGHT_FEED, WEATHER_FEED, Feed

_ARCHIVES = {
    FLIGHT_FEED.name: "flight_csv_lines",
    WEATHER_FEED.name: "weather_csv_lines",
}


def read_input(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Read one table from the input directory."""
    return spark.read.parquet(f"{input_dir}/{name}.parquet")


def warehouse_input_bytes(spark: SparkSession, input_dir: str) -> int:
    """Return the total size in bytes of the input tables that a warehouse would store."""
    table_names = (
        FLIGHT_FEED.raw.name,
        WEATHER_FEED.raw.name,
        *_ARCHIVES.values(),
        "shared_departures",
    )
    return sum(
        files.total_bytes(spark, f"{input_dir}/{name}.parquet") for name in table_names
    )


def read_archived_lines(spark: SparkSession, input_dir: str, feed: Feed) -> DataFrame:
    """Read the archive of a feed's delivered files, one row per line."""
    return read_input(spark, input_dir, _ARCHIVES[feed.name])
