"""Key lookups against the airport directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnull, when

from aerostrata.operators.joins import prepare_lookup


def current_airport_keys(airports: DataFrame, code_col: str) -> DataFrame:
    """Return the current ``airport_dk`` for each code. Airports can re-register, so the largest key is current."""
    return (
        airports.filter(f"{code_col} IS NOT NULL")
        .groupBy(code_col)
        .agg(F.max("airport_dk").alias("airport_dk"))
    )


def with_airport_key(
    df: DataFrame, airports: DataFrame, code_col: str, value: Column, name: str
) -> DataFrame:
    """Add column ``name`` with the current key of the airport whose ``code_col`` equals ``value``, or null."""
    lookup = current_airport_keys(airports, code_col).toDF("_code", name)
    return df.join(prepare_lookup(lookup), value == col("_code"), "left").drop("_code")


def with_current_key(
    df: DataFrame, airports: DataFrame, key: str, name: str
) -> DataFrame:
    """Add column ``name`` with the current key of the airport referenced by ``key``, or null if it is unknown."""
    max_key = F.max("airport_dk").over(Window.partitionBy("iata_code"))
    current_key = when(isnull("iata_code"), col("airport_dk")).otherwise(max_key)
    lookup = airports.select("airport_dk", current_key).toDF("_listed", name)
    return df.join(prepare_lookup(lookup), expr(f"{key} = _listed"), "left").drop(
        "_listed"
    )
