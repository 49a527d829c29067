"""Queries that run the network analyses on a folder of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aerostrata.networks import routes
from aerostrata.plans.layers import Layers


def airport_network_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each airport's weighted PageRank in the route network."""
    layers = Layers(spark, folder)
    return routes.rank_airports(layers.raw_flights, layers.airports)


def fewest_legs_between_airports(spark: SparkSession, folder: str) -> DataFrame:
    """Return the minimum number of legs between each pair of connected airports."""
    layers = Layers(spark, folder)
    return routes.fewest_legs(layers.raw_flights, layers.airports)


def airline_network_components(spark: SparkSession, folder: str) -> DataFrame:
    """Find the connected components of each airline's route network."""
    layers = Layers(spark, folder)
    return routes.airline_components(layers.raw_flights, layers.airports)


def earliest_arrival_from_hub(spark: SparkSession, folder: str) -> DataFrame:
    """Return the earliest possible arrival at every other airport from the home airport, per day."""
    return routes.earliest_arrivals(Layers(spark, folder).flights)
