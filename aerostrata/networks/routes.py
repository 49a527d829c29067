"""Graph analyses of the flight route network."""

from __future__ import annotations

from datetime import timedelta
from itertools import count

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, countDistinct, expr, lit

from aerostrata.functions.times import interval_literal
from aerostrata.operators.graphs import connected_components, page_rank, shortest_hops
from aerostrata.operators.joins import prepare_lookup
from aerostrata.plans.flights import arrival_time
from aerostrata.scratch import materialize, release

HOME_AIRPORT = "LNK"


def _build_route_edges(routes: DataFrame, airports: DataFrame) -> DataFrame:
    """Convert routes to ``source``/``target`` edges, dropping self-loops and routes with an unknown airport."""
    return (
        routes.filter("origin <> dest")
        .join(
            prepare_lookup(airports.selectExpr("iata_code AS origin")),
            "origin",
            "left_semi",
        )
        .join(
            prepare_lookup(airports.selectExpr("iata_code AS dest")),
            "dest",
            "left_semi",
        )
        .withColumnsRenamed({"origin": "source", "dest": "target"})
    )


def rank_airports(raw_flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Compute each airport's PageRank ``score``, weighting routes by their distinct flight count."""
    flight_count = countDistinct("flight_date", "flight_number", "crs_dep_time")
    routes = _build_route_edges(
        raw_flights.groupBy("origin", "dest").agg(flight_count.alias("weight")),
        airports,
    )
    return page_rank(routes).selectExpr(
        "node AS airport_code", "out_weight AS departures", "score"
    )


def fewest_legs(raw_flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Return the minimum number of legs from each airport to every other reachable airport."""
    routes = _build_route_edges(raw_flights.select("origin", "dest"), airports)
    return shortest_hops(routes).toDF("from_code", "to_code", "legs")


def airline_components(raw_flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Group each airline's airports into the connected components of its own route network."""
    routes = _build_route_edges(
        raw_flights.select("reporting_airline", "origin", "dest"), airports
    )
    component_size = F.count("*").over(
        Window.partitionBy("reporting_airline", "component")
    )
    return connected_components(routes, ["reporting_airline"]).select(
        "reporting_airline",
        col("node").alias("airport_code"),
        "component",
        component_size.alias("component_size"),
    )


def earliest_arrivals(
    flights: DataFrame,
    hub: str = HOME_AIRPORT,
    min_connection_time: timedelta = timedelta(minutes=45),
) -> DataFrame:
    """Return the earliest actual arrival and the minimum number of legs from ``hub``, per day and airport.

    All days are searched together, adding one leg per iteration. An earlier arrival never rules out a connection,
    so only the earliest arrival at each airport is propagated, and only if it improved in the last iteration.
    """
    group_cols = ["flight_scheduled_date", "dest_code"]
    legs = materialize(
        flights.filter("cancelled = 0")
        .filter(col("dest_code") != hub)
        .withColumn("arrival", arrival_time())
        .dropna(subset=["airport_origin_dk", "airport_dest_dk", "arrival"])
        .select(*group_cols, "origin_code", "flight_dep_actual_ts", "arrival")
    )
    candidate_legs = legs.filter(col("origin_code") == hub)
    best_arrivals = None
    for num_legs in count(1):
        arrivals = candidate_legs.select(
            *group_cols, "arrival", lit(num_legs).alias("fewest_legs")
        )
        if best_arrivals is not None:
            arrivals = arrivals.unionByName(best_arrivals.drop("improved"))
        best_arrivals = materialize(
            arrivals.groupBy(*group_cols).agg(
                F.min("arrival").alias("arrival"),
                F.min("fewest_legs").alias("fewest_legs"),
                expr(
                    f"min(arrival) IS DISTINCT FROM min(arrival) FILTER (WHERE fewest_legs < {num_legs}) AS improved"
                ),
            ),
            replacing=best_arrivals,
        )
        frontier = best_arrivals.filter("improved").select(
            "flight_scheduled_date",
            col("dest_code").alias("origin_code"),
            (col("arrival") + interval_literal(min_connection_time)).alias("ready"),
        )
        if frontier.isEmpty():
            break
        candidate_legs = legs.join(
            frontier, ["flight_scheduled_date", "origin_code"]
        ).filter("flight_dep_actual_ts >= ready")
    release(legs)
    return best_arrivals.selectExpr(
        *group_cols, "arrival AS earliest_arrival", "fewest_legs"
    )
