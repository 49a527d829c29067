"""Report entry points that read a folder of input tables and derive the layers on the fly."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aerostrata.plans.layers import Layers
from aerostrata.reports import delays, flight_weather, operations, weather


def delay_by_weather_type(spark: SparkSession, folder: str) -> DataFrame:
    """Compute delay and cancellation statistics by weather type."""
    return delays.delay_stats_by_weather_type(Layers(spark, folder).facts)


def approx_delay_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the median and upper delay quantiles per origin and weather type."""
    return delays.delay_quantiles(Layers(spark, folder).facts)


def weather_flag_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each origin's late-departure rate with and without each weather flag."""
    return delays.flag_impact(Layers(spark, folder).facts)


def weather_adjusted_airline_score(spark: SparkSession, folder: str) -> DataFrame:
    """Score airlines on late departures, adjusted for origin airport and weather type."""
    return delays.adjusted_airline_score(Layers(spark, folder).facts)


def airline_monthly_punctuality(spark: SparkSession, folder: str) -> DataFrame:
    """Rank airlines by monthly on-time rate."""
    return delays.monthly_punctuality(Layers(spark, folder).typed_flights)


def cancellation_causes(spark: SparkSession, folder: str) -> DataFrame:
    """Count cancellations by cause, origin and month."""
    return delays.cancellation_causes(Layers(spark, folder).facts)


def temperature_wind_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Build the delay cube over airline, temperature band and wind band."""
    return delays.temperature_wind_cube(Layers(spark, folder).facts)


def worst_weather_routes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each origin's top three routes by total delay minutes in bad weather."""
    layers = Layers(spark, folder)
    return delays.worst_weather_routes(layers.facts, layers.airports)


def rolling_airport_delay(spark: SparkSession, folder: str) -> DataFrame:
    """Compute rolling seven-day delay statistics per origin."""
    return delays.rolling_airport_delay(Layers(spark, folder).typed_flights)


def weather_type_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Build the dimension of observed weather types, with readable names."""
    return weather.type_dimension(Layers(spark, folder).observations)


def weather_spells(spark: SparkSession, folder: str) -> DataFrame:
    """Collapse consecutive observations of the same weather type into spells."""
    return weather.collapse_weather_spells(Layers(spark, folder).observations)


def weather_exposure_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Sum the minutes of each weather condition per airport and day."""
    return weather.daily_exposure(Layers(spark, folder).observations)


def hourly_weather_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Resample the observations to an hourly grid."""
    return weather.hourly_grid(Layers(spark, folder).observations)


def delay_weather_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the correlation between delay and each raw weather measure, per origin."""
    return flight_weather.delay_correlation(
        Layers(spark, folder).paired(*flight_weather.CORRELATED_MEASURES)
    )


def weather_delay_claims(spark: SparkSession, folder: str) -> DataFrame:
    """Check airline-reported weather delays against the observations."""
    layers = Layers(spark, folder)
    return flight_weather.delay_claims(layers.flights, layers.observations)


def weather_along_flight(spark: SparkSession, folder: str) -> DataFrame:
    """Return each flight's weather at scheduled departure, actual departure and arrival."""
    layers = Layers(spark, folder)
    return flight_weather.weather_along_flight(layers.flights, layers.observations)


def weather_lookback(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate the weather over the six hours before each scheduled departure."""
    layers = Layers(spark, folder)
    return flight_weather.weather_lookback(layers.flights, layers.observations)


def weather_as_known_at_load(spark: SparkSession, folder: str) -> DataFrame:
    """Return each departure's weather as known at the load time of its raw row."""
    layers = Layers(spark, folder)
    return flight_weather.weather_as_known(
        layers.flights, layers.raw_weather, layers.airports
    )


def storm_recovery(spark: SparkSession, folder: str) -> DataFrame:
    """Count total and disrupted flights during each storm and in the six hours after it."""
    layers = Layers(spark, folder)
    return flight_weather.storm_recovery(layers.flights, layers.observations)


def aircraft_turnarounds(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each aircraft's ground time between consecutive legs."""
    return operations.turnarounds(Layers(spark, folder).typed_flights)


def departure_congestion(spark: SparkSession, folder: str) -> DataFrame:
    """Count the nearby and overdue departures for each non-cancelled flight."""
    return operations.congestion(Layers(spark, folder).typed_flights)


def air_time_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Return flights whose air time is an outlier for their route."""
    return operations.air_time_outliers(Layers(spark, folder).typed_flights)


def delay_propagation_chains(spark: SparkSession, folder: str) -> DataFrame:
    """Return each late departure with the root flight of its delay chain and that flight's weather."""
    layers = Layers(spark, folder)
    return operations.delay_chains(layers.flights, layers.observations)
