"""Queries that train and evaluate models on a folder of input tables. Models are saved to shared scratch storage."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from aerostrata.models import delay_causes, risk, weather
from aerostrata.plans.layers import Layers
from aerostrata.scratch import create_scratch_dir

# Models are trained on data before this timestamp and tested on the rest.
TRAINING_CUTOFF = datetime(2024, 3, 1)


def delay_risk_model(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the delay probability for each held-out departure."""
    return risk.predict_delay_risk(
        Layers(spark, folder).facts,
        TRAINING_CUTOFF,
        create_scratch_dir(spark, "delay-risk"),
    )


def cancellation_risk_model(spark: SparkSession, folder: str) -> DataFrame:
    """Return expected and actual cancellations per origin and held-out day."""
    facts = Layers(spark, folder).facts
    return risk.forecast_cancellations(
        facts, TRAINING_CUTOFF, create_scratch_dir(spark, "cancellation-risk")
    )


def airport_delay_regression(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the delay in minutes that each weather condition adds at each origin."""
    return delay_causes.fit_weather_effects(Layers(spark, folder).facts)


def delay_cause_attribution(spark: SparkSession, folder: str) -> DataFrame:
    """Attribute each late departure's delay minutes to weather, previous leg, congestion and carrier."""
    layers = Layers(spark, folder)
    return delay_causes.attribute_delays(layers.flights, layers.observations)


def weather_regime_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster complete observations into six weather regimes."""
    return weather.cluster_weather_regimes(
        Layers(spark, folder).staged_weather,
        create_scratch_dir(spark, "weather-regimes"),
    )


def visibility_imputation(spark: SparkSession, folder: str) -> DataFrame:
    """Predict visibility for observations where it is missing and for the held-out set."""
    staged = Layers(spark, folder).staged_weather
    return weather.impute_visibility(
        staged, TRAINING_CUTOFF, create_scratch_dir(spark, "visibility")
    )
