"""Models that use only weather observations: regime clustering and visibility imputation."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    greatest,
    isnotnull,
    least,
    lit,
)

from aerostrata.functions.conditions import FLAGS
from aerostrata.functions.times import timestamp_literal
from aerostrata.models.quality import save_metrics
from aerostrata.plans.weather import classify_observations
from aerostrata.schema import WEATHER_KEY
from aerostrata.scratch import materialize

REGIME_FEATURES = ("t_air_temperature", "u_humidity", "ff_wind_speed", "p0_sea_lvl")

# Visibility drops sharply near saturation, so the readings are binned. String values are treated as categorical.
_VISIBILITY_FEATURE_EXPRS = {
    "report": "ww_present",
    "weather_type": "weather_type_dk",
    "humidity": "CAST(u_humidity DIV 5 AS STRING)",
    "dew_spread": "CAST(floor(t_air_temperature - td_temperature_dewpoint) AS STRING)",
    "humid_fog": "concat(fog_mist, '/', u_humidity DIV 5)",
}
# Small enough for the normal equation solver, which needs only one pass over the data.
_NUM_HASHED_FEATURES = 1 << 10


def cluster_weather_regimes(
    staged: DataFrame, output_dir: str, num_regimes: int = 6, seed: int = 1
) -> DataFrame:
    """Assign each complete observation a ``regime`` using k-means on the standardised features.

    The means and standard deviations are saved as ``scaling`` and the cluster centres as ``model`` under
    ``output_dir``, which must be a new directory.
    """
    readings = materialize(
        staged.dropna(subset=list(REGIME_FEATURES)).selectExpr(
            *WEATHER_KEY,
            *[f"CAST({name} AS DOUBLE) AS {name}" for name in REGIME_FEATURES],
        )
    )
    scaling_exprs = [
        f"struct(avg({name}) AS mean, IF(min({name}) < max({name}), stddev_pop({name}), 0) AS deviation) AS {name}"
        for name in REGIME_FEATURES
    ]
    readings.selectExpr(*scaling_exprs).write.parquet(f"{output_dir}/scaling")
    scaling = staged.sparkSession.read.parquet(f"{output_dir}/scaling").first()
    if not any(stats.deviation for stats in scaling):
        return readings.select(*WEATHER_KEY, lit(0).alias("regime"))

    standardised = [
        (col(name) - scaling[name].mean) / (scaling[name].deviation or 1)
        for name in REGIME_FEATURES
    ]
    features_df = readings.withColumn("features", array_to_vector(array(*standardised)))
    model = KMeans(
        k=num_regimes, seed=seed, maxIter=50, tol=0.01, predictionCol="regime"
    ).fit(features_df)
    model.save(f"{output_dir}/model")
    return model.transform(features_df).select(*WEATHER_KEY, "regime")


def impute_visibility(
    staged: DataFrame, cutoff: datetime, output_dir: str
) -> DataFrame:
    """Predict visibility where it is missing and for the test set of observations from ``cutoff`` onwards.

    Fits a ridge regression on the earlier observations and clips predictions to the range of the training labels.
    The model and its test metrics are saved to ``output_dir``, which must be a new directory.
    """
    examples = materialize(
        classify_observations(staged).selectExpr(
            *WEATHER_KEY,
            *FLAGS,
            *[f"{expr} AS {name}" for name, expr in _VISIBILITY_FEATURE_EXPRS.items()],
            "vv_horizontal_visibility AS observed_km",
            "CAST(vv_horizontal_visibility AS DOUBLE) AS label",
        )
    )
    is_training = isnotnull("label") & (
        col("local_datetime") < timestamp_literal(cutoff)
    )
    train_df = examples.filter(is_training)
    scoring_df = examples.filter(~is_training)
    row_count, min_km, mean_km, max_km = train_df.selectExpr(
        "count(*)", "min(label)", "avg(label)", "max(label)"
    ).first()
    if min_km == max_km:
        return scoring_df.select(
            *WEATHER_KEY,
            "observed_km",
            lit(min_km).cast("double").alias("predicted_km"),
        )

    hasher = FeatureHasher(
        inputCols=[*_VISIBILITY_FEATURE_EXPRS, *FLAGS],
        outputCol="features",
        numFeatures=_NUM_HASHED_FEATURES,
    )
    regression = LinearRegression(
        solver="normal", regParam=5 / row_count, standardization=False
    )
    model = Pipeline(stages=[hasher, regression]).fit(train_df)
    model.save(f"{output_dir}/model")
    clipped_prediction = greatest(lit(min_km), least(lit(max_km), "prediction"))
    predictions = model.transform(scoring_df).withColumn(
        "predicted_km", clipped_prediction
    )
    metrics = predictions.agg(
        count("label").alias("observations"),
        avg(F.abs(col("label") - col("predicted_km"))).alias("mean_absolute_error"),
        avg(F.abs(col("label") - mean_km)).alias("error_of_training_mean"),
    )
    save_metrics(metrics, output_dir)
    return predictions.select(*WEATHER_KEY, "observed_km", "predicted_km")
