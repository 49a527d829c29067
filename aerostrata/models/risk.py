"""Delay and cancellation risk models based on the flight schedule and the weather at the origin."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor

from aerostrata.functions.conditions import FLAGS, has_flag
from aerostrata.functions.times import timestamp_literal
from aerostrata.models.quality import save_metrics
from aerostrata.plans.departures import LATE_MINUTES, filter_known_delays
from aerostrata.schema import FACT_KEY
from aerostrata.scratch import materialize

# All features are known before departure. String values are treated as categorical.
_FEATURE_EXPRS = {
    "carrier": "airline",
    "origin": "CAST(airport_origin_dk AS STRING)",
    "hour": "CAST(hour(flight_scheduled_ts) AS STRING)",
    "weekday": "CAST(weekday(flight_scheduled_ts) AS STRING)",
    "weather_type": "weather_type_dk",
    "wind": "least(greatest(coalesce(w_speed, 0), 0), 30) / 10",
    "gust": "least(greatest(coalesce(max_gws, 0), 0), 40) / 10",
}
_NUM_HASHED_FEATURES = 1 << 14
_PENALTY = 5
_ROC_STEPS = 10_000


def train_risk_model(examples: DataFrame) -> PipelineModel:
    """Fit a logistic regression of ``label`` on hashed features.

    Identical examples are aggregated into weighted rows, so training iterates over distinct feature combinations
    rather than flights. Feature hashing needs no vocabulary, so unseen airports and carriers can still be scored.
    All coefficients get the same L2 penalty, which shrinks those of rare categories the most.
    """
    feature_cols = [*_FEATURE_EXPRS, *FLAGS]
    hasher = FeatureHasher(
        inputCols=feature_cols, outputCol="features", numFeatures=_NUM_HASHED_FEATURES
    )
    regression = LogisticRegression(
        family="binomial",
        weightCol="count",
        regParam=_PENALTY / examples.count(),
        standardization=False,
        tol=1e-4,
    )
    return Pipeline(stages=[hasher, regression]).fit(
        examples.groupBy(*feature_cols, "label").count()
    )


def evaluate_forecast(scored: DataFrame) -> DataFrame:
    """Evaluate ``probability`` against ``label``, returning one row with calibration, Brier score and ROC AUC."""
    bins = scored.groupBy(floor(col("probability") * _ROC_STEPS).alias("step")).agg(
        F.expr("count_if(label = 1) AS events"),
        F.expr("count_if(label = 0) AS others"),
        F.expr("sum(probability) AS expected"),
        F.expr("sum(pow(probability - label, 2)) AS squared_error"),
    )
    negatives_below = F.sum("others").over(Window.orderBy("step")) - col("others") / 2
    return bins.withColumn("outranked", negatives_below).selectExpr(
        "sum(events + others) AS flights",
        "try_divide(sum(events), sum(events + others)) AS event_share",
        "try_divide(sum(expected), sum(events + others)) AS mean_probability",
        "try_divide(sum(squared_error), sum(events + others)) AS brier_score",
        "try_divide(sum(events * outranked), 1D * sum(events) * sum(others)) AS area_under_roc",
    )


def _backtest(
    facts: DataFrame, label_expr: str, cutoff: datetime, output_dir: str
) -> DataFrame:
    """Train on the facts before ``cutoff``, save the model, then reload it to score the remaining facts."""
    examples = materialize(
        facts.select(
            *FACT_KEY,
            F.expr(f"CAST({label_expr} AS INT) AS label"),
            *[F.expr(f"{expr} AS {name}") for name, expr in _FEATURE_EXPRS.items()],
            *[has_flag(flag).cast("double").alias(flag) for flag in FLAGS],
        )
    )
    is_training = col("flight_scheduled_ts") < timestamp_literal(cutoff)
    train_df = examples.filter(is_training)
    test_df = examples.filter(~is_training)
    if train_df.isEmpty():
        return test_df.selectExpr(
            *FACT_KEY, "label", "CAST(NULL AS DOUBLE) AS probability"
        )
    train_risk_model(train_df).save(f"{output_dir}/model")
    predictions = PipelineModel.load(f"{output_dir}/model").transform(test_df)
    scored = predictions.select(
        *FACT_KEY, "label", vector_to_array(col("probability"))[1].alias("probability")
    )
    save_metrics(evaluate_forecast(scored), output_dir)
    return scored


def predict_delay_risk(
    facts: DataFrame, cutoff: datetime, output_dir: str
) -> DataFrame:
    """Return ``is_late`` and its predicted ``probability`` for departures with a known delay from ``cutoff`` onwards.

    The model and its test metrics are saved to ``output_dir``, which must be a new directory.
    """
    scored = _backtest(
        filter_known_delays(facts),
        f"dep_delay_min >= {LATE_MINUTES}",
        cutoff,
        output_dir,
    )
    return scored.withColumnRenamed("label", "is_late")


def forecast_cancellations(
    facts: DataFrame, cutoff: datetime, output_dir: str
) -> DataFrame:
    """Return actual and expected cancellations per origin and day from ``cutoff`` onwards.

    The model and its test metrics are saved to ``output_dir``, which must be a new directory.
    """
    return (
        _backtest(facts, "cancelled <> 0", cutoff, output_dir)
        .groupBy(
            "airport_origin_dk",
            F.expr("CAST(flight_scheduled_ts AS DATE) AS flight_day"),
        )
        .agg(
            count("*").alias("departures"),
            F.sum("label").alias("cancellations"),
            F.sum("probability").alias("expected_cancellations"),
        )
    )
