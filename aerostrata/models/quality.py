"""Save and load holdout evaluation metrics alongside a model."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

logger = logging.getLogger(__name__)


def save_metrics(metrics: DataFrame, model_dir: str) -> None:
    """Write a single row of evaluation metrics to the model directory and log it."""
    metrics.write.parquet(f"{model_dir}/quality")
    if logger.isEnabledFor(logging.INFO):
        logger.info(
            "held-out quality of %s: %s",
            model_dir,
            load_metrics(metrics.sparkSession, model_dir),
        )


def load_metrics(spark: SparkSession, model_dir: str) -> dict[str, float]:
    """Read the evaluation metrics from the model directory."""
    return spark.read.parquet(f"{model_dir}/quality").first().asDict()
