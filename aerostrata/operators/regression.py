"""Per-group ridge regression without collecting any group's rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, explode, expr, lit, map_from_arrays, pandas_udf

INTERCEPT = "intercept"


def fit_ridge_per_group(
    df: DataFrame,
    key: Sequence[str],
    features: Mapping[str, Column],
    target: str,
    penalty: float,
) -> DataFrame:
    """Fit a ridge regression per key and return each ``term``, its ``coefficient`` and the number of ``examples``.

    The coefficients minimise the squared error plus ``penalty`` times the squared weights; the intercept is not
    regularised. Spark aggregates the normal equations with map-side partial sums, and NumPy solves each small system.
    """
    num_terms = len(features) + 1

    def solve(xtx: pd.Series, xty: pd.Series) -> pd.Series:
        upper = np.triu_indices(num_terms)
        gram_matrices = np.zeros((len(xtx), num_terms, num_terms))
        gram_matrices[:, upper[0], upper[1]] = gram_matrices[:, upper[1], upper[0]] = (
            np.stack(xtx)
        )
        gram_matrices += penalty * np.diag(np.arange(num_terms) > 0)
        return pd.Series(
            list(np.linalg.solve(gram_matrices, np.stack(xty)[..., None])[..., 0])
        )

    terms = [
        feature.cast("double").alias(f"_x{i}")
        for i, feature in enumerate([lit(1), *features.values()])
    ]
    xtx_sql = ", ".join(
        f"sum(_x{i} * _x{j})" for i in range(num_terms) for j in range(i, num_terms)
    )
    xty_sql = ", ".join(f"sum(_x{i} * {target})" for i in range(num_terms))
    solution = pandas_udf(solve, "array<double>")("_products", "_targets")
    coefficients = map_from_arrays(lit([INTERCEPT, *features]), solution)
    return (
        df.select(*key, target, *terms)
        .groupBy(*key)
        .agg(
            count("*").alias("examples"),
            expr(f"array({xtx_sql}) AS _products"),
            expr(f"array({xty_sql}) AS _targets"),
        )
        .select(*key, explode(coefficients).alias("term", "coefficient"), "examples")
    )
