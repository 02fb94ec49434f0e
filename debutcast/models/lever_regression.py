"""Ridge regression of log six-month units on the standardized numeric launch features."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, expr, log, posexplode

from debutcast.sources.schemas import LABEL, NUMERIC_FEATURES


def fit_lever_coefficients(features_df: DataFrame, penalty: float) -> DataFrame:
    """Return the intercept and the change in log units per standard deviation of each feature.

    Minimizes the mean squared error plus ``penalty`` times the sum of squared coefficients, over
    rows with a positive label and no null features. Spark computes the covariance matrix in one
    pass, so only its 15 rows are sent to the single task that solves the system.
    """
    variables = [*(col(name).cast("double") for name in NUMERIC_FEATURES), log(LABEL)]
    covariances_sql = ", ".join(
        f"covar_pop(value, values[{i}])" for i in range(len(variables))
    )
    covariance_df = (
        features_df.filter(col(LABEL) > 0)
        .dropna(subset=NUMERIC_FEATURES)
        .select(array(*variables).alias("values"))
        .select("values", posexplode("values").alias("position", "value"))
        .groupBy("position")
        .agg(
            avg("value").alias("mean"),
            (F.min("value") < F.max("value")).alias("varies"),
            expr(f"array({covariances_sql})").alias("covariances"),
        )
    )

    def solve_ridge(stats: pa.Table) -> pa.Table:
        stats = stats.sort_by("position")
        covariance = np.array(stats["covariances"].to_pylist())
        stddev = np.where(
            stats["varies"].to_numpy(),
            np.sqrt(covariance.diagonal().clip(min=0)),
            np.inf,
        )[:-1]
        correlation = covariance[:-1, :-1] / np.outer(stddev, stddev)
        coefficients = np.linalg.lstsq(
            correlation + penalty * np.eye(len(stddev)), covariance[:-1, -1] / stddev
        )[0]
        return pa.table(
            {
                "term": [*NUMERIC_FEATURES, "intercept"],
                "coefficient": [*coefficients, stats["mean"][-1].as_py()],
            }
        )

    return covariance_df.groupBy().applyInArrow(
        solve_ridge, "term string, coefficient double"
    )
