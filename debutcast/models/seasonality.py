"""Decompose sales into launch curves and calendar seasonality.

Within a season, units are modeled as item factor x age factor x calendar-month factor, such
that fitted and actual totals match for every item, age and month (the Poisson maximum
likelihood estimate). Items launched in the same calendar month reach each age in the same
month, so they can be aggregated without changing the fit. Pre-aggregating in Spark leaves at
most 12 cohorts of 6 ages per season, regardless of the number of items.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    greatest,
    lit,
    pmod,
    posexplode,
    transform,
    when,
)

from debutcast.functions.calendar import HORIZON_MONTHS
from debutcast.functions.measures import weighted_mean
from debutcast.functions.vectors import array_sum, vector_sum
from debutcast.operators.actuals import with_total
from debutcast.operators.joins import lookup
from debutcast.operators.matches import QUERY_ID_COL, SIMILARITY_COL, analogs

MONTHS_PER_YEAR = 12
MAX_ITERATIONS = 200

# Convergence threshold for the relative error of every marginal total.
TOLERANCE = 1e-12


def prepare_seasonal_launches(
    curves_df: DataFrame, features_df: DataFrame
) -> DataFrame:
    """Return curves with their ``season`` and ``cohort`` (launch month, 0-11), clipping negative units to 0."""
    launches_df = curves_df.join(
        features_df.select("item_id", "season").dropna(), "item_id"
    ).select(
        "item_id",
        "season",
        pmod(col("first_step") - 1, MONTHS_PER_YEAR).alias("cohort"),
        transform("units", lambda units: greatest(units, lit(0))).alias("units"),
    )
    return with_total(launches_df)


def fit_factors(launches_df: DataFrame) -> DataFrame:
    """Fit each season's ``age_factors``, which sum to 1, and ``calendar_factors``, which start in January.

    Calendar factors average 1 across months with sales and are 0 for all other months.
    """

    def fit_season(cohorts: pa.Table) -> pa.Table:
        age_factors, calendar_factors = _solve_factors(
            cohorts["cohort"].to_numpy(), np.array(cohorts["units"].to_pylist())
        )
        return pa.table(
            {
                "season": cohorts["season"][:1],
                "age_factors": [age_factors],
                "calendar_factors": [calendar_factors],
            }
        )

    return (
        launches_df.groupBy("season", "cohort")
        .agg(vector_sum("units", HORIZON_MONTHS).alias("units"))
        .groupBy("season")
        .applyInArrow(
            fit_season,
            "season string, age_factors array<double>, calendar_factors array<double>",
        )
    )


def compute_fitted_months(launches_df: DataFrame, factors_df: DataFrame) -> DataFrame:
    """Allocate each item's total across its six months in proportion to the factors, one row per item and age."""
    effect_exprs = [
        f"age_factors[{age}] * calendar_factors[(cohort + {age}) % {MONTHS_PER_YEAR}]"
        for age in range(HORIZON_MONTHS)
    ]
    age = col("normalized_month")
    return (
        lookup(launches_df, factors_df, "season")
        .withColumn("item_factor", expr(f"total / ({' + '.join(effect_exprs)})"))
        .select(
            "*",
            posexplode(expr(f"array({', '.join(effect_exprs)})")).alias(
                "normalized_month", "effect"
            ),
        )
        .select(
            "item_id",
            age,
            "season",
            ((col("cohort") + age) % MONTHS_PER_YEAR + 1).alias("calendar_month"),
            col("units")[age].alias("units_used"),
            (col("item_factor") * col("effect")).alias("fitted_units"),
        )
    )


def blend_seasonally_adjusted_signatures(
    matches_df: DataFrame,
    launches_df: DataFrame,
    factors_df: DataFrame,
    new_products_df: DataFrame,
) -> DataFrame:
    """Blend analog curves after seasonally adjusting them to the new product's launch month.

    Each month's units are divided by the source month's calendar factor and multiplied by the target
    month's. Units are left unchanged if either month has no sales in the analog's season.
    ``unadjusted_share`` is the blend of the same analogs without this adjustment.
    """

    def adjust_units(units: Column, age: Column) -> Column:
        source_factor, target_factor = (
            col("calendar_factors")[(col(start_col) + age) % MONTHS_PER_YEAR]
            for start_col in ("cohort", "planned")
        )
        return units * when(
            (source_factor > 0) & (target_factor > 0), target_factor / source_factor
        ).otherwise(1.0)

    planned_df = new_products_df.select(
        "new_product_id", F.month("planned_launch_date") - 1
    ).toDF(QUERY_ID_COL, "planned")
    age = col("normalized_month")
    weight = col(SIMILARITY_COL)
    return (
        lookup(
            lookup(analogs(matches_df, launches_df), factors_df, "season"),
            planned_df.dropna(),
            QUERY_ID_COL,
        )
        .withColumn("moved", transform("units", adjust_units))
        .withColumn("moved_total", array_sum("moved"))
        .select("*", posexplode("moved").alias("normalized_month", "moved_units"))
        .groupBy(col(QUERY_ID_COL).alias("new_product_id"), age)
        .agg(
            weighted_mean(col("moved_units") / col("moved_total"), weight).alias(
                "shape_share"
            ),
            weighted_mean(col("units")[age] / col("total"), weight).alias(
                "unadjusted_share"
            ),
            count("*").alias("analog_count"),
        )
    )


def _solve_factors(
    cohorts: np.ndarray, units: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Solve for the age and calendar factors of a cohort-by-age table using Newton's method in log space.

    Iterative proportional fitting would give the same result, but converges slowly when some cells are zero.
    """
    cohort_idx, age = np.indices(units.shape).reshape(2, -1)
    month = (cohorts[cohort_idx] + age) % MONTHS_PER_YEAR
    design = np.hstack(
        [
            np.eye(HORIZON_MONTHS)[age],
            np.eye(MONTHS_PER_YEAR)[month],
            np.eye(len(cohorts))[cohort_idx],
        ]
    )
    marginals = units.ravel() @ design
    has_sales = marginals > 0
    cell_mask = ~design[:, ~has_sales].any(axis=1)
    design = design[cell_mask][:, has_sales]
    actual = units.ravel()[cell_mask]

    log_factors = np.linalg.lstsq(design, np.log(actual + 0.5))[0]
    for _ in range(MAX_ITERATIONS):
        fitted = np.exp(design @ log_factors)
        if np.abs((actual - fitted) @ design / marginals[has_sales]).max() < TOLERANCE:
            break
        sqrt_weights = np.sqrt(fitted)
        step = np.linalg.lstsq(
            design * sqrt_weights[:, None], (actual - fitted) / sqrt_weights
        )[0]
        log_factors += step / max(1.0, np.abs(design @ step).max())

    factors = np.zeros(len(marginals))
    factors[has_sales] = np.exp(log_factors)
    age_factors = factors[:HORIZON_MONTHS]
    calendar_factors = factors[HORIZON_MONTHS : HORIZON_MONTHS + MONTHS_PER_YEAR]
    return (
        age_factors / age_factors.sum(),
        calendar_factors / calendar_factors[calendar_factors > 0].mean(),
    )
