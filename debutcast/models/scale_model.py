"""Spark ML pipelines that predict six-month units from launch features.

Planning levers are multiplicative: doubling the door count lifts sales by the same percentage
for any brand. The model is therefore a log-log linear regression. It is fitted with the normal
equations in a single pass, and each prediction decomposes exactly into one factor per feature.
The pipeline holds all fitted state, including imputation values and encodings.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.feature import CountVectorizerModel, SQLTransformer, VectorAssembler
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    desc,
    exp,
    from_json,
    get,
    greatest,
    inline,
    least,
    lit,
    log,
    percentile_approx,
    pmod,
    posexplode,
    right,
    when,
)

from debutcast.functions.measures import or_zero
from debutcast.functions.vectors import array_sum
from debutcast.models.rare_levels import RareLevelEffects
from debutcast.session import materialize, run_concurrently
from debutcast.sources.schemas import LABEL, NUMERIC_FEATURES, TEXT_FEATURES

FOLDS = 5

# Only the top N categorical levels by frequency get a coefficient, which keeps the regression small
# enough for the normal equation solver. The rest are handled by ``RareLevelEffects``.
FREQUENT_LEVELS = 2048

# Bucket size in weeks for the interaction between season and time of year at launch.
LAUNCH_WINDOW_WEEKS = 9

# Maps the prefix of each entry in ``levels`` to its source feature.
CATEGORICAL_FEATURES = {
    **{name: name for name in TEXT_FEATURES},
    "window": "launch_abs_week",
}

# Numeric features are clipped to their log-scale training range, extended by this fraction at each end.
# A record door count still raises the forecast, but a data entry error cannot inflate it without bound.
EXTRAPOLATION_MARGIN = 0.5

# Bounds that keep predictions finite and the spread of prediction intervals positive.
MAX_LOG_UNITS = 700.0
MIN_SPREAD = 0.01

_HAS_SALES_SQL = f"{LABEL} > 0"
_LEVELS_SQL = "array({}, concat('window=', season, '/', pmod(launch_abs_week - 1, 52) div {}))".format(
    ", ".join(f"concat('{name}=', {name})" for name in TEXT_FEATURES),
    LAUNCH_WINDOW_WEEKS,
)
_LOG_FEATURES_SQL = [
    f"signum({name}) * log1p(abs(double({name})))" for name in NUMERIC_FEATURES
]


@dataclass(frozen=True)
class RegularizationSettings:
    """Elastic net settings: regularization strength (``penalty``) and L1 ratio (``lasso_share``)."""

    penalty: float
    lasso_share: float = 0.0


DEFAULT_SETTINGS = RegularizationSettings(0.01)
CANDIDATE_SETTINGS = (
    DEFAULT_SETTINGS,
    RegularizationSettings(0.2),
    RegularizationSettings(0.01, lasso_share=0.5),
)
SPREAD_SETTINGS = RegularizationSettings(0.3)


def fold() -> Column:
    """Return a stable cross-validation fold derived from the last character of the item ID."""
    return pmod(F.ascii(right("item_id", lit(1))), FOLDS)


def data_split() -> Column:
    """Assign unlabeled rows to ``score``, labeled rows in fold 0 to ``holdout`` and the rest to ``train``."""
    return (
        when(col(LABEL).isNull(), "score")
        .when(fold() == 0, "holdout")
        .otherwise("train")
    )


class TrainingSet:
    """Labeled rows and the preprocessing stages fitted only on those rows.

    Items with no sales have undefined log units and carry no information about the levers. They
    are excluded from the fit, and predictions are scaled down by their share of the labels instead.
    """

    def __init__(self, labeled_df: DataFrame):
        labeled_df = labeled_df.dropna(subset=LABEL)
        sold_feature_exprs = [
            f"IF({_HAS_SALES_SQL}, {expr}, NULL)" for expr in _LOG_FEATURES_SQL
        ]
        feature_stats = ", ".join(
            f"array(min({expr}), avg({expr}), max({expr}))"
            for expr in sold_feature_exprs
        )
        stats_df = labeled_df.selectExpr(
            f"avg(double({_HAS_SALES_SQL}))",
            f"count_if({_HAS_SALES_SQL})",
            f"array({feature_stats})",
        )
        levels_df = (
            labeled_df.filter(_HAS_SALES_SQL)
            .selectExpr(f"explode({_LEVELS_SQL}) AS level")
            .dropna()
            .groupBy("level")
            .count()
        )
        levels_df = levels_df.orderBy(desc("count"), "level").limit(FREQUENT_LEVELS + 1)
        (sold_share, self.sold_rows, feature_stats), counts = run_concurrently(
            labeled_df.sparkSession, stats_df.first, levels_df.collect
        )
        self.level_counts = dict(counts[:FREQUENT_LEVELS]) or {"": 0}
        self.has_rare_levels = len(counts) > FREQUENT_LEVELS
        self.means = [mean or 0.0 for _, mean, _ in feature_stats]
        self._units = f"{sold_share!r}D * exp(least(log_units, {MAX_LOG_UNITS}))"

        numeric_exprs = [
            f"{_impute_and_clip_sql(expr, *(stat or 0.0 for stat in stats))} AS log_{name}"
            for name, expr, stats in zip(
                NUMERIC_FEATURES, _LOG_FEATURES_SQL, feature_stats
            )
        ]
        self._preparation = [
            SQLTransformer(
                statement=f"SELECT *, {', '.join(numeric_exprs)}, {_LEVELS_SQL} AS levels FROM __THIS__"
            ),
            CountVectorizerModel.from_vocabulary(
                list(self.level_counts), "levels", "level_flags"
            ),
            VectorAssembler(
                inputCols=[
                    *(f"log_{name}" for name in NUMERIC_FEATURES),
                    "level_flags",
                ],
                outputCol="x",
            ),
        ]
        self.vectors = materialize(
            self.prepare(labeled_df).select("x", "levels", LABEL)
        )

    def prepare(self, df: DataFrame) -> DataFrame:
        """Add the feature vector ``x``, along with the ``log_`` columns and ``levels`` it is built from."""
        return PipelineModel(self._preparation).transform(df)

    def regression(
        self, settings: RegularizationSettings = DEFAULT_SETTINGS
    ) -> list[Transformer]:
        """Fit and return the stages that add ``log_units`` to prepared rows. The linear model comes first."""
        sold_df = self.vectors.filter(_HAS_SALES_SQL)
        linear_model = _fit_regression(sold_df, log(LABEL), "log_units", settings)
        if not self.has_rare_levels:
            return [linear_model]
        residual = log(LABEL) - col("log_units")
        return [
            linear_model,
            RareLevelEffects.fit(
                linear_model.transform(sold_df), residual, list(self.level_counts)
            ),
        ]

    def scoring(
        self, settings: RegularizationSettings = DEFAULT_SETTINGS
    ) -> list[Transformer]:
        """Fit the stages that add ``predicted_units`` to prepared rows. They predict 0 if no training item sold."""
        if not self.sold_rows:
            return [
                SQLTransformer(
                    statement="SELECT *, 0D AS predicted_units FROM __THIS__"
                )
            ]
        to_units = SQLTransformer(
            statement=f"SELECT *, {self._units} AS predicted_units FROM __THIS__"
        )
        return [*self.regression(settings), to_units]

    def fit(self, settings: RegularizationSettings = DEFAULT_SETTINGS) -> PipelineModel:
        """Fit the full pipeline, which adds ``predicted_units`` to rows of launch features."""
        return PipelineModel([*self._preparation, *self.scoring(settings)])


def out_of_fold_predictions(
    labeled_df: DataFrame, candidates: Sequence[RegularizationSettings]
) -> DataFrame:
    """Return one prediction per ``candidate`` (1-based) and item, from a model trained on the other folds."""
    labeled_df = labeled_df.withColumn("fold", fold())
    prediction_cols = [f"units_{i}" for i in range(len(candidates))]

    def predict_fold(holdout_fold: int) -> DataFrame:
        training_set = TrainingSet(labeled_df.filter(col("fold") != holdout_fold))
        holdout_df = training_set.prepare(
            labeled_df.filter(col("fold") == holdout_fold)
        )
        holdout_df = holdout_df.select("item_id", "fold", LABEL, "x", "levels")
        for prediction_col, settings in zip(prediction_cols, candidates):
            scored_df = PipelineModel(training_set.scoring(settings)).transform(
                holdout_df
            )
            holdout_df = scored_df.select(
                *holdout_df.columns, col("predicted_units").alias(prediction_col)
            )
        return materialize(holdout_df.drop("x", "levels"))

    fold_dfs = run_concurrently(
        labeled_df.sparkSession, *(partial(predict_fold, i) for i in range(FOLDS))
    )
    return (
        reduce(DataFrame.unionByName, fold_dfs)
        .select(
            "*",
            posexplode(array(*prediction_cols)).alias("position", "predicted_units"),
        )
        .select(
            (col("position") + 1).alias("candidate"),
            "item_id",
            "fold",
            LABEL,
            "predicted_units",
        )
    )


def with_quantiles(
    df: DataFrame, labeled_df: DataFrame, percentiles: Sequence[int] = (10, 50, 90)
) -> DataFrame:
    """Add a ``units_pNN`` column for each percentile, fitted only on ``labeled_df``.

    One regression predicts log units and a second predicts the absolute residual (the spread).
    Quantiles are derived from the percentiles of the training residuals, scaled by that spread.
    """
    training_set = TrainingSet(labeled_df)
    if not training_set.sold_rows:
        return df.withColumns(
            {f"units_p{percentile}": lit(0.0) for percentile in percentiles}
        )

    residual = log(LABEL) - col("log_units")
    mean_model = PipelineModel(training_set.regression())
    spread_model = _fit_regression(
        mean_model.transform(training_set.vectors.filter(_HAS_SALES_SQL)),
        F.abs(residual),
        "spread",
        SPREAD_SETTINGS,
    )

    def predict_mean_and_spread(prepared_df: DataFrame) -> DataFrame:
        scored_df = spread_model.transform(mean_model.transform(prepared_df))
        return scored_df.withColumn("spread", greatest("spread", lit(MIN_SPREAD)))

    # Items with no sales have a null residual, so use -inf to rank them below all others.
    scaled_residual = coalesce(residual / col("spread"), lit(float("-inf")))
    cutoffs = (
        predict_mean_and_spread(training_set.vectors)
        .agg(percentile_approx(scaled_residual, [p / 100 for p in percentiles]))
        .first()[0]
    )
    quantiles = [
        exp(least(col("log_units") + col("spread") * cutoff, lit(MAX_LOG_UNITS))).alias(
            f"units_p{percentile}"
        )
        for percentile, cutoff in zip(percentiles, cutoffs)
    ]
    return predict_mean_and_spread(training_set.prepare(df)).select(
        *df.columns, *quantiles
    )


def compute_feature_contributions(df: DataFrame, labeled_df: DataFrame) -> DataFrame:
    """Return each feature's contribution to each item's prediction, in log units (``log_effect``).

    Effects are relative to the average launch, which makes them the Shapley values of the
    linear model: ``predicted_units`` is ``baseline_units`` times exp(sum of the item's effects).
    The interaction between season and time of year is attributed to the launch week.
    """
    training_set = TrainingSet(labeled_df)
    stages = training_set.scoring()
    effects = dict.fromkeys((*TEXT_FEATURES, *NUMERIC_FEATURES), lit(0.0))
    if training_set.sold_rows:
        for name, effect in _centered_effects(
            training_set, stages[0].coefficients.toArray().tolist()
        ):
            effects[name] += effect

    scored_df = PipelineModel(stages).transform(training_set.prepare(df))
    values = array(*(col(name).cast("string") for name in effects))
    contributions_df = materialize(
        scored_df.select(
            "item_id",
            LABEL,
            "predicted_units",
            values.alias("values"),
            array(*effects.values()).alias("effects"),
        )
    )
    net_effect = array_sum("effects")
    entries = inline(arrays_zip(lit(list(effects)), "values", "effects"))
    return contributions_df.withColumn(
        "baseline_units", col("predicted_units") * exp(-net_effect)
    ).select(
        "item_id",
        LABEL,
        "predicted_units",
        "baseline_units",
        entries.alias("feature", "feature_value", "log_effect"),
    )


def _centered_effects(
    training_set: TrainingSet, coefficients: list[float]
) -> Iterator[tuple[str, Column]]:
    """Yield ``(feature, effect)`` for each term of the linear model, centered on its training mean."""
    for name, coef, mean in zip(NUMERIC_FEATURES, coefficients, training_set.means):
        yield name, coef * (col(f"log_{name}") - mean)
    level_coefs = dict(
        zip(training_set.level_counts, coefficients[len(NUMERIC_FEATURES) :])
    )
    for position, (prefix, name) in enumerate(CATEGORICAL_FEATURES.items()):
        feature_coefs = {
            level: coef
            for level, coef in level_coefs.items()
            if level.startswith(f"{prefix}=")
        }
        if feature_coefs:
            mean_effect = (
                sum(
                    coef * training_set.level_counts[level]
                    for level, coef in feature_coefs.items()
                )
                / training_set.sold_rows
            )
            coef_map = from_json(lit(json.dumps(feature_coefs)), "map<string, double>")
            yield name, or_zero(coef_map[col("levels")[position]]) - mean_effect
        if training_set.has_rare_levels:
            yield name, or_zero(get("rare_effects", position))


def _impute_and_clip_sql(expr: str, low: float, mean: float, high: float) -> str:
    """Build SQL that imputes nulls with ``mean`` and clips to the training range plus ``EXTRAPOLATION_MARGIN``."""
    margin = EXTRAPOLATION_MARGIN * (high - low)
    return f"least(greatest(coalesce({expr}, {mean!r}D), {low - margin!r}D), {high + margin!r}D)"


def _fit_regression(
    prepared_df: DataFrame,
    target: Column,
    prediction_col: str,
    settings: RegularizationSettings,
) -> LinearRegressionModel:
    estimator = LinearRegression(
        featuresCol="x",
        labelCol="target",
        predictionCol=prediction_col,
        regParam=settings.penalty,
        elasticNetParam=settings.lasso_share,
        solver="normal",
    )
    return estimator.fit(prepared_df.select("x", target.alias("target")))
