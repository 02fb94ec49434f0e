"""Jobs that estimate how many units a product sells in its first six months."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, desc, lit, row_number, when

from debutcast.models import scale_model
from debutcast.models.lever_regression import fit_lever_coefficients
from debutcast.models.scale_model import CANDIDATE_SETTINGS, TrainingSet, data_split
from debutcast.operators import scale
from debutcast.operators.accuracy import error_metrics
from debutcast.session import materialize, run_concurrently
from debutcast.sources.saved_models import SavedModel
from debutcast.sources.schemas import LABEL, NUMERIC_FEATURES, TEXT_FEATURES
from debutcast.sources.warehouse import Warehouse


def build_scale_training_table(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Sum each item's units over its first six months and compare the total with its stored label.

    Writes the features and totals of items with complete data to ``scale_training``.
    """
    inputs = Warehouse(spark, data_dir)
    items = materialize(
        scale.with_launch_totals(
            inputs.read("scale_features"), inputs.read("monthly_actuals")
        )
    )
    training = items.filter("is_complete").select(
        "item_id", *TEXT_FEATURES, *NUMERIC_FEATURES, "units_6m"
    )
    Warehouse(spark, out_dir).write("scale_training", training)
    return items.select(
        "item_id", "months_reported", "units_6m", "is_complete", LABEL, "label_agrees"
    )


def scale_feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation of each numeric launch feature with six-month units, per category."""
    return scale.feature_correlations(Warehouse(spark, data_dir).read("scale_features"))


def analog_weighted_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate six-month units from analog sales, both unadjusted and adjusted for door count."""
    inputs = Warehouse(spark, data_dir)
    return scale.scale_from_analogs(
        inputs.read("new_products"),
        inputs.read("analog_matches"),
        inputs.read("scale_features"),
    )


def like_cluster_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the product count and the mean and median units of each intended like-cluster."""
    inputs = Warehouse(spark, data_dir)
    return scale.scale_from_like_clusters(
        inputs.read("new_products"),
        inputs.read("product_catalog"),
        inputs.read("scale_features"),
    )


def train_scale_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train the scale model on four of five folds, save it, and score every item with the saved model.

    Writes ``scale_model``, ``scale_predictions`` and, for the holdout fold, ``scale_holdout_errors``.
    """
    items = _read_items_with_split(spark, data_dir)
    outputs = Warehouse(spark, out_dir)
    saved_model = SavedModel(outputs, "scale_model")
    saved_model.save(TrainingSet(_filter_training_rows(items)).fit())
    scored = (
        saved_model.load()
        .transform(items)
        .select("item_id", "data_split", LABEL, "predicted_units")
    )
    predictions = outputs.write("scale_predictions", scored)
    outputs.write(
        "scale_holdout_errors",
        _compute_error_metrics(predictions.filter(col("data_split") == "holdout")),
    )
    return predictions


def scale_model_cross_validation(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Select the best of three hyperparameter sets by five-fold cross-validation; return out-of-fold predictions.

    Writes each candidate's hyperparameters and per-fold errors to ``scale_fold_errors``. The best
    candidate is refitted on all labelled items and saved as ``scale_model``.
    """
    outputs = Warehouse(spark, out_dir)
    labelled = Warehouse(spark, data_dir).read("scale_features").dropna(subset=LABEL)
    predictions, full_training_set = run_concurrently(
        spark,
        lambda: scale_model.out_of_fold_predictions(labelled, CANDIDATE_SETTINGS),
        lambda: TrainingSet(labelled),
    )
    settings = lit([repr(candidate) for candidate in CANDIDATE_SETTINGS])[
        col("candidate") - 1
    ].alias("settings")
    errors = outputs.write(
        "scale_fold_errors",
        _compute_error_metrics(predictions, "candidate", "fold").select("*", settings),
    )

    total_abs_errors = errors.groupBy("candidate").agg(
        F.sum(col("mae") * col("pair_count")).alias("units")
    )
    best_row = total_abs_errors.orderBy("units", "candidate").first()
    best_candidate = best_row["candidate"] if best_row else 1
    SavedModel(outputs, "scale_model").save(
        full_training_set.fit(CANDIDATE_SETTINGS[best_candidate - 1])
    )
    return predictions.withColumn("chosen", col("candidate") == best_candidate)


def scale_driver_regression(
    spark: SparkSession, data_dir: str, *, penalty: float = 0.01
) -> DataFrame:
    """Fit an interpretable linear model of log six-month units to estimate the effect of each planning lever."""
    return fit_lever_coefficients(
        Warehouse(spark, data_dir).read("scale_features"), penalty
    )


def scale_quantile_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict P10, P50 and P90 six-month units for every item, so order quantities can account for risk."""
    items = _read_items_with_split(spark, data_dir)
    quantiles = scale_model.with_quantiles(items, _filter_training_rows(items))
    return quantiles.select(
        "item_id", "data_split", "units_p10", "units_p50", "units_p90"
    )


def explain_scale_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the scale model's feature importance, overall and for each unlabelled item.

    For scope ``item``, exp(``log_effect``) is the multiplicative effect of the feature value on the
    prediction, relative to ``baseline_units``. For scope ``overall``, ``importance`` is the mean
    absolute ``log_effect`` over the labelled items. ``importance_rank`` 1 is the most important.
    """
    features = Warehouse(spark, data_dir).read_spread("scale_features")
    effects = scale_model.compute_feature_contributions(features, features).withColumn(
        "importance", F.abs("log_effect")
    )
    has_label = col(LABEL).isNotNull()
    overall_importance = (
        effects.filter(has_label)
        .groupBy("feature")
        .agg(avg("importance").alias("importance"))
    )
    rank_window = Window.partitionBy("item_id").orderBy(desc("importance"), "feature")
    return (
        effects.filter(~has_label)
        .unionByName(overall_importance, allowMissingColumns=True)
        .select(
            when(col("item_id").isNull(), "overall").otherwise("item").alias("scope"),
            "item_id",
            "feature",
            "feature_value",
            "log_effect",
            "importance",
            row_number().over(rank_window).alias("importance_rank"),
            "baseline_units",
            "predicted_units",
        )
    )


def _read_items_with_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        Warehouse(spark, data_dir)
        .read_spread("scale_features")
        .withColumn("data_split", data_split())
    )


def _filter_training_rows(items: DataFrame) -> DataFrame:
    return items.filter(col("data_split") == "train")


def _compute_error_metrics(predictions: DataFrame, *group_cols: str) -> DataFrame:
    pairs = predictions.withColumnsRenamed(
        {"predicted_units": "forecast", LABEL: "actual"}
    )
    return pairs.groupBy(*group_cols).agg(*error_metrics())
