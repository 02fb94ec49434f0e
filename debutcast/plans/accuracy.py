"""Jobs that evaluate forecasts against actual sales.

With f the forecast and a the actual units: ``wape`` is sum|f-a| / sum|a|, ``bias`` is
sum(f-a) / sum(a), ``mae`` and ``rmse`` are the mean absolute and root mean square error, ``mape`` is the
mean of |f-a| / a where a > 0, and ``pinball_p50`` is the pinball loss at the median.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from debutcast.functions.calendar import HORIZON_MONTHS, month_index
from debutcast.functions.measures import or_zero
from debutcast.models.scale_model import TrainingSet
from debutcast.operators import accuracy, backtests
from debutcast.operators.accuracy import filter_historical_forecasts
from debutcast.operators.actuals import get_latest_actuals, monthly_curves
from debutcast.operators.analog_search import select_valid_vectors
from debutcast.session import materialize, run_concurrently
from debutcast.sources.schemas import EMBEDDING_DIMENSIONS
from debutcast.sources.warehouse import Warehouse


def monthly_forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly forecast error metrics for historical items, overall and per category."""
    inputs = Warehouse(spark, data_dir)
    forecasts = filter_historical_forecasts(inputs.read("monthly_forecasts"))
    actuals = get_latest_actuals(inputs.read("monthly_actuals"))
    categories = inputs.read("product_catalog").select(
        col("product_id").alias("item_id"), "category"
    )
    pairs = accuracy.pair_monthly_forecasts(forecasts, actuals).join(
        categories, "item_id", "left"
    )
    return accuracy.errors_with_total(pairs, "category")


def period_forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fiscal-period forecast error metrics for historical items, overall and per period number."""
    inputs = Warehouse(spark, data_dir)
    pairs = accuracy.pair_period_forecasts(
        filter_historical_forecasts(inputs.read("period_forecasts")),
        inputs.read("period_actuals"),
    )
    return accuracy.errors_with_total(pairs, "fiscal_period")


def six_month_total_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each historical item's six-month forecast with its actual sales, and rank the errors."""
    inputs = Warehouse(spark, data_dir)
    return accuracy.rank_forecast_errors(
        filter_historical_forecasts(inputs.read("monthly_forecasts")),
        inputs.read("scale_features"),
    )


def accuracy_by_promo_and_stockout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down forecast errors by promotion and stock-out status for each month since launch."""
    inputs = Warehouse(spark, data_dir)
    return accuracy.errors_by_condition(
        filter_historical_forecasts(inputs.read("monthly_forecasts")),
        inputs.read("monthly_actuals"),
    )


def backtest_analog_count(
    spark: SparkSession,
    data_dir: str,
    *,
    max_analogs: int = 5,
    recall: float = 1.0,
    dimensions: int = EMBEDDING_DIMENSIONS,
) -> DataFrame:
    """Backtest the number of analogs to blend, forecasting each past launch from earlier launches only.

    The search is exact by default; a ``recall`` below 1 is faster but may miss true matches.
    """
    inputs = Warehouse(spark, data_dir)
    curves = monthly_curves(inputs.read("monthly_actuals"))
    launches = backtests.with_prior_analogs(
        *_read_catalog_and_vectors(inputs, dimensions), curves, max_analogs, recall
    )
    return backtests.errors_by_analog_count(launches, max_analogs)


def backtest_forecast_methods(
    spark: SparkSession,
    data_dir: str,
    *,
    matches: int = 3,
    test_months: int = 6,
    recall: float = 1.0,
    dimensions: int = EMBEDDING_DIMENSIONS,
) -> DataFrame:
    """Backtest each forecast method to compare the analog-based scale with the scale model.

    All methods are evaluated on the complete launches of the last ``test_months``. To avoid leakage, analogs
    must be complete by the launch, and the scale model trains only on launches completed before the test window.
    """
    inputs = Warehouse(spark, data_dir)
    features = inputs.read("scale_features")
    actuals = inputs.read("monthly_actuals")
    curves = materialize(monthly_curves(actuals))
    cutoff_month = curves.agg(or_zero(F.max("first_step"))).first()[0] - test_months + 1

    def build_test_launches() -> DataFrame:
        catalog_and_vectors = _read_catalog_and_vectors(inputs, dimensions)
        return materialize(
            backtests.with_prior_analogs(
                *catalog_and_vectors,
                curves,
                matches,
                recall,
                cutoff_month,
                weighted=True,
            )
        )

    launch_months = actuals.groupBy("item_id").agg(
        F.min(month_index("month_start")).alias("launch")
    )
    train_features = features.join(
        launch_months.filter(col("launch") + HORIZON_MONTHS <= cutoff_month),
        "item_id",
        "left_semi",
    )
    launches, model = run_concurrently(
        spark,
        build_test_launches,
        lambda: TrainingSet(materialize(train_features)).fit(),
    )
    return backtests.errors_by_method(launches, model.transform(features), matches)


def _read_catalog_and_vectors(
    inputs: Warehouse, dimensions: int
) -> tuple[DataFrame, DataFrame]:
    return inputs.read("product_catalog"), select_valid_vectors(
        inputs.read("product_embeddings"), dimensions
    )
