"""Point-in-time backtests that forecast past launches using only data available before each launch."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    expr,
    getbit,
    lit,
    map_from_arrays,
    posexplode,
    shiftright,
    size,
    sort_array,
    struct,
    try_divide,
    when,
)

from debutcast.functions.calendar import HORIZON_MONTHS
from debutcast.functions.measures import or_zero
from debutcast.operators.accuracy import error_metrics
from debutcast.operators.analog_search import (
    SUBCATEGORY,
    prepare_candidates,
    to_match_schema,
)
from debutcast.operators.joins import lookup
from debutcast.operators.matches import (
    MATCH_ID_COL,
    QUERY_ID_COL,
    SIMILARITY_COL,
    with_similarity,
)
from debutcast.operators.vector_index import nearest


def with_prior_analogs(
    catalog: DataFrame,
    vectors: DataFrame,
    curves: DataFrame,
    num_analogs: int,
    recall: float = 1.0,
    first_test_month: int = 0,
    weighted: bool = False,
) -> DataFrame:
    """Return each launch's ``item_id``, ``units`` and its ``num_analogs`` nearest prior ``analogs`` in rank order.

    A prior analog is in the same subcategory and completed its first six months before the launch. Launches with
    too few analogs, or before ``first_test_month``, are dropped. If ``weighted``, analogs include their similarity.

    The months before a launch are split into a few buckets (``era``) with power-of-two lengths. The bucket is part
    of the join key, so a launch is compared with each prior analog once and never with a later launch.
    """
    launches = catalog.join(
        curves.withColumnRenamed("item_id", "product_id"), "product_id"
    )
    items = prepare_candidates(
        launches, vectors, *SUBCATEGORY, "first_step", "units", "total"
    )
    sales = items.select(col("candidate_id").alias(MATCH_ID_COL), "units", "total")
    launch_month = col("first_step")
    min_month, max_month = items.agg(
        or_zero(F.min(launch_month)), or_zero(F.max(launch_month))
    ).first()

    def explode_time_buckets(
        df: DataFrame, id_column: str, month: Column, bit_value: int
    ) -> DataFrame:
        """Bucket months so that ``a < b`` becomes an equi-join: at their highest differing bit, a has 0 and b has 1."""
        bits = range((max_month + HORIZON_MONTHS - min_month).bit_length())
        buckets = [
            when(
                getbit(month, lit(bit)) == bit_value,
                shiftright(month, bit + 1) * len(bits) + bit,
            )
            for bit in bits
        ]
        bucket = explode(array_compact(array(*buckets))).alias("era")
        return df.select(
            col("candidate_id").alias(id_column), "vector", *SUBCATEGORY, bucket
        )

    queries = explode_time_buckets(
        items.filter(launch_month >= first_test_month),
        "query_id",
        launch_month - min_month,
        1,
    )
    candidates = explode_time_buckets(
        items, "candidate_id", launch_month - min_month + HORIZON_MONTHS - 1, 0
    )
    matches = to_match_schema(
        nearest(queries, candidates, num_analogs, [*SUBCATEGORY, "era"], recall=recall)
    ).drop("match_score")
    if weighted:
        matches = with_similarity(
            matches, catalog.withColumnRenamed("product_id", "new_product_id"), catalog
        )
    return (
        lookup(matches, sales, MATCH_ID_COL)
        .groupBy(col(QUERY_ID_COL).alias("item_id"))
        .agg(
            sort_array(
                collect_list(struct(*matches.columns[2:], "units", "total"))
            ).alias("analogs")
        )
        .filter(size("analogs") == num_analogs)
        .join(sales.drop("total").toDF("item_id", "units"), "item_id")
    )


def errors_by_analog_count(launches: DataFrame, max_analogs: int) -> DataFrame:
    """Compute error metrics for forecasting each month as the mean of the top 1 to ``max_analogs`` analogs."""
    analog_units = [expr(f"analogs[{i}].units[age]") for i in range(max_analogs)]
    forecasts = {
        count: sum(analog_units[:count], lit(0.0)) / count
        for count in range(1, max_analogs + 1)
    }
    return _compute_forecast_errors(launches, "analog_count", forecasts)


def errors_by_method(
    launches: DataFrame, predictions: DataFrame, num_analogs: int
) -> DataFrame:
    """Compute error metrics per monthly forecast method, over the launches that have ``predicted_units``.

    The methods are the mean and median of the analogs' sales, and their curve shape scaled by either their total
    or the predicted total. Shape and total are simple means, or similarity-weighted means as in the
    published forecasts. A launch whose analogs all have zero weight falls back to the simple means.
    """

    def expand_per_analog(template: str) -> list[Column]:
        return [
            expr(template.format(f"analogs[{i}]")).cast("double")
            for i in range(num_analogs)
        ]

    def mean(template: str) -> Column:
        return sum(expand_per_analog(template)) / num_analogs

    def weighted_mean(template: str) -> Column:
        weight = f"{{0}}.{SIMILARITY_COL}"
        return coalesce(
            try_divide(
                sum(expand_per_analog(f"{weight} * {template}")),
                sum(expand_per_analog(weight)),
            ),
            mean(template),
        )

    sorted_units = sort_array(array(*expand_per_analog("{0}.units[age]")))
    share = "{0}.units[age] / {0}.total"
    methods = {
        "analog_mean": mean("{0}.units[age]"),
        "analog_median": (
            sorted_units[(num_analogs - 1) // 2] + sorted_units[num_analogs // 2]
        )
        / 2,
        "shape_times_analog_scale": mean(share) * mean("{0}.total"),
        "shape_times_learned_scale": mean(share) * col("predicted_units"),
        "weighted_shape_times_analog_scale": weighted_mean(share)
        * weighted_mean("{0}.total"),
        "weighted_shape_times_learned_scale": weighted_mean(share)
        * col("predicted_units"),
    }
    predicted_launches = launches.join(
        predictions.select("item_id", "predicted_units"), "item_id"
    )
    return _compute_forecast_errors(predicted_launches, "method", methods).filter(
        col("item_count") > 0
    )


def _compute_forecast_errors(
    launches: DataFrame, group_col: str, forecasts: Mapping[int | str, Column]
) -> DataFrame:
    """Return one row of error metrics per entry in ``forecasts``, each of which predicts the month at ``age``."""
    months = launches.select("*", posexplode("units").alias("age", "actual"))
    exploded_forecasts = explode(
        map_from_arrays(lit(list(forecasts)), array(*forecasts.values()))
    )
    # Placeholder rows do not affect the metrics, but ensure one row per forecast even if no items are tested.
    placeholders = launches.sparkSession.range(1, numPartitions=1).select(
        explode(lit(list(forecasts))).alias(group_col)
    )
    return (
        months.select("age", "actual", exploded_forecasts.alias(group_col, "forecast"))
        .unionByName(placeholders, allowMissingColumns=True)
        .groupBy(group_col)
        .agg(
            count_if(col("age") == 0).alias("item_count"),
            *error_metrics("wape", "bias"),
        )
    )
