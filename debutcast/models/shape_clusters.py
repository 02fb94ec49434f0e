"""K-means clustering of launch curve shapes."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, col, expr, lit, transform

from debutcast.functions.calendar import HORIZON_MONTHS
from debutcast.operators.joins import with_group_aggregates
from debutcast.session import materialize


def cluster_shapes(curves_df: DataFrame, num_clusters: int) -> DataFrame:
    """Return each item's ``cluster_id``, the cluster's centroid and the item's squared distance from it."""
    shapes_df = materialize(
        curves_df.select(
            "item_id", transform("units", lambda u: u / col("total")).alias("shape")
        )
    )
    # KMeans fails unless it finds k distinct initial centers. Cap k at the number of distinct
    # shapes and run one initialization step per cluster, since each step finds a center.
    num_clusters = shapes_df.select("shape").distinct().limit(num_clusters).count()
    if num_clusters < 2:
        clustered_df = shapes_df.withColumn("cluster_id", lit(0))
    else:
        features_df = shapes_df.withColumn("features", array_to_vector("shape"))
        estimator = KMeans(
            predictionCol="cluster_id",
            k=num_clusters,
            initSteps=num_clusters,
            maxIter=100,
            tol=2e-4,
            seed=1,
        )
        clustered_df = estimator.fit(features_df).transform(features_df)

    centroid = array(*(avg(col("shape")[age]) for age in range(HORIZON_MONTHS)))
    squared_distance = expr(
        " + ".join(
            f"pow(shape[{age}] - center[{age}], 2)" for age in range(HORIZON_MONTHS)
        )
    )
    return with_group_aggregates(
        clustered_df, "cluster_id", centroid.alias("center")
    ).select(
        "item_id", "cluster_id", "center", squared_distance.alias("squared_distance")
    )
