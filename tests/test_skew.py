"""Test the skew-resistant replacements for joins and windows, with a hot key holding a third of the rows."""

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    desc,
    lag,
    median,
    pmod,
    rank,
    spark_partition_id,
    when,
    xxhash64,
)

from debutcast.operators.components import connected_components
from debutcast.operators.joins import (
    lookup,
    summarize_by_key,
    salted_join,
    with_group_aggregates,
)
from debutcast.operators.ordering import (
    order_statistics,
    with_descending_rank,
    with_previous_value,
)
from tests.helpers import assert_same_rows, sorted_tuples


@pytest.fixture
def skewed(spark, many_tasks):
    return spark.range(0, 6000, numPartitions=8).select(
        "id",
        when(col("id") % 3 == 0, 0).otherwise(col("id") % 500).alias("key"),
        when(col("id") % 11 != 0, pmod(xxhash64("id"), 700) - 100).alias("value"),
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_matches_plain_join(spark, how):
    df = spark.createDataFrame(
        [("a", 1), ("a", 2), ("b", 3), (None, 4)], "key string, ours int"
    )
    lookup_df = spark.createDataFrame(
        [("a", 5), ("a", 6), ("c", 7), (None, 8)], "key string, theirs int"
    )
    assert_same_rows(lookup(df, lookup_df, "key", how), df.join(lookup_df, "key", how))


def test_aqe_skew_join_applies_between_two_aggregations(skewed, configure, capsys):
    configure(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )
    with_mean_df = with_group_aggregates(skewed, "key", avg("value").alias("mean"))
    max_deviation_df = with_mean_df.groupBy("key").agg(
        F.max(col("value") - col("mean"))
    )
    max_deviation_df.collect()
    max_deviation_df.explain()
    assert "skew=true" in capsys.readouterr().out


def test_hot_key_is_aggregated_separately_with_same_result(skewed):
    keys_per_call = []

    def count_distinct_values(df):
        keys_per_call.append({key for (key,) in sorted_tuples(df, "key")})
        return df.select("key", "value").distinct().groupBy("key").count()

    summary_df = summarize_by_key(skewed, ["key"], count_distinct_values)
    assert keys_per_call == [set(range(1, 500)), {0}]
    assert_same_rows(summary_df, count_distinct_values(skewed))


def test_salted_join_distributes_hot_key_and_matches_plain_join(skewed):
    left_df = skewed.filter("id < 30").select("key", "value")
    right_df = skewed.select("key", "id")
    joined_df = salted_join(left_df, right_df, "key", "id")
    assert_same_rows(joined_df, left_df.join(right_df, "key"))
    rows_per_partition = [
        count for _, count in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert max(rows_per_partition) < 0.2 * sum(rows_per_partition)


def test_previous_value_matches_lag(skewed):
    expected_df = skewed.withColumn(
        "previous", lag("value").over(Window.partitionBy("key").orderBy("id"))
    )
    assert_same_rows(with_previous_value(skewed, ["key"], ["id"], "value"), expected_df)


def test_descending_rank_matches_global_window(skewed):
    expected_df = skewed.withColumn(
        "rank", rank().over(Window.orderBy(desc("key"))).cast("bigint")
    )
    assert_same_rows(with_descending_rank(skewed, "key", "rank"), expected_df)


def test_order_statistics_match_builtin_aggregates(skewed):
    expected_df = skewed.groupBy("key").agg(
        *(agg_fn("value") for agg_fn in (F.count, F.min, F.max, avg, median))
    )
    actual_df = order_statistics(skewed, ["key"], "value")
    assert_same_rows(actual_df, expected_df.toDF(*actual_df.columns))


@pytest.mark.parametrize("tasks", [1, 16])
def test_connected_components_handles_long_chains_stars_and_self_loops(spark, tasks):
    shuffled_nodes = np.random.default_rng(1).permutation(300)
    graphs = {
        "chain": [(i, i + 1) for i in range(1000)],
        "shuffled": list(zip(shuffled_nodes, shuffled_nodes[1:])),
        "hub": [(i, 0) for i in range(700)],
        "loop": [(0, 0), (0, 0)],
    }
    edges = [
        (f"{name} {a:04d}", f"{name} {b:04d}")
        for name, pairs in graphs.items()
        for a, b in pairs
    ]
    actual = sorted_tuples(
        connected_components(
            spark.createDataFrame(edges, "a string, b string").repartition(tasks)
        )
    )
    assert [node for node, _ in actual] == sorted(
        {node for edge in edges for node in edge}
    )
    assert (
        len({(node.split()[0], component) for node, component in actual})
        == len({label for _, label in actual})
        == 4
    )
