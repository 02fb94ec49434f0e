"""Tests that door sales jobs bound the rows per task, even with few shuffle partitions configured."""

from datetime import date, datetime, timedelta

import pytest
from pyspark.sql.functions import col, spark_partition_id

from debutcast.jobs import JOBS
from debutcast.operators import door_sales, joins
from debutcast.sources.warehouse import Warehouse
from tests.helpers import assert_same_rows, write_input_tables, sorted_tuples

DOOR_JOBS = [
    "door_rate_quantiles_approximate",
    "stockout_lost_units",
    "promo_lift",
    "weekly_to_monthly_actuals",
    "weekly_to_period_actuals",
]

BEST_SELLER_JOBS = [
    "stockout_lost_units",
    "promo_lift",
    "weekly_to_monthly_actuals",
    "weekly_to_period_actuals",
    "door_rate_quantiles_approximate",
]


@pytest.fixture(scope="module")
def reports_dir(tmp_path_factory):
    reports = [
        {
            "report_id": i,
            "item_id": f"P{i % 499}",
            "door_id": i % 2,
            "week_date": date(2025, 1, 6) + timedelta(weeks=i % 13),
            "units": i % 17,
            "on_promo": i % 3 == 0,
            "out_of_stock": i % 7 == 0,
            "received_at": datetime(2025, 6, 1),
        }
        for i in range(6000)
    ]
    catalog = [{"product_id": f"P{i}", "subcategory": f"S{i % 3}"} for i in range(499)]
    data_dir = tmp_path_factory.mktemp("reports")
    return write_input_tables(
        data_dir, weekly_door_sales=reports + reports[::10], product_catalog=catalog
    )


@pytest.mark.parametrize("job", DOOR_JOBS)
def test_partition_count_scales_with_input_without_changing_results(
    spark, reports_dir, configure, monkeypatch, job
):
    configure({"spark.sql.shuffle.partitions": "2"})
    expected = JOBS[job](spark, reports_dir).toArrow()
    partition_sizes = []
    original_distinct = door_sales._distinct

    def spy_distinct(reports_df, *columns):
        partition_sizes.extend(
            size
            for _, size in sorted_tuples(
                reports_df.groupBy(spark_partition_id()).count()
            )
        )
        return original_distinct(reports_df, *columns)

    monkeypatch.setattr(door_sales, "_distinct", spy_distinct)
    monkeypatch.setattr(joins, "ROWS_PER_TASK", 400, raising=False)
    assert_same_rows(JOBS[job](spark, reports_dir), expected)
    assert expected.num_rows > 0 and sum(partition_sizes) == 6600
    assert max(partition_sizes) <= 2 * 400


@pytest.fixture(scope="module")
def best_seller_dir(tmp_path_factory):
    """Write skewed input tables where five in six reports share the same item and door."""
    reports = [
        {
            "report_id": i,
            "item_id": "P0" if i % 6 else f"P{i % 499}",
            "door_id": 1,
            "week_date": date(2025, 1, 6) + timedelta(weeks=i % 41),
            "units": i % 17,
            "on_promo": i % 41 < 9,
            "out_of_stock": i % 41 > 35,
            "received_at": datetime(2025, 12, 1),
        }
        for i in range(6000)
    ]
    catalog = [{"product_id": f"P{i}", "subcategory": f"S{i % 3}"} for i in range(499)]
    data_dir = tmp_path_factory.mktemp("best_seller")
    return write_input_tables(
        data_dir, weekly_door_sales=reports + reports[::10], product_catalog=catalog
    )


@pytest.mark.parametrize("job", BEST_SELLER_JOBS)
def test_skewed_item_is_split_across_bounded_partitions(
    spark, best_seller_dir, configure, monkeypatch, job
):
    configure({"spark.sql.shuffle.partitions": "2"})
    expected = JOBS[job](spark, best_seller_dir).toArrow()
    partition_sizes = []
    original_distinct = door_sales._distinct

    def spy_distinct(reports_df, *columns):
        deduplicated_df = original_distinct(reports_df, *columns)
        partition_sizes.extend(
            size
            for _, size in sorted_tuples(
                deduplicated_df.groupBy(spark_partition_id()).count()
            )
        )
        return deduplicated_df

    monkeypatch.setattr(door_sales, "_distinct", spy_distinct)
    for name, value in {
        "ROWS_PER_TASK": 400,
        "SAMPLED_SHARE": 0.5,
        "FREQUENT_ROWS": 20,
    }.items():
        monkeypatch.setattr(joins, name, value)
    assert_same_rows(JOBS[job](spark, best_seller_dir), expected)
    assert expected.num_rows > 0 and sum(partition_sizes) == 6000
    assert max(partition_sizes) <= 2 * 400


@pytest.mark.parametrize("how", ["inner", "left"])
def test_size_aware_join_matches_plain_join_and_bounds_partitions(
    spark, configure, monkeypatch, how
):
    configure(
        {
            "spark.sql.shuffle.partitions": "2",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    monkeypatch.setattr(joins, "ROWS_PER_TASK", 400)
    left_df = spark.range(3000)
    right_df = spark.range(500, 3500).withColumn("twice", 2 * col("id"))
    joined_df = joins.size_aware_join(left_df, right_df, "id", 6000, how)
    assert_same_rows(joined_df, left_df.join(right_df, "id", how))
    assert (
        max(
            size
            for _, size in sorted_tuples(
                joined_df.groupBy(spark_partition_id()).count()
            )
        )
        <= 400
    )


def test_monthly_title_join_uses_bounded_partitions(
    spark, best_seller_dir, configure, monkeypatch
):
    configure(
        {
            "spark.sql.shuffle.partitions": "2",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    input_dfs = [
        Warehouse(spark, best_seller_dir).read(name)
        for name in ("weekly_door_sales", "product_catalog")
    ]
    expected = door_sales.aggregate_first_months(*input_dfs).toArrow()
    for name, value in {
        "ROWS_PER_TASK": 200,
        "SAMPLED_SHARE": 0.5,
        "FREQUENT_ROWS": 20,
    }.items():
        monkeypatch.setattr(joins, name, value)
    monthly_sales = (
        door_sales.aggregate_first_months(*input_dfs)
        .withColumn("task", spark_partition_id())
        .toArrow()
    )
    assert_same_rows(monthly_sales.drop_columns("task"), expected)
    assert (
        max(monthly_sales["task"].value_counts().field("counts").to_pylist())
        <= 200
        < expected.num_rows / 2
    )
