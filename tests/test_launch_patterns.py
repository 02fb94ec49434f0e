"""Tests for the invariants of launch shape clustering, seasonality fitting and door rate quantiles."""

from datetime import date

import numpy as np
import pytest

from debutcast.operators.actuals import monthly_curves
from debutcast.plans.door_sales import door_rate_quantiles_approximate
from debutcast.plans.launches import launch_seasonality_fit, launch_shape_clusters
from debutcast.plans.signatures import seasonally_adjusted_signatures
from debutcast.sources.warehouse import Warehouse
from tests.helpers import write_input_tables, launch, make_match, run_sql, sorted_tuples

BY_AGE = np.array([2, 8, 4, 3, 2, 1])
BY_MONTH = np.array([1, 1, 2, 3, 5, 5, 4, 3, 2, 2, 6, 9])

DOOR_RATES_SQL = """
    WITH door_weeks AS (
        SELECT item_id, door_id, date_trunc('week', week_date)::DATE AS week, sum(coalesce(units, 0))::BIGINT AS units
        FROM (SELECT DISTINCT * FROM weekly_door_sales WHERE week_date IS NOT NULL)
        GROUP BY ALL
    )
    SELECT category, subcategory, week_no, list(units ORDER BY units)
    FROM (SELECT *, (week - min(week) OVER (PARTITION BY item_id)) // 7 AS week_no FROM door_weeks)
    JOIN product_catalog ON product_id = item_id
    GROUP BY ALL
"""


@pytest.mark.parametrize("tables", ["sample_dir", "large_dir", "awkward_dir"])
def test_clusters_are_compact_and_items_are_assigned_to_nearest_centroid(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    curves = sorted_tuples(
        monthly_curves(Warehouse(spark, data_dir).read("monthly_actuals")),
        "item_id",
        "units",
    )
    shapes = np.array([np.divide(units, sum(units)) for _, units in curves])
    items, clusters, centroids, distances = map(
        np.array, zip(*sorted_tuples(launch_shape_clusters(spark, data_dir)))
    )

    assert items.tolist() == [item for item, _ in curves] and set(clusters) <= set(
        range(5)
    )
    assert np.allclose(
        centroids, [shapes[clusters == cluster].mean(axis=0) for cluster in clusters]
    )
    assert np.allclose(distances, ((shapes - centroids) ** 2).sum(axis=1))
    min_distances = (
        ((shapes[:, None] - np.unique(centroids, axis=0)) ** 2).sum(axis=2).min(axis=1)
    )
    assert np.mean(distances <= min_distances + 1e-12) >= 0.99
    if tables != "awkward_dir":
        assert distances.sum() <= 0.4 * ((shapes - shapes.mean(axis=0)) ** 2).sum()


def test_equal_shapes_share_a_cluster(spark, tmp_path):
    actuals = (
        launch("A", 2025, 1, [1] * 6)
        + launch("B", 2025, 4, [7] * 6)
        + launch("C", 2025, 1, [9, 0, 0, 0, 0, 0])
    )
    rows = sorted_tuples(
        launch_shape_clusters(
            spark, write_input_tables(tmp_path, monthly_actuals=actuals)
        )
    )
    assert rows[0][1] == rows[1][1] != rows[2][1]


def assert_marginal_sums_match(fit_pdf):
    assert (fit_pdf.fitted_units >= 0).all() and (fit_pdf.units_used >= 0).all()
    for dimension in ("item_id", "normalized_month", "calendar_month"):
        sums = fit_pdf.groupby(["season", dimension])[
            ["units_used", "fitted_units"]
        ].sum()
        assert np.allclose(sums.fitted_units, sums.units_used, rtol=1e-9, atol=1e-7)


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_seasonality_fit_preserves_marginal_sums(spark, request, tables):
    fit_pdf = launch_seasonality_fit(spark, request.getfixturevalue(tables)).toPandas()
    assert len(fit_pdf) == 6 * fit_pdf.item_id.nunique() > 0
    assert_marginal_sums_match(fit_pdf)


def seasonal_units(launch_month):
    """Return six months of units for a zero-based launch month, using the known age and calendar factors."""
    return BY_AGE * np.roll(BY_MONTH, -launch_month)[:6]


def write_monthly_launches(data_dir, **tables):
    sales = [(seasonal_units(month) * (month + 3)).tolist() for month in range(12)]
    launches = [
        launch(str(month), 2025, month + 1, units) for month, units in enumerate(sales)
    ]
    seasons = [{"item_id": str(month), "season": "Warm"} for month in range(12)]
    return write_input_tables(
        data_dir, monthly_actuals=sum(launches, []), scale_features=seasons, **tables
    )


def test_analog_shapes_are_adjusted_to_planned_launch_month(spark, tmp_path):
    data_dir = write_monthly_launches(
        tmp_path,
        new_products=[
            {"new_product_id": "N", "planned_launch_date": date(2026, 3, 9)},
            {"new_product_id": "undated"},
        ],
        analog_matches=[
            make_match(query, item, 0.5)
            for query in ("N", "undated")
            for item in ("9", "9", "11", "ghost")
        ],
    )
    signatures_pdf = (
        seasonally_adjusted_signatures(spark, data_dir)
        .toPandas()
        .sort_values("normalized_month")
    )
    march, october, december = (
        seasonal_units(month) / seasonal_units(month).sum() for month in (2, 9, 11)
    )
    assert signatures_pdf.shape_share.tolist() == pytest.approx(march)
    assert signatures_pdf.unadjusted_share.tolist() == pytest.approx(
        (october + december) / 2
    )


def test_adjusted_signatures_sum_to_one(spark, awkward_dir):
    shares = (
        seasonally_adjusted_signatures(spark, awkward_dir)
        .toPandas()
        .groupby("new_product_id")
        .shape_share
    )
    assert (
        set(shares.count()) == {6}
        and np.allclose(shares.sum(), 1)
        and (shares.min() >= 0).all()
    )


def test_seasonality_fit_recovers_known_factors(spark, tmp_path):
    data_dir = write_monthly_launches(tmp_path / "in")
    outputs = Warehouse(spark, tmp_path / "out")
    fit_pdf = launch_seasonality_fit(spark, data_dir, outputs.root).toPandas()

    assert np.allclose(fit_pdf.fitted_units, fit_pdf.units_used)
    assert (
        fit_pdf.calendar_month
        == (fit_pdf.item_id.astype(int) + fit_pdf.normalized_month) % 12 + 1
    ).all()
    factors = outputs.read("seasonality_factors").first()
    assert factors["age_factors"] == pytest.approx(BY_AGE / BY_AGE.sum())
    assert factors["calendar_factors"] == pytest.approx(BY_MONTH / BY_MONTH.mean())


def test_seasonality_fit_handles_small_groups_and_sparse_sales(spark, tmp_path):
    rng = np.random.default_rng(11)
    actuals, seasons = [], []
    for item in range(600):
        units = rng.integers(1, 10 ** rng.integers(1, 6), size=6) * (
            rng.random(6) < 0.6
        )
        actuals += launch(str(item), 2025, int(rng.integers(1, 13)), units.tolist())
        seasons.append({"item_id": str(item), "season": str(rng.integers(120))})
    fit_df = launch_seasonality_fit(
        spark,
        write_input_tables(tmp_path, monthly_actuals=actuals, scale_features=seasons),
    )
    assert_marginal_sums_match(fit_df.toPandas())


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_door_rate_quantile_rank_error_is_within_one_percent(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    actual = sorted_tuples(door_rate_quantiles_approximate(spark, data_dir))
    groups = sorted_tuples(run_sql(DOOR_RATES_SQL, data_dir))
    assert [row[:4] for row in actual] == [
        (*key, len(values)) for *key, values in groups
    ]
    for row, (*_, values) in zip(actual, groups):
        for probability, quantile in zip((0.1, 0.5, 0.9), row[4:]):
            ranks = np.flatnonzero(np.array(values) == quantile) + 1
            assert (
                np.abs(ranks - probability * len(values)).min()
                <= 0.01 * len(values) + 1
            )
