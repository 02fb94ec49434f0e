"""Test forecast backtests against brute-force reference implementations."""

import re

import numpy as np
import pytest

from debutcast.models.scale_model import TrainingSet
from debutcast.operators.actuals import monthly_curves
from debutcast.plans.accuracy import backtest_analog_count, backtest_forecast_methods
from debutcast.sources.schemas import LABEL
from debutcast.sources.warehouse import Warehouse
from tests.helpers import (
    STATEMENTS,
    assert_same_rows,
    write_input_tables,
    read_input_rows,
    run_sql,
    sorted_tuples,
    read_unit_vectors,
)


def launches_with_prior_analogs(spark, data_dir, analog_count):
    """Yield (item, launch month, monthly units, nearest prior analogs' units, Jaccard similarities) per eligible item."""
    actuals_df = Warehouse(spark, data_dir).read("monthly_actuals")
    catalog = read_input_rows(data_dir, "product_catalog")
    curves = {row["item_id"]: row for row in monthly_curves(actuals_df).collect()}
    vectors = read_unit_vectors(data_dir, "product_catalog", "product_id")
    categories = {
        row["product_id"]: (row["category"], row["subcategory"]) for row in catalog
    }
    tokens = {
        row["product_id"]: set(
            re.findall("[a-z0-9]+", (row["description"] or "").lower())
        )
        for row in catalog
    }
    items = [
        item for item in vectors if item in curves and None not in categories[item]
    ]
    for item in items:
        peers = [other for other in items if categories[other] == categories[item]]
        prior_analogs = [
            other
            for other in peers
            if curves[other]["first_step"] + 6 <= curves[item]["first_step"]
        ]
        prior_analogs.sort(
            key=lambda other: (-round(vectors[item] @ vectors[other], 12), other)
        )
        if len(prior_analogs) >= analog_count:
            nearest = prior_analogs[:analog_count]
            similarities = [
                len(tokens[item] & tokens[other])
                / max(len(tokens[item] | tokens[other]), 1)
                for other in nearest
            ]
            analog_units = [curves[other]["units"] for other in nearest]
            yield item, curves[item]["first_step"], curves[item][
                "units"
            ], analog_units, similarities


def launch_months(data_dir):
    months = sorted(
        (row["month_start"], row["item_id"])
        for row in read_input_rows(data_dir, "monthly_actuals")
    )
    return {item: month.year * 12 + month.month for month, item in reversed(months)}


def first_tested_month(spark, data_dir):
    return (
        max(
            sorted_tuples(
                monthly_curves(Warehouse(spark, data_dir).read("monthly_actuals")),
                "first_step",
            )
        )[0]
        - 5
    )


@pytest.mark.parametrize("tables, count", [("sample_dir", 3), ("awkward_dir", 4)])
def test_error_metrics_match_brute_force_for_all_methods(spark, request, tables, count):
    data_dir = request.getfixturevalue(tables)
    features_df = Warehouse(spark, data_dir).read("scale_features")
    cutoff = first_tested_month(spark, data_dir)
    training_items = [
        item for item, month in launch_months(data_dir).items() if month + 6 <= cutoff
    ]
    model = TrainingSet(
        features_df.filter(features_df.item_id.isin(training_items))
    ).fit()
    scales = dict(
        sorted_tuples(model.transform(features_df).select("item_id", "predicted_units"))
    )
    holdout_rows = [
        row
        for row in launches_with_prior_analogs(spark, data_dir, count)
        if row[0] in scales and row[1] >= cutoff
    ]
    items, _, actual, analog_units, similarities = map(np.array, zip(*holdout_rows))

    weights = (similarities + ~similarities.any(axis=1, keepdims=True))[:, :, None]
    weights /= weights.sum(axis=1, keepdims=True)
    totals = analog_units.sum(axis=2, keepdims=True)
    shape = (analog_units / totals).mean(axis=1)
    weighted_shape = (weights * analog_units / totals).sum(axis=1)
    errors = {
        "analog_mean": analog_units.mean(axis=1) - actual,
        "analog_median": np.median(analog_units, axis=1) - actual,
        "shape_times_analog_scale": shape * totals.mean(axis=1) - actual,
        "shape_times_learned_scale": shape * [[scales[item]] for item in items]
        - actual,
        "weighted_shape_times_analog_scale": weighted_shape
        * (weights * totals).sum(axis=1)
        - actual,
        "weighted_shape_times_learned_scale": weighted_shape
        * [[scales[item]] for item in items]
        - actual,
    }
    assert sorted_tuples(backtest_forecast_methods(spark, data_dir, matches=count)) == [
        pytest.approx(
            (
                method,
                len(items),
                abs(error).sum() / abs(actual).sum(),
                error.sum() / actual.sum(),
            )
        )
        for method, error in errors.items()
    ]


def test_approximate_backtest_has_same_item_counts_and_similar_wape(spark, sample_dir):
    columns = "analog_count", "item_count", "wape"
    exact = sorted_tuples(
        run_sql(STATEMENTS["backtest_analog_count"], sample_dir), *columns
    )
    approximate = sorted_tuples(
        backtest_analog_count(spark, sample_dir, recall=0.98), *columns
    )
    assert approximate == [
        (count, item_count, pytest.approx(wape, rel=0.03))
        for count, item_count, wape in exact
    ]


def test_future_labels_do_not_leak_into_forecasts(spark, sample_dir, tmp_path):
    table_names = (
        "product_catalog",
        "product_embeddings",
        "monthly_actuals",
        "scale_features",
    )
    tables = {name: read_input_rows(sample_dir, name) for name in table_names}
    months = launch_months(sample_dir)
    cutoff = first_tested_month(spark, sample_dir)
    for row in tables["scale_features"]:
        if months.get(row["item_id"], cutoff) + 6 > cutoff:
            row[LABEL] = 10**7
    assert_same_rows(
        *(
            backtest_forecast_methods(spark, data_dir)
            for data_dir in (sample_dir, write_input_tables(tmp_path, **tables))
        )
    )
