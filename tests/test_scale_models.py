"""Validate the scale models against holdout labels and brute-force reference results."""

import numpy as np
import pandas as pd
import pytest

from debutcast.models import scale_model
from debutcast.plans import forecasts, scale
from debutcast.sources.saved_models import SavedModel
from debutcast.sources.schemas import LABEL, NUMERIC_FEATURES
from debutcast.sources.warehouse import Warehouse
from tests.helpers import (
    STATEMENTS,
    assert_same_rows,
    write_input_tables,
    read_input_rows,
    run_sql,
    sorted_tuples,
)


def read_scale_features(data_dir):
    return pd.read_parquet(f"{data_dir}/scale_features.parquet").set_index("item_id")


def relative_error(predicted, actual, train_labels):
    return (predicted - actual).abs().mean() / (
        actual - train_labels.median()
    ).abs().mean()


def with_first_fold_inflated(data_dir, output_dir):
    rows = read_input_rows(data_dir, "scale_features")
    for row in rows:
        if row[LABEL] is not None and ord(row["item_id"][-1]) % 5 == 0:
            row[LABEL] += 10**6
    return write_input_tables(output_dir, scale_features=rows)


def test_saved_model_beats_median_baseline_on_holdout(spark, sample_dir, tmp_path):
    outputs = Warehouse(spark, tmp_path)
    items = scale.train_scale_model(spark, sample_dir, outputs.root).toPandas()
    holdout, train = (
        items[items.data_split == split] for split in ("holdout", "train")
    )
    assert len(items) == len(read_scale_features(sample_dir))
    assert set(holdout.item_id.str[-1].map(ord) % 5) == {0}
    assert relative_error(holdout.predicted_units, holdout[LABEL], train[LABEL]) < 0.5
    assert outputs.read("scale_holdout_errors").first()["mae"] == pytest.approx(
        (holdout.predicted_units - holdout[LABEL]).abs().mean()
    )

    edge_cases = [
        {"item_id": "blank"},
        {"item_id": "unseen", "brand": "Never Seen", "msrp": 1e300, "door_count": -5},
    ]
    features_df = Warehouse(
        spark, write_input_tables(tmp_path / "in", scale_features=edge_cases)
    ).read("scale_features")
    for (units,) in sorted_tuples(
        SavedModel(outputs, "scale_model")
        .load()
        .transform(features_df)
        .select("predicted_units")
    ):
        assert 0 < units < train[LABEL].max()


def test_model_extrapolates_door_count_but_caps_outliers(spark, tmp_path):
    historical = [
        {"item_id": f"P{doors}", "door_count": doors, LABEL: 10 * doors}
        for doors in range(101, 400)
    ]
    planned = [
        {"item_id": "wide", "door_count": 600},
        {"item_id": "mistyped", "door_count": 6_000_000},
    ]
    predictions_df = scale.train_scale_model(
        spark, write_input_tables(tmp_path, scale_features=historical + planned)
    )
    predicted = dict(sorted_tuples(predictions_df, "item_id", "predicted_units"))
    assert [predicted["wide"], predicted["mistyped"]] == pytest.approx(
        [6000, 8000], rel=0.1
    )


def test_holdout_labels_do_not_leak_into_predictions(spark, awkward_dir, tmp_path):
    inflated_dir = with_first_fold_inflated(awkward_dir, tmp_path)
    assert_same_rows(
        *(
            scale.train_scale_model(spark, data_dir).drop(LABEL)
            for data_dir in (awkward_dir, inflated_dir)
        )
    )
    assert_same_rows(
        *(
            scale.scale_quantile_model(spark, data_dir)
            for data_dir in (awkward_dir, inflated_dir)
        )
    )


@pytest.mark.parametrize(
    "labels, expected",
    [([None, None], 0), ([0, 0], 0), ([40, None], 40), ([40, 40], 40)],
)
def test_models_predict_with_minimal_training_data(spark, tmp_path, labels, expected):
    data_dir = write_input_tables(
        tmp_path,
        scale_features=[
            {"item_id": item, LABEL: label} for item, label in zip("01", labels)
        ],
    )
    predicted = scale.train_scale_model(spark, data_dir).toPandas().predicted_units
    assert predicted.tolist() == pytest.approx([expected] * 2)
    assert scale.scale_quantile_model(
        spark, data_dir
    ).toPandas().units_p50.tolist() == pytest.approx([expected] * 2)
    assert (
        scale.explain_scale_predictions(spark, data_dir)
        .where("importance != 0")
        .isEmpty()
    )


def test_cross_validation_selects_best_candidate_without_leakage(
    spark, sample_dir, tmp_path
):
    outputs = Warehouse(spark, tmp_path / "out")
    result_df = scale.scale_model_cross_validation(spark, sample_dir, outputs.root)
    rows = result_df.toPandas()
    labels = read_scale_features(sample_dir)[LABEL].dropna()
    assert rows.groupby("candidate").item_id.nunique().to_dict() == dict.fromkeys(
        (1, 2, 3), len(labels)
    )
    errors = (rows.predicted_units - rows[LABEL]).abs().groupby(rows.candidate).sum()
    assert (
        errors.nunique() == 3
        and (rows.chosen == (rows.candidate == errors.idxmin())).all()
    )
    assert (
        relative_error(
            rows[rows.chosen].predicted_units, rows[rows.chosen][LABEL], labels
        )
        < 0.5
    )
    assert outputs.read("scale_fold_errors").count() == 15
    assert SavedModel(outputs, "scale_model").load()

    inflated_df = scale.scale_model_cross_validation(
        spark, with_first_fold_inflated(sample_dir, tmp_path / "in")
    )
    assert_same_rows(
        *(df.where("fold = 0").drop(LABEL, "chosen") for df in (result_df, inflated_df))
    )


def test_quantiles_are_calibrated_on_holdout(spark, large_dir):
    items = (
        scale.scale_quantile_model(spark, large_dir)
        .toPandas()
        .join(read_scale_features(large_dir), "item_id")
    )
    assert items.eval("0 <= units_p10 <= units_p50 <= units_p90 < 1e9").all()
    holdout, train = (
        items[items.data_split == split] for split in ("holdout", "train")
    )
    assert (
        0.76
        < holdout[LABEL].between(holdout.units_p10, holdout.units_p90).mean()
        < 0.84
    )
    assert 0.46 < (holdout[LABEL] <= holdout.units_p50).mean() < 0.54
    assert relative_error(holdout.units_p50, holdout[LABEL], train[LABEL]) < 0.5


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_driver_coefficients_match_closed_form_ridge_solution(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    rows = (
        read_scale_features(data_dir)
        .query(f"{LABEL} > 0")
        .dropna(subset=list(NUMERIC_FEATURES))
    )
    x = rows[list(NUMERIC_FEATURES)].to_numpy(float)
    y = np.log(rows[LABEL].to_numpy(float))
    z = (x - x.mean(axis=0)) / np.where(np.ptp(x, axis=0) > 0, x.std(axis=0), np.inf)
    coefficients = np.linalg.solve(
        z.T @ z / len(z) + 0.01 * np.eye(z.shape[1]), z.T @ y / len(z)
    )
    expected = {**dict(zip(NUMERIC_FEATURES, coefficients)), "intercept": y.mean()}
    assert dict(
        sorted_tuples(scale.scale_driver_regression(spark, data_dir))
    ) == pytest.approx(expected, abs=1e-10)


def test_feature_attributions_identify_drivers_and_sum_to_prediction(spark, tmp_path):
    rng = np.random.default_rng(5)
    items = [
        {
            "item_id": str(i),
            "door_count": int(doors),
            "brand": "AB"[i % 2],
            "msrp": rng.uniform(10, 90),
        }
        for i, doors in enumerate(rng.integers(5, 900, size=200))
    ]
    for item in items:
        item[LABEL] = item["door_count"] * (30 if item["brand"] == "A" else 20)
    new_items = [
        {"item_id": "wide", "door_count": 850, "brand": "B"},
        {"item_id": "blank"},
    ]
    rows = scale.explain_scale_predictions(
        spark, write_input_tables(tmp_path, scale_features=items + new_items)
    ).toPandas()

    assert rows[rows.scope == "overall"].sort_values(
        "importance_rank"
    ).feature.tolist()[:2] == ["door_count", "brand"]
    attributions = rows[rows.scope == "item"]
    assert len(attributions) == 2 * 21
    expected_baseline = np.exp(np.log([item[LABEL] for item in items]).mean())
    assert attributions.baseline_units.tolist() == pytest.approx(
        [expected_baseline] * 42
    )
    wide_item = attributions[attributions.item_id == "wide"].set_index("feature")
    assert wide_item.log_effect["door_count"] > 0 > wide_item.log_effect["brand"]
    assert wide_item.baseline_units.iloc[0] * np.exp(
        wide_item.log_effect.sum()
    ) == pytest.approx(850 * 20, rel=0.05)


@pytest.mark.parametrize("tables", ["large_dir", "awkward_dir"])
def test_forecast_equals_analog_shape_times_predicted_scale(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    features = read_scale_features(data_dir)
    forecast = forecasts.forecast_new_products(spark, data_dir).toPandas()
    new_product_ids = {
        row["new_product_id"] for row in read_input_rows(data_dir, "new_products")
    } & set(features.index)
    shapes = sorted_tuples(run_sql(STATEMENTS["date_aligned_signatures"], data_dir))
    assert forecast.set_index(
        ["new_product_id", "normalized_month"]
    ).shape_share.to_dict() == pytest.approx(
        {
            (product, month): share
            for product, month, share, *_ in shapes
            if product in new_product_ids
        }
    )
    assert np.allclose(
        forecast.monthly_units_p50, forecast.scale_units * forecast.shape_share
    )
    scales = forecast.groupby("new_product_id").scale_units
    assert (scales.nunique() == 1).all() and forecast.scale_units.between(0, 1e9).all()
    if tables == "large_dir":
        assert scales.first().mean() == pytest.approx(features[LABEL].mean(), rel=0.15)
        assert (
            scales.first().rank().corr(features.door_count[scales.first().index].rank())
            > 0.3
        )


def test_forecast_uses_saved_model(spark, awkward_dir, tmp_path):
    predicted = dict(
        sorted_tuples(
            scale.train_scale_model(spark, awkward_dir, tmp_path),
            "item_id",
            "predicted_units",
        )
    )
    forecast_df = forecasts.forecast_new_products(
        spark, awkward_dir, model_dir=tmp_path
    )
    scales = dict(sorted_tuples(forecast_df, "new_product_id", "scale_units"))
    assert scales and scales == pytest.approx(
        {product: predicted[product] for product in scales}
    )


def test_monthly_ranges_contain_median_forecast(spark, sample_dir):
    monthly_ranges = forecasts.forecast_monthly_ranges(spark, sample_dir).toPandas()
    assert monthly_ranges.eval(
        "0 <= monthly_units_p10 <= monthly_units_p50 <= monthly_units_p90"
    ).all()
    point_forecast = forecasts.forecast_new_products(spark, sample_dir).toPandas()
    joined = monthly_ranges.merge(
        point_forecast, "outer", list(monthly_ranges.columns[:3])
    )
    assert len(joined) == len(monthly_ranges)
    assert joined.monthly_units_p50_x.sum() == pytest.approx(
        joined.monthly_units_p50_y.sum(), rel=0.05
    )


def test_monthly_ranges_are_calibrated_on_holdout_sales(spark, large_dir):
    monthly_ranges = forecasts.forecast_monthly_ranges(spark, large_dir).toPandas()
    sales = (
        run_sql(STATEMENTS["build_actuals_from_launch"], large_dir)
        .to_pandas()
        .dropna(subset="units_actual_month")
    )
    joined = monthly_ranges.merge(
        sales,
        left_on=["new_product_id", "normalized_month"],
        right_on=["item_id", "months_since_launch"],
    )
    in_range = joined.units_actual_month.between(
        joined.monthly_units_p10, joined.monthly_units_p90
    )
    assert len(joined) > 1000
    assert 0.7 < in_range.mean() < 0.9
    assert 0.7 < in_range[joined.normalized_month == 0].mean() < 0.9


def test_model_learns_every_brand_at_high_cardinality(spark, tmp_path):
    units_by_brand = {
        f"brand {i}": 1000 if i % 2 else 10
        for i in range(scale_model.FREQUENT_LEVELS + 300)
    }
    items = [
        {"item_id": f"{brand}/1", "brand": brand, LABEL: label}
        for brand, label in units_by_brand.items()
    ]
    data_dir = write_input_tables(
        tmp_path,
        scale_features=[
            *items,
            *({"item_id": brand, "brand": brand} for brand in units_by_brand),
        ],
    )
    predictions_df = scale.train_scale_model(spark, data_dir).where(
        "data_split = 'score'"
    )
    assert dict(
        sorted_tuples(predictions_df, "item_id", "predicted_units")
    ) == pytest.approx(units_by_brand, rel=0.1)


def test_scale_jobs_handle_many_rare_categorical_levels(spark, sample_dir, monkeypatch):
    monkeypatch.setattr(scale_model, "FREQUENT_LEVELS", 60)
    items = (
        scale.scale_quantile_model(spark, sample_dir)
        .toPandas()
        .join(read_scale_features(sample_dir), "item_id")
    )
    holdout, train = (
        items[items.data_split == split] for split in ("holdout", "train")
    )
    assert relative_error(holdout.units_p50, holdout[LABEL], train[LABEL]) < 0.5
    attributions = (
        scale.explain_scale_predictions(spark, sample_dir)
        .where("scope = 'item'")
        .toPandas()
    )
    assert attributions.baseline_units.min() == pytest.approx(
        attributions.baseline_units.max()
    )
