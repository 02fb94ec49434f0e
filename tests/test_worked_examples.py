"""Test jobs on small inputs against hand-calculated results."""

from datetime import date, datetime, timedelta
from itertools import accumulate

import pytest

from debutcast.jobs import JOBS
from tests.helpers import write_input_tables, launch, make_match, sorted_tuples


@pytest.fixture
def run(spark, tmp_path):
    """Provide a function that runs a job on the given tables and returns sorted rows wrapped in ``pytest.approx``."""

    def run_job(job, *columns, **tables):
        return [
            pytest.approx(row)
            for row in sorted_tuples(
                JOBS[job](spark, write_input_tables(tmp_path, **tables)), *columns
            )
        ]

    return run_job


def forecast(item_id, monthly_units, item_type="HIST", first_month=1):
    months = (date(2025, month, 1) for month in range(first_month, 13))
    base_row = {"item_id": item_id, "item_type": item_type}
    return [
        {**base_row, "month_start": month, "monthly_units_p50": units}
        for month, units in zip(months, monthly_units)
    ]


def reports(*rows):
    """Build door sales reports from (item, door, day, units) tuples with optional ``promo`` and ``out`` flags.

    A duplicate of the first report is appended to exercise deduplication.
    """
    records = [
        dict(
            zip(
                ("report_id", "item_id", "door_id", "week_date", "units"),
                (report_id, *row),
            )
        )
        | {"on_promo": "promo" in row, "out_of_stock": "out" in row}
        for report_id, row in enumerate(rows)
    ]
    return [*records, records[0]]


def week(offset):
    """Return the Monday ``offset`` weeks after the start of fiscal year 2025."""
    return date(2025, 2, 3) + timedelta(weeks=offset)


def test_monthly_accuracy(run):
    # A is restated to 100, so the (forecast, actual) pairs are (110, 100), (30, 50) and (6, 0).
    restated = launch("A", 2025, 1, [100], loaded_at=datetime(2025, 6, 1))
    assert run(
        "monthly_forecast_accuracy",
        product_catalog=[{"product_id": "A", "category": "Shoes"}],
        monthly_actuals=[
            *launch("A", 2025, 1, [1, 50, None]),
            *restated,
            *launch("B", 2025, 1, [0, 9]),
        ],
        monthly_forecasts=[
            *2 * forecast("A", [110, 30, 7]),
            *forecast("B", [6]),
            *forecast("B", [1], "NEW", 2),
        ],
    ) == [
        (False, None, 1, None, None, 6, 6, None, 3),
        (False, "Shoes", 2, 30 / 150, -10 / 150, 15, 250**0.5, 0.25, 7.5),
        (True, None, 3, 36 / 150, -4 / 150, 12, (536 / 3) ** 0.5, 0.25, 6),
    ]


def test_period_accuracy_groups_by_forecast_fiscal_period(run):
    base_row = {"item_id": "A", "item_type": "HIST"}
    assert run(
        "period_forecast_accuracy",
        period_actuals=[
            *2
            * [
                {
                    "item_id": "A",
                    "fiscal_period": 9,
                    "period_start": week(0),
                    "units_actual_period": 40,
                }
            ],
            {"item_id": "A", "period_start": week(4), "units_actual_period": -10},
        ],
        period_forecasts=[
            {
                **base_row,
                "fiscal_period": 1,
                "period_start": week(0),
                "period_units_p50": 43,
            },
            {
                **base_row,
                "fiscal_period": 2,
                "period_start": week(4),
                "period_units_p50": -6,
            },
        ],
    ) == [
        (False, 1, 1, 0.075, 0.075, 3, 3, 0.075, 1.5),
        (False, 2, 1, 0.4, -0.4, 4, 4, None, 2),
        (True, None, 2, 7 / 50, 7 / 30, 3.5, 12.5**0.5, 0.075, 1.75),
    ]


def test_tied_six_month_errors_have_same_rank(run):
    labels = {"over": 40, "under": 80, "close": 59, "short": 10, "unsold": 0}
    assert run(
        "six_month_total_accuracy",
        scale_features=[
            {"item_id": item, "units_actual_6m_target": label}
            for item, label in labels.items()
        ],
        monthly_forecasts=[
            row
            for item in labels
            for row in forecast(item, [10] * (5 if item == "short" else 7))
        ],
    ) == [
        ("close", 60, 59, 60 / 59, 4),
        ("over", 60, 40, 1.5, 2),
        ("under", 60, 80, 0.75, 2),
        ("unsold", 60, 0, None, 1),
    ]


def test_errors_by_age_promotion_and_stockout(run):
    assert run(
        "accuracy_by_promo_and_stockout",
        monthly_actuals=[
            *launch("A", 2025, 1, [None, 30], promo_weeks=2),
            *launch("B", 2025, 1, [5, 10], promo_weeks=1, oos_weeks=0),
            *launch("C", 2025, 2, [4], oos_weeks=3),
        ],
        monthly_forecasts=[row for item in "ABC" for row in forecast(item, [10, 20])],
    ) == [
        (0, False, True, 1, 4, 4),
        (0, True, False, 1, 1, 1),
        (1, True, False, 2, 0.5, 0),
    ]


def test_promo_lift_baseline_uses_non_promo_weeks_of_same_door(run):
    sales = reports(
        ("A", 1, week(0), 4),
        ("A", 1, week(1), 6),
        ("A", 1, week(2), 9, "promo"),
        ("A", 1, week(2) + timedelta(days=6), 3),
        ("A", 1, week(3), 13, "promo"),
        ("A", 1, week(4), 1, "promo", "out"),
        ("A", 2, week(2), 99, "promo"),
    )
    catalog = [{"product_id": "A", "category": "Shoes", "subcategory": "Boots"}]
    assert run("promo_lift", weekly_door_sales=sales, product_catalog=catalog) == [
        ("Shoes", "Boots", 2, 25, 10, 2.5)
    ]


def test_stockout_lost_units_equal_shortfall_from_door_baseline(run):
    sales = reports(
        ("A", 1, week(0), 10),
        ("A", 1, week(1), None),
        ("A", 1, week(2), 2, "out"),
        ("A", 1, week(3), 8, "out"),
        ("A", 2, week(0), 1, "out"),
    )
    assert run("stockout_lost_units", weekly_door_sales=sales) == [
        ("A", 5, 3, 21, 10, 3)
    ]


# Sunday 2 March falls in a week that starts in February, and Monday 31 March starts fiscal period 3.
ROLLUP_INPUT = reports(
    ("A", 1, date(2025, 2, 19), 5, "promo"),
    ("A", 2, date(2025, 2, 17), 7, "promo"),
    ("A", 1, date(2025, 3, 2), -1, "out"),
    ("A", 1, date(2025, 3, 3), 20),
    ("A", 1, date(2025, 4, 2), 300, "promo"),
    ("A", 1, None, 4000),
)


def test_weeks_are_assigned_to_months_by_start_date(run):
    assert run("weekly_to_monthly_actuals", weekly_door_sales=ROLLUP_INPUT) == [
        ("A", None, date(2025, 2, 1), 11, 1, 1),
        ("A", None, date(2025, 3, 1), 320, 1, 0),
    ]


def test_first_period_starts_in_launch_week(run):
    assert run("weekly_to_period_actuals", weekly_door_sales=ROLLUP_INPUT) == [
        ("A", 2025, 1, date(2025, 2, 17), 11, 1, 1),
        ("A", 2025, 2, date(2025, 3, 3), 20, 0, 0),
        ("A", 2025, 3, date(2025, 3, 31), 300, 1, 0),
    ]


def test_change_feed_orders_by_edit_time_and_skips_noop_edits(run):
    def make_edit(edit_id, day, title):
        row = {
            "edit_id": edit_id,
            "edited_at": datetime(2026, 5, day),
            "is_delete": title is None,
        }
        return {**row, "product_id": "P", "title": title}

    edits = [
        make_edit(5, 1, "b"),
        make_edit(5, 1, "b"),
        make_edit(1, 2, "b"),
        make_edit(2, 3, None),
        make_edit(3, 3, None),
        make_edit(4, 3, "c"),
    ]
    catalog = [{"product_id": "P", "title": "a"}]
    columns = ("edit_id", "change_type", "title")
    assert run(
        "catalog_change_feed", *columns, product_catalog=catalog, catalog_edits=edits
    ) == [
        (2, "delete", "b"),
        (4, "insert", "c"),
        (5, "update_postimage", "b"),
        (5, "update_preimage", "a"),
    ]


def test_monthly_and_fiscal_rollups_of_weekly_forecast_reconcile(spark, tmp_path):
    data_dir = write_input_tables(
        tmp_path,
        weekly_door_sales=reports(*(("A", 1, week(offset), 3) for offset in range(26))),
        scale_features=[{"item_id": "A", "units_actual_6m_target": 260}],
        analog_matches=[make_match("N", "A", 0.5)],
        new_products=[
            {"new_product_id": "N", "planned_launch_date": date(2025, 2, 19)}
        ],
    )
    months = sorted_tuples(
        JOBS["weekly_forecast_by_month"](spark, data_dir),
        "last_week",
        "monthly_units_p50",
        "month_start",
    )
    periods = sorted_tuples(
        JOBS["weekly_forecast_by_period"](spark, data_dir),
        "last_week",
        "period_units_p50",
        "period_start",
    )
    assert [row[1] for row in months] == pytest.approx([20, 50, 40, 40, 50, 40, 20])
    assert [row[1] for row in periods] == pytest.approx([20, 40, 50, 40, 40, 50, 20])
    assert (months[0][2], periods[0][2], periods[1][2]) == (
        date(2025, 2, 1),
        date(2025, 2, 17),
        date(2025, 3, 3),
    )

    cumulative_by_month, cumulative_by_period = (
        dict(zip(end_weeks, accumulate(units)))
        for end_weeks, units, _ in (zip(*months), zip(*periods))
    )
    common_end_weeks = cumulative_by_month.keys() & cumulative_by_period.keys()
    assert len(common_end_weeks) == 5 and all(
        cumulative_by_month[end_week] == pytest.approx(cumulative_by_period[end_week])
        for end_week in common_end_weeks
    )


def test_monthly_forecast_is_allocated_to_periods_by_week_start(run):
    assert run(
        "monthly_forecast_to_periods",
        monthly_forecasts=2 * forecast("A", [50, 80], first_month=3),
    ) == [
        ("A", "HIST", date(2025, 3, 3), 2, 4, 40),
        ("A", "HIST", date(2025, 3, 31), 3, 5, 90),
    ]


def test_rollup_totals_reconcile_across_levels(run):
    assert run(
        "forecast_rollup",
        *("rollup_level", "subcategory", "item_count", "total_units", "new_units"),
        product_catalog=[
            {"product_id": "A", "category": "Shoes", "subcategory": "Boots"}
        ],
        new_products=[
            {"new_product_id": "N", "category": "Shoes", "subcategory": "Clogs"}
        ],
        monthly_forecasts=[*2 * forecast("A", [30]), *forecast("N", [12], "NEW")],
    ) == [
        ("category", None, 2, 42, 12),
        ("subcategory", "Boots", 1, 30, 0),
        ("subcategory", "Clogs", 1, 12, 12),
        ("total", None, 2, 42, 12),
    ]


# Analog A has three times the blend weight of B; C has zero weight.
BLEND_INPUT = {
    "new_products": [{"new_product_id": "N"}],
    "analog_matches": [
        make_match("N", "A", 0.6),
        make_match("N", "B", 0.2),
        make_match("N", "C", 0.0),
    ],
    "monthly_actuals": [
        *launch("A", 2025, 1, [50, 10, 10, 10, 10, 10]),
        *launch("B", 2024, 11, [20, 100, 20, 20, 20, 20]),
        *launch("C", 2025, 1, [7] * 6),
        *launch("N", 2026, 3, [80, 40]),
    ],
    "scale_features": [
        {"item_id": "A", "units_actual_6m_target": 100, "door_count": 10},
        {"item_id": "B", "units_actual_6m_target": 200, "door_count": 100},
        {"item_id": "N", "door_count": 50},
    ],
}


def test_reforecast_updates_six_month_units_from_early_actuals(run):
    assert run("in_season_reforecast", **BLEND_INPUT) == [
        ("N", 2, 120, 0.4 + 0.2, 125, 200)
    ]


def test_median_of_two_analogs_equals_unweighted_mean(run):
    first_row, second_row, *_ = run("median_analog_forecast", **BLEND_INPUT)
    assert (first_row, second_row) == (
        ("N", 0, None, 35, 20, 50, 2),
        ("N", 1, None, 55, 10, 100, 2),
    )


def test_analog_scale_is_adjusted_for_door_count(run):
    assert run("analog_weighted_scale", **BLEND_INPUT) == [
        ("N", 2, 125, 50 * (0.75 * 10 + 0.25 * 2))
    ]


def test_blend_ratios_per_product_and_overall(run):
    matches = [
        make_match("N", "A", 0.6),
        make_match("N", "B", 0.2),
        make_match("M", "A", 0.2),
        make_match("Z", "A", 0.0),
    ]
    assert run("blend_ratios_from_scores", analog_matches=matches) == [
        ("M", "A", 0.2, 100, 0.2),
        ("N", "A", 0.6, 75, 0.6),
        ("N", "B", 0.2, 25, 0.2),
        ("Z", "A", 0, None, 0),
    ]
