from datetime import datetime

import pytest

from debutcast.__main__ import main
from debutcast.plans import end_to_end
from debutcast.plans.end_to_end import forecast_end_to_end_resumable
from debutcast.sources.warehouse import Warehouse
from tests.awkward_tables import generate_edge_case_tables
from tests.helpers import (
    STATEMENTS,
    assert_same_rows,
    write_input_tables,
    launch,
    run_sql,
    sorted_tuples,
)

STAGES = (
    "lookup_blend_ratios",
    "match_checks",
    "analog_signatures",
    "new_product_forecasts",
)


def count_writes_per_stage(warehouse):
    return [len(warehouse.table(stage).versions()) for stage in STAGES]


def test_interrupted_run_resumes_and_ignores_partial_write(
    spark, awkward_dir, tmp_path, monkeypatch
):
    def simulate_crash(*_):
        raise OSError("power cut")

    outputs = Warehouse(spark, tmp_path)
    with monkeypatch.context() as patch, pytest.raises(OSError, match="power cut"):
        patch.setattr(end_to_end, "monthly_forecast", simulate_crash)
        forecast_end_to_end_resumable(spark, awkward_dir, outputs.root)
    # Simulate partial output left by an interrupted write.
    partial_write_dir = (
        tmp_path
        / "new_product_forecasts"
        / f"v000001-full-{outputs.table('analog_signatures').label()}"
    )
    partial_write_dir.mkdir(parents=True)
    (partial_write_dir / "part-00000.parquet").write_bytes(b"PAR1")
    assert count_writes_per_stage(outputs) == [1, 1, 1, 0]

    resumed_df = forecast_end_to_end_resumable(spark, awkward_dir, outputs.root)
    assert_same_rows(
        resumed_df, run_sql(STATEMENTS["forecast_end_to_end_resumable"], awkward_dir)
    )
    assert count_writes_per_stage(outputs) == [1, 1, 1, 1]


def test_only_stages_with_changed_inputs_are_recomputed(spark, tmp_path):
    data_dir = write_input_tables(tmp_path / "in", **generate_edge_case_tables(seed=3))
    outputs = Warehouse(spark, tmp_path / "out")
    forecast_end_to_end_resumable(spark, data_dir, outputs.root)

    write_input_tables(
        tmp_path / "in",
        monthly_actuals=launch("S0", 2020, 1, [5] * 6, loaded_at=datetime(2026, 9, 1)),
    )
    rerun_df = forecast_end_to_end_resumable(spark, data_dir, outputs.root)
    assert_same_rows(
        rerun_df, run_sql(STATEMENTS["forecast_end_to_end_resumable"], data_dir)
    )
    assert count_writes_per_stage(outputs) == [1, 1, 2, 2]

    forecast_end_to_end_resumable(spark, data_dir, outputs.root, matches=2)
    assert count_writes_per_stage(outputs) == [2, 2, 3, 3]


@pytest.fixture
def tables(spark, tmp_path):
    """Load CSV files into tables through the CLI and return the warehouse directory."""
    csv_by_table = {
        "product_catalog": "product_id,description\nP1,warm wool sock\nP2,light rain shell\n",
        "new_products": "new_product_id,description,planned_launch_date\nN1,wool sock,2026-03-09\n",
        "scale_features": "item_id,launch_abs_week,units_actual_6m_target\nP1,2,210\nN1,11,\n",
        "monthly_actuals": "item_id,month_start,units_actual_month\n"
        + "".join(f"P1,2025-0{month}-01,{10 * month}\n" for month in range(1, 7)),
    }
    warehouse_dir = str(tmp_path / "tables")
    for table, text in csv_by_table.items():
        (tmp_path / f"{table}.csv").write_text(text)
        main(
            [
                "load_csv_files",
                str(tmp_path / f"{table}.csv"),
                "--table",
                table,
                "--out-dir",
                warehouse_dir,
                "--show",
                "0",
            ]
        )
    return warehouse_dir


def test_individual_jobs_read_upstream_outputs(spark, tables):
    jobs = (
        "embed_products",
        "create_blend_ratios",
        "generate_shape_signatures",
        "forecast_new_products",
    )
    for job in jobs:
        main([job, tables, "--out-dir", tables, "--show", "0"])
    warehouse = Warehouse(spark, tables)
    shares = sorted_tuples(
        warehouse.read("product_shape_signatures"),
        "normalized_month",
        "blended_pct_of_6m_normalized",
    )
    assert dict(shares) == pytest.approx({age: (age + 1) / 21 for age in range(6)})
    units = sorted_tuples(
        warehouse.read("new_product_forecasts"), "normalized_month", "monthly_units_p50"
    )
    assert dict(units) == pytest.approx({age: (age + 1) * 10 for age in range(6)})


def test_cli_builds_forecast_from_csv_files(spark, tables, capsys):
    main(
        [
            "forecast_from_descriptions",
            tables,
            "--out-dir",
            tables,
            "--matches",
            "1",
            "--save-as",
            "launch_plan",
        ]
    )

    assert "2026-08-01" in capsys.readouterr().out
    units = [
        units
        for _, units in sorted_tuples(
            spark.table("launch_plan"), "month_start", "monthly_units_p50"
        )
    ]
    assert units == pytest.approx([10, 20, 30, 40, 50, 60])
