"""Integration tests for chained jobs that share a warehouse directory, using default options and synthetic files."""

import re
from datetime import datetime

import pytest
from pyspark.sql import DataFrameWriter

from debutcast.jobs import JOBS
from debutcast.plans import refresh
from debutcast.plans.refresh import refresh_forecasts_after_changes
from debutcast.sources.schemas import file_schema
from debutcast.sources.warehouse import Warehouse
from tests.helpers import (
    STATEMENTS,
    assert_same_rows,
    write_input_tables,
    make_description_rows,
    launch,
    run_sql,
    sorted_tuples,
)

LATE = datetime(2026, 4, 1)


def edit(edit_id, product_id, description=None):
    timestamp = datetime(2026, 5, edit_id)
    row = {
        "edit_id": edit_id,
        "edited_at": timestamp,
        "received_at": timestamp,
        "is_delete": description is None,
    }
    return {**row, "product_id": product_id, "description": description}


def write_csv_folder(csv_dir, **feeds):
    for feed, rows in feeds.items():
        columns = file_schema(feed).names
        lines = [
            columns,
            *([str(row.get(column, "")) for column in columns] for row in rows),
        ]
        (csv_dir / feed).mkdir(parents=True)
        (csv_dir / feed / "delivery.csv").write_text(
            "".join(",".join(line) + "\n" for line in lines)
        )
    return str(csv_dir)


def test_end_to_end_ingest_merge_and_forecast(spark, tmp_path):
    csv_dir = write_csv_folder(
        tmp_path / "files",
        product_catalog=2
        * make_description_rows(
            "product_id", A="wool sock", B="rain shell", gone="warm wool sock"
        ),
        new_products=2
        * [
            {
                "new_product_id": "N",
                "description": "warm wool sock",
                "planned_launch_date": "2026-09-07",
            }
        ],
        monthly_actuals=[
            *launch("A", 2025, 1, [10] * 6),
            *launch("B", 2025, 2, [60] * 6),
            *launch("gone", 2025, 1, [9] * 6),
        ],
        scale_features=2
        * [{"item_id": "A", "units_actual_6m_target": 90}, {"item_id": "N"}],
    )
    warehouse_dir = str(tmp_path / "tables")
    changes_dir = write_input_tables(
        tmp_path / "changes",
        monthly_actuals=launch("A", 2025, 1, [40], loaded_at=LATE),
        catalog_edits=[edit(1, "gone"), edit(2, "B", "sock")],
    )

    def run_job(job, data_dir=warehouse_dir):
        return JOBS[job](spark, data_dir, warehouse_dir)

    run_job("load_csv_folder", csv_dir)
    assert JOBS["upsert_monthly_actuals"](spark, warehouse_dir).count() == 18
    assert run_job("upsert_monthly_actuals", changes_dir).count() == 18
    run_job("merge_catalog_edits", changes_dir)
    run_job("embed_products")
    ratios = sorted_tuples(
        run_job("create_blend_ratios"), "matched_product_id", "blend_ratio"
    )
    assert ratios == [("A", pytest.approx(200 / 3)), ("B", pytest.approx(100 / 3))]

    # A has monthly units 40, 10, ... (total 90) and weight 2/3. B has 60, 60, ... (total 360) and weight 1/3.
    expected_shares = [19 / 54] + [7 / 54] * 5
    signature = sorted_tuples(
        run_job("refresh_signatures_incrementally"), "normalized_month", "shape_share"
    )
    assert [share for _, share in signature] == pytest.approx(expected_shares)
    for job, scale in [
        ("forecast_end_to_end_resumable", 180),
        ("forecast_new_products", 90),
    ]:
        forecast = sorted_tuples(run_job(job), "normalized_month", "monthly_units_p50")
        assert [units for _, units in forecast] == pytest.approx(
            [scale * share for share in expected_shares]
        )


def test_warehouse_reads_most_recently_written_table(spark, tmp_path):
    data_dir = write_input_tables(
        tmp_path,
        product_catalog=[{"product_id": "old"}],
        catalog_edits=[edit(1, "added", "sock")],
    )
    warehouse = Warehouse(spark, data_dir)
    initial_fingerprint = warehouse.fingerprint(["product_catalog"])
    JOBS["merge_catalog_edits"](spark, data_dir, data_dir)
    assert sorted_tuples(warehouse.read("product_catalog"), "product_id") == [
        ("added",),
        ("old",),
    ]
    assert warehouse.fingerprint(["product_catalog"]) != initial_fingerprint
    write_input_tables(tmp_path, product_catalog=[{"product_id": "delivered"}])
    assert sorted_tuples(warehouse.read("product_catalog"), "product_id") == [
        ("delivered",),
        ("old",),
    ]


def test_saved_encoder_embeds_later_products_in_same_vector_space(spark, tmp_path):
    first_dir = write_input_tables(
        tmp_path / "first",
        product_catalog=make_description_rows(
            "product_id", A="wool sock", B="rain shell"
        ),
    )
    later_dir = write_input_tables(
        tmp_path / "later",
        new_products=make_description_rows("new_product_id", N="Wool sock"),
    )
    vectors = dict(
        sorted_tuples(JOBS["embed_products"](spark, first_dir, str(tmp_path / "out")))
    )
    assert sorted_tuples(
        JOBS["embed_products"](spark, later_dir, encoder_dir=str(tmp_path / "out"))
    ) == [("N", vectors["A"])]


@pytest.fixture
def three_lines(tmp_path):
    """Write a new sock, boot and hat with one analog each, plus a hat analog delete and restated boot actuals."""
    product_lines = ["sock", "boot", "hat"]
    embeddings = {
        line: [float(axis == i) for axis in range(32)]
        for i, line in enumerate(product_lines)
    }
    return write_input_tables(
        tmp_path / "in",
        new_products=[
            {"new_product_id": f"new {line}", "description": line}
            for line in product_lines
        ],
        product_catalog=[
            {"product_id": f"old {line}", "description": line} for line in product_lines
        ],
        product_embeddings=[
            {"product_id": f"{prefix} {line}", "embedding": embeddings[line]}
            for prefix in ("new", "old", "a")
            for line in product_lines
        ],
        monthly_actuals=[
            *(
                row
                for line in product_lines
                for row in launch(f"old {line}", 2025, 1, [10] * 6)
            ),
            *launch("old boot", 2025, 1, [30], loaded_at=LATE),
            *launch("a sock", 2025, 1, [70] * 6),
        ],
        catalog_edits=[edit(1, "old hat")],
    )


def first_month_changes(changes_df):
    return [
        pytest.approx(row)
        for row in sorted_tuples(
            changes_df.filter("normalized_month = 0").drop("normalized_month")
        )
    ]


def test_refresh_is_incremental_and_idempotent(spark, three_lines, tmp_path):
    outputs = Warehouse(spark, tmp_path / "out")
    expected = [
        ("new boot", 10, 30, False),
        ("new hat", 10, None, True),
        ("new sock", 10, 10, False),
    ]
    for _ in range(2):
        assert (
            first_month_changes(
                refresh_forecasts_after_changes(
                    spark, three_lines, outputs.root, matches=1
                )
            )
            == expected
        )
        for name, affected_ids in {
            "matches": {"new hat"},
            "signatures": {"new boot", "new hat"},
        }.items():
            _, merge_version = outputs.table(f"refreshed_{name}").versions()
            assert {
                row.query_product_id
                for row in spark.read.parquet(merge_version.path).collect()
            } == affected_ids
    assert set(
        sorted_tuples(outputs.read("refreshed_signatures"), "query_product_id")
    ) == {("new boot",), ("new sock",)}

    write_input_tables(tmp_path / "in", catalog_edits=[edit(2, "a sock", "sock")])
    changes_df = refresh_forecasts_after_changes(
        spark, three_lines, outputs.root, matches=1
    )
    assert first_month_changes(changes_df) == [
        ("new boot", 30, 30, False),
        ("new sock", 10, 70, True),
    ]


def test_refresh_resumes_after_partial_failure(
    spark, three_lines, tmp_path, monkeypatch
):
    def inject_failure(*_):
        raise OSError("power cut")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="power cut"):
        patch.setattr(refresh._StoredPlan, "_reforecast", inject_failure)
        refresh_forecasts_after_changes(spark, three_lines, str(tmp_path / "out"))
    resumed_df = refresh_forecasts_after_changes(
        spark, three_lines, str(tmp_path / "out")
    )
    assert_same_rows(
        resumed_df, run_sql(STATEMENTS["refresh_forecasts_after_changes"], three_lines)
    )


def test_initial_refresh_avoids_redundant_scans(
    spark, three_lines, configure, monkeypatch, capsys
):
    configure({"spark.sql.maxMetadataStringLength": "2000"})
    write_parquet = DataFrameWriter.parquet

    def explain_and_write(writer, *args, **kwargs):
        writer._df.explain()
        write_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    refresh_forecasts_after_changes(spark, three_lines, matches=1)
    scanned_paths = re.findall(
        r"InMemoryFileIndex\(\d+ paths\)\[([^,\]]+)", capsys.readouterr().out
    )
    expected_scans = {
        "product_embeddings.parquet": 4,
        "monthly_actuals.parquet": 2,
        "applied_loads/v000001-full": 0,
    }
    assert {
        table: sum(path.endswith(table) for path in scanned_paths)
        for table in expected_scans
    } == expected_scans


def test_initial_refresh_ignores_duplicate_and_superseded_loads(
    spark, three_lines, tmp_path
):
    outputs = Warehouse(spark, tmp_path / "out")
    latest_rows = launch("old boot", 2025, 1, [50], loaded_at=datetime(2026, 6, 1))
    JOBS["upsert_monthly_actuals"](
        spark,
        write_input_tables(tmp_path / "other", monthly_actuals=latest_rows),
        outputs.root,
        batches=1,
    )
    rows_with_nulls = [
        *launch("old sock", 2025, 1, [99], loaded_at=None),
        *launch(None, 2025, 1, [None], loaded_at=LATE),
    ]
    write_input_tables(
        tmp_path / "in",
        monthly_actuals=2 * launch("old sock", 2025, 1, [20], loaded_at=LATE)
        + rows_with_nulls,
    )

    changes_df = refresh_forecasts_after_changes(
        spark, three_lines, outputs.root, matches=1
    )
    expected = [
        ("new boot", 50, 50, False),
        ("new hat", 10, None, True),
        ("new sock", 10, 20, False),
    ]
    assert first_month_changes(changes_df) == expected
    _, merge_version = outputs.table("refreshed_signatures").versions()
    assert set(
        sorted_tuples(spark.read.parquet(merge_version.path), "query_product_id")
    ) == {("new hat",), ("new sock",)}
