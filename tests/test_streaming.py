"""Test that streaming jobs match batch results regardless of input order, batching, replays or interruptions."""

from datetime import datetime

import pytest
from pyspark.errors import StreamingQueryException

from debutcast.jobs import JOBS
from debutcast.sources.schemas import file_schema
from debutcast.sources.tables import Table
from debutcast.sources.warehouse import Warehouse
from debutcast.streaming.sales import (
    stream_forecast_tracking,
    stream_load_actuals_files,
)
from tests.awkward_tables import generate_edge_case_tables
from tests.helpers import (
    STATEMENTS,
    assert_same_rows,
    write_input_tables,
    launch,
    run_sql,
    sorted_tuples,
)

STREAM_SOURCES = {
    "stream_monthly_units": "weekly_door_sales",
    "stream_catalog_index_sync": "catalog_edits",
    "stream_new_product_matches": "new_products",
    "stream_forecast_tracking": "monthly_actuals",
    "stream_load_actuals_files": "csv_records",
}


def split_static_tables_and_batches(source_table, num_batches):
    tables = generate_edge_case_tables(seed=2)
    rows = tables.pop(source_table)
    return tables, [
        {source_table: rows[offset::num_batches]} for offset in range(num_batches)
    ]


@pytest.mark.parametrize("job", STREAM_SOURCES)
def test_restarted_stream_processes_new_files(spark, tmp_path, job):
    static_tables, batches = split_static_tables_and_batches(STREAM_SOURCES[job], 3)
    data_dir = write_input_tables(tmp_path / "in", **static_tables, **batches[0])
    assert_same_rows(
        JOBS[job](spark, data_dir, tmp_path / "out"), run_sql(STATEMENTS[job], data_dir)
    )

    for batch in batches[1:]:
        write_input_tables(tmp_path / "in", **batch)
    expected = run_sql(STATEMENTS[job], data_dir)
    assert_same_rows(
        JOBS[job](spark, data_dir, tmp_path / "out", files_per_batch=1), expected
    )

    output_files = set((tmp_path / "out").rglob("part-*"))
    assert_same_rows(JOBS[job](spark, data_dir, tmp_path / "out"), expected)
    assert set((tmp_path / "out").rglob("part-*")) == output_files


@pytest.mark.parametrize("job", list(STREAM_SOURCES)[:4])
def test_batch_replay_after_post_write_failure_is_idempotent(
    spark, tmp_path, monkeypatch, job
):
    static_tables, batches = split_static_tables_and_batches(STREAM_SOURCES[job], 2)
    data_dir = write_input_tables(tmp_path / "in", **static_tables, **batches[0])
    JOBS[job](spark, data_dir, tmp_path / "out")
    write_input_tables(tmp_path / "in", **batches[1])
    original_merge = Table.merge

    def merge_then_fail(*args, **kwargs):
        original_merge(*args, **kwargs)
        raise OSError("power cut")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(Table, "merge", merge_then_fail)
        JOBS[job](spark, data_dir, tmp_path / "out")
    assert_same_rows(
        JOBS[job](spark, data_dir, tmp_path / "out"), run_sql(STATEMENTS[job], data_dir)
    )


@pytest.mark.parametrize("job", STREAM_SOURCES)
def test_stream_without_input_files_returns_empty_table(
    spark, empty_dir, tmp_path, job
):
    data_dir = write_input_tables(tmp_path)
    (tmp_path / f"{STREAM_SOURCES[job]}.parquet" / "part-0000.parquet").unlink()
    assert_same_rows(JOBS[job](spark, data_dir), run_sql(STATEMENTS[job], empty_dir))


def test_stream_quarantines_rejected_records(spark, awkward_dir, tmp_path):
    stream_load_actuals_files(spark, awkward_dir, tmp_path)
    expected = run_sql(
        f"{STATEMENTS['quarantine_csv_records']} AND feed = 'monthly_actuals'",
        awkward_dir,
    )
    assert_same_rows(
        Warehouse(spark, tmp_path).read("landed_actuals_quarantine"), expected
    )


def test_restatement_updates_or_deletes_tracking_status(spark, tmp_path):
    def restate(units, day):
        write_input_tables(
            tmp_path / "in",
            monthly_actuals=launch(
                "A", 2025, 1, [units], loaded_at=datetime(2025, 2, day)
            ),
        )
        return sorted_tuples(
            stream_forecast_tracking(spark, data_dir, tmp_path / "out"),
            "tracking_status",
        )

    data_dir = write_input_tables(
        tmp_path / "in",
        monthly_forecasts=launch("A", 2025, 1, [None], monthly_units_p50=100.0),
    )
    assert restate(125, day=2) == [("on_plan",)]
    assert restate(126, day=3) == [("over",)]
    assert restate(10, day=1) == [("over",)]
    assert restate(None, day=4) == []


def test_raw_csv_files_are_ingested_exactly_once(spark, tmp_path):
    def write_and_ingest_csv(file_name, records):
        (tmp_path / "landing" / file_name).write_text(
            f"{','.join(file_schema('monthly_actuals').names)}\n{records}"
        )
        loaded_df = stream_load_actuals_files(
            spark, str(tmp_path), tmp_path / "out", csv_dir=tmp_path / "landing"
        )
        return sorted_tuples(loaded_df, "item_id", "title")

    (tmp_path / "landing").mkdir()
    # The malformed record is synthetic test data.
    assert write_and_ingest_csv(
        "1.csv", 'A,"two\nlines",2025-01-01,5,0,0\nB,t,soon,5,0,0\n'
    ) == [("A", "two\nlines")]
    assert write_and_ingest_csv("2.csv", "C,,2025-01-01,5,0,0\n" * 2) == [
        ("A", "two\nlines"),
        ("C", None),
        ("C", None),
    ]
    quarantine_df = Warehouse(spark, tmp_path / "out").read("landed_actuals_quarantine")
    assert sorted_tuples(quarantine_df, "file_name", "bad_column") == [
        ("1.csv", "month_start")
    ]


def test_stream_raises_on_missing_source_table(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="csv_records"):
        stream_load_actuals_files(spark, str(tmp_path))
