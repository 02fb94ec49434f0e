from datetime import datetime
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import dayofyear, raise_error

from debutcast.jobs import JOBS
from debutcast.operators.actuals import MONTH_KEY
from debutcast.operators.changes import apply_edits_to_catalog, merge_latest
from debutcast.plans.catalog import merge_catalog_edits
from debutcast.session import (
    CHECKPOINT_DIR_SETTING,
    materialize,
    materialize_all,
    scratch_scope,
    get_checkpoint_dir,
)
from debutcast.sources import tables
from debutcast.sources.schemas import SCHEMAS
from debutcast.sources.tables import Table
from debutcast.sources.warehouse import Warehouse
from tests.helpers import (
    STATEMENTS,
    assert_same_rows,
    write_input_tables,
    run_sql,
    sorted_tuples,
)


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path / "stock"), ["key"])


@pytest.fixture
def rows(spark):
    return lambda *pairs: spark.createDataFrame(list(pairs), "key string, value int")


def test_merge_upserts_and_deletes_by_key(spark, table, rows):
    table.overwrite(rows(("a", 1), ("a", 2), ("b", 3), ("c", 4), (None, 5)))
    table.merge(rows(("a", 6), ("d", 7), (None, 8)), touched=rows(("a", 0), ("b", 0)))
    table.merge(rows(("b", 9)), touched=rows(("d", 0)))
    expected = [(None, 8), ("a", 6), ("b", 9), ("c", 4)]
    assert sorted_tuples(table.read()) == expected
    assert sorted_tuples(Table(spark, table.path).read()) == expected


def test_failed_write_preserves_last_committed_version(table, rows):
    table.overwrite(rows(("a", 1)))
    failing_df = rows(("a", 2)).withColumn(
        "value", raise_error("out of luck").cast("int")
    )
    for write in (table.merge, table.overwrite):
        with pytest.raises(Exception, match="out of luck"):
            write(failing_df)
        assert sorted_tuples(table.read()) == [("a", 1)]
    table.merge(rows(("a", 3)))
    assert sorted_tuples(table.read()) == [("a", 3)]


def test_repeated_merges_are_compacted_into_full_version(table, rows, monkeypatch):
    monkeypatch.setattr(tables, "MERGES_BETWEEN_REWRITES", 2)
    for value in range(4):
        table.merge(rows(("same", value), (f"key{value}", value)))
    assert [version.is_full for version in table.versions()] == [
        True,
        False,
        False,
        True,
        False,
    ]
    assert sorted_tuples(table.read()) == [
        ("key0", 0),
        ("key1", 1),
        ("key2", 2),
        ("key3", 3),
        ("same", 3),
    ]


def test_small_merges_do_not_rewrite_large_table(spark, table, rows):
    table.overwrite(
        spark.range(200_000)
        .selectExpr("sha1(string(id)) AS key", "int(id) AS value")
        .union(rows(("gone", -1)))
    )
    table.merge(rows(), touched=rows(("gone", 0)))
    for value in range(1, 20):
        table.merge(rows(("same", -value), (f"key{value % 2}", -value)))
    assert [version.is_full for version in table.versions()].count(True) == 1
    assert (
        len({Path(file).parent for file in table.read().inputFiles()})
        <= 1 + tables.MERGES_BETWEEN_REWRITES
    )
    assert sorted_tuples(Table(spark, table.path).read().filter("value < 0")) == [
        ("key0", -18),
        ("key1", -19),
        ("same", -19),
    ]
    assert sorted_tuples(table.read(as_of=3).filter("value < 0")) == [
        ("key1", -1),
        ("same", -1),
    ]


def test_scratch_scope_deletes_only_its_own_files(spark, rows):
    outer_df = materialize(rows(("a", 1)))
    with scratch_scope(spark):
        inner_files = [
            file
            for df in materialize_all(outer_df, outer_df)
            for file in df.inputFiles()
        ]
    assert inner_files and not any(
        Path(file.removeprefix("file:")).exists() for file in inner_files
    )
    assert sorted_tuples(outer_df) == [("a", 1)]


def test_snapshot_is_isolated_from_later_overwrite(table, rows):
    snapshot_df = table.overwrite(rows(("a", 1)))
    table.overwrite(rows(("b", 2)))
    assert sorted_tuples(snapshot_df) == [("a", 1)]


def test_read_raises_on_missing_table(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="new_products"):
        Warehouse(spark, tmp_path).read("new_products")


def test_read_filters_by_key(table, rows):
    table.overwrite(rows(("a", 1), ("b", 2), ("c", 3)))
    table.merge(rows(("a", 4), ("d", 5)), touched=rows(("b", 0)))
    assert sorted_tuples(
        table.read(only=rows(("a", 0), ("b", 0), ("c", 0)).select("key"))
    ) == [("a", 4), ("c", 3)]


def test_jobs_read_database_tables(spark, awkward_dir):
    spark.sql("CREATE DATABASE retail")
    for name in SCHEMAS:
        spark.catalog.createTable(f"retail.{name}", f"{awkward_dir}/{name}.parquet")
    for job in ("forecast_end_to_end_resumable", "stream_forecast_tracking"):
        assert_same_rows(
            JOBS[job](spark, "database:retail"), run_sql(STATEMENTS[job], awkward_dir)
        )
    with pytest.raises(ValueError, match="needs a folder"):
        merge_catalog_edits(spark, awkward_dir, "database:retail")


def test_actuals_upsert_is_order_independent_and_idempotent(
    spark, awkward_dir, tmp_path
):
    actuals_df = Warehouse(spark, awkward_dir).read("monthly_actuals")
    target_table = Table(spark, str(tmp_path), MONTH_KEY)
    for batch in (2, 0, 1, 0):
        merge_latest(
            target_table,
            actuals_df.filter(dayofyear("loaded_at") % 3 == batch),
            ["loaded_at"],
        )
    assert_same_rows(
        target_table.read(), run_sql(STATEMENTS["upsert_monthly_actuals"], awkward_dir)
    )


def test_late_arriving_stale_edit_does_not_restore_deleted_product(spark, tmp_path):
    def make_edit(edit_id, day, is_delete):
        return {
            "edit_id": edit_id,
            "edited_at": datetime(2026, 5, day),
            "is_delete": is_delete,
            "product_id": "P",
        }

    data_dir = write_input_tables(
        tmp_path / "in",
        product_catalog=[{"product_id": "P"}],
        catalog_edits=[make_edit(1, 9, True)],
    )
    assert merge_catalog_edits(spark, data_dir, tmp_path / "out").isEmpty()
    late_dir = write_input_tables(
        tmp_path / "late", catalog_edits=[make_edit(2, 3, False)]
    )
    assert merge_catalog_edits(spark, late_dir, tmp_path / "out").isEmpty()


def test_edits_can_be_applied_without_writing_tables(spark, awkward_dir):
    inputs = Warehouse(spark, awkward_dir)
    edited_df = apply_edits_to_catalog(
        inputs.read("product_catalog"), inputs.read("catalog_edits")
    )
    assert_same_rows(edited_df, run_sql(STATEMENTS["merge_catalog_edits"], awkward_dir))


def test_outputs_default_to_checkpoint_dir(spark):
    assert Path(Warehouse(spark).root).parent == Path(
        spark.conf.get(CHECKPOINT_DIR_SETTING)
    )


def test_cluster_requires_explicit_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_SETTING):
        get_checkpoint_dir(cluster_session)
