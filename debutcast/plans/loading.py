"""Jobs that ingest source feeds into tables and audit them."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, when

from debutcast.operators import audits
from debutcast.operators.actuals import MONTH_KEY, loaded_since
from debutcast.operators.changes import (
    get_latest_records,
    merge_latest,
    diff_snapshots,
    split_into_time_batches,
)
from debutcast.session import list_files, materialize, scratch_scope, run_concurrently
from debutcast.sources.csv_files import validate_csv_files, list_file_names
from debutcast.sources.csv_records import (
    FEEDS,
    get_accepted_rows,
    get_all_rejected_records,
    validate_feed,
    get_rejected_records,
)
from debutcast.sources.schemas import LABEL, ROW_KEYS, SCHEMAS, TIMESTAMP, file_schema
from debutcast.sources.warehouse import Warehouse

# Expression summed over each loaded table, for reconciliation with the source system's control total.
CONTROL_TOTALS = {
    "product_catalog": "length(description)",
    "monthly_actuals": "units_actual_month",
    "scale_features": LABEL,
}


def load_source_tables(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    loaded_at: str | None = None,
) -> DataFrame:
    """Load the catalog, monthly actuals and scale features feeds, and report their row counts.

    Overwrites the three tables and their ``NAME_quarantine`` tables, and appends this load's catalog
    changes to ``product_catalog_changes``. Actuals are stamped with ``loaded_at``; without a
    timestamp they are treated as older than any other load.
    """
    records = Warehouse(spark, data_dir).read_spread("csv_records")
    outputs = Warehouse(spark, out_dir)

    def load_feed(feed: str, control_expr: str) -> DataFrame:
        return audits.build_load_report(
            feed,
            *_load(outputs, feed, validate_feed(records, feed), loaded_at),
            expr(control_expr),
        )

    reports = run_concurrently(
        spark,
        *(
            partial(load_feed, feed, control_expr)
            for feed, control_expr in CONTROL_TOTALS.items()
        ),
    )
    return reduce(DataFrame.unionByName, reports)


def load_new_products_csv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the new-product CSV feed into ``new_products``, leaving free-text fields unchanged."""
    validated = validate_feed(
        Warehouse(spark, data_dir).read_spread("csv_records"), "new_products"
    )
    loaded, _ = _load(Warehouse(spark, out_dir), "new_products", validated)
    return loaded.drop("file_name")


def load_csv_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    table: str,
    loaded_at: str | None = None,
    line_breaks: bool | None = None,
) -> DataFrame:
    """Load the CSV file, directory or glob pattern ``data_dir`` into any of the input tables.

    Large files are split across tasks unless they have multiline fields. Set ``line_breaks`` to skip the detection scan.
    """
    validated = validate_csv_files(spark, data_dir, table, line_breaks=line_breaks)
    loaded, _ = _load(Warehouse(spark, out_dir), table, validated, loaded_at)
    return loaded.select(file_schema(table).names)


def load_csv_folder(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    loaded_at: str | None = None,
    line_breaks: bool | None = None,
) -> DataFrame:
    """Load a directory of CSV files into the four source tables, and report control totals for every file.

    ``data_dir`` has a subdirectory for each of ``product_catalog``, ``monthly_actuals``,
    ``scale_features`` and ``new_products``; a table without one is left unchanged. Columns are mapped
    by position, ignoring header names. Rejected records are written to ``NAME_quarantine``.
    """
    outputs = Warehouse(spark, out_dir)
    feeds = [feed for feed in FEEDS if list_files(spark, f"{data_dir}/{feed}")]
    if not feeds:
        raise FileNotFoundError(
            f"{data_dir} has none of the folders {', '.join(FEEDS)}"
        )

    def load_feed(feed: str) -> DataFrame:
        validated = validate_csv_files(
            spark, f"{data_dir}/{feed}", feed, by_position=True, line_breaks=line_breaks
        )
        return audits.build_file_report(
            feed,
            list_file_names(spark, f"{data_dir}/{feed}"),
            *_load(outputs, feed, validated, loaded_at),
        )

    return reduce(
        DataFrame.unionByName,
        run_concurrently(spark, *(partial(load_feed, feed) for feed in feeds)),
    )


def quarantine_csv_records(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write every rejected source record to ``csv_quarantine``, with its rejection reason."""
    records = Warehouse(spark, data_dir).read_spread("csv_records")
    return Warehouse(spark, out_dir).write(
        "csv_quarantine", get_all_rejected_records(records)
    )


def upsert_monthly_actuals(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    since: str = "2025-07-01",
    batches: int = 2,
) -> DataFrame:
    """Upsert the actuals loaded on or after ``since`` into the stored ``monthly_actuals``.

    The first run initializes the table from the earlier loads. Later loads are merged in
    ``batches`` equal intervals of load time, so a failure loses only the batch in progress. Rows
    with a null ``loaded_at`` are inserted only for months missing from the table.
    """
    actuals = Warehouse(spark, data_dir).read_incoming("monthly_actuals")
    target = Warehouse(spark, out_dir).table("monthly_actuals", MONTH_KEY)
    incremental_batches = split_into_time_batches(
        actuals.filter(loaded_since(since) | col("loaded_at").isNull()),
        "loaded_at",
        batches,
    )
    if not target.exists():
        merge_latest(target, actuals.filter(~loaded_since(since)), ["loaded_at"])
    for batch in incremental_batches:
        merge_latest(target, batch, ["loaded_at"])
    return target.read()


def source_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate rows, unknown items and catalog products without data in each sales table."""
    inputs = Warehouse(spark, data_dir)
    tables = {name: inputs.read(name) for name in ROW_KEYS}
    return audits.audit_integrity(
        tables, inputs.read("product_catalog"), inputs.read("new_products")
    )


def _load(
    outputs: Warehouse, name: str, validated: DataFrame, loaded_at: str | None = None
) -> list[DataFrame]:
    """Write the accepted and rejected records with their ``file_name``, parsing them once, and return both."""
    timestamp_cols = (
        [lit(loaded_at).cast(TIMESTAMP).alias("loaded_at")]
        if "loaded_at" in SCHEMAS[name].names
        else []
    )

    def write_accepted() -> DataFrame:
        if name == "product_catalog":
            _log_catalog_changes(outputs, get_accepted_rows(parsed))
        return outputs.write(
            name, get_accepted_rows(parsed, *timestamp_cols, "file_name")
        )

    with scratch_scope(outputs.spark):
        parsed = materialize(
            validated.withColumn(
                "raw_text", when(col("reason").isNotNull(), col("raw_text"))
            )
        )
        return run_concurrently(
            outputs.spark,
            write_accepted,
            lambda: outputs.write(f"{name}_quarantine", get_rejected_records(parsed)),
        )


def _log_catalog_changes(outputs: Warehouse, incoming: DataFrame) -> None:
    """Record the diff between the stored and incoming catalogs under the next ``load_no``.

    If the job fails before the catalog is overwritten, the next load reuses the same number
    and replaces these rows. Rows are deduplicated by ``product_id``, keeping the one that sorts highest.
    """
    catalog = outputs.table("product_catalog")
    key_cols = ["product_id"]
    existing = (
        catalog.read().select(incoming.columns)
        if catalog.exists()
        else incoming.limit(0)
    )
    old_snapshot, new_snapshot = (
        get_latest_records(df, key_cols, incoming.columns)
        for df in (existing, incoming)
    )
    load_no = lit(len(catalog.versions()) + 1).alias("load_no")
    outputs.table("product_catalog_changes", ["load_no"]).merge(
        diff_snapshots(old_snapshot, new_snapshot, key_cols).select(load_no, "*"),
        touched=outputs.spark.range(1, numPartitions=1).select(load_no),
    )
