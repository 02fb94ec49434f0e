"""Streaming jobs for sales data: incoming actuals, door reports and restatements."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, trunc

from debutcast.operators.accuracy import track_sales_against_plan
from debutcast.operators.actuals import MONTH_KEY
from debutcast.operators.changes import merge_latest
from debutcast.operators.door_sales import clean_sales_reports
from debutcast.operators.joins import lookup
from debutcast.session import materialize
from debutcast.sources.csv_files import validate_csv_stream
from debutcast.sources.csv_records import (
    get_accepted_rows,
    validate_feed,
    get_rejected_records,
)
from debutcast.sources.schemas import file_schema
from debutcast.sources.warehouse import Warehouse
from debutcast.streaming.running import run_available_now, foreach_batch_writer


def stream_load_actuals_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    csv_dir: str | None = None,
    line_breaks: bool = True,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Incrementally ingest monthly actuals with exactly-once semantics.

    Reads from ``csv_records``, or from plain CSV files in ``csv_dir`` if given.
    If there are no multiline fields, set ``line_breaks=False`` to split large files across tasks.
    Appends to ``landed_actuals.parquet`` and ``landed_actuals_quarantine.parquet``.
    """
    outputs = Warehouse(spark, out_dir)
    if csv_dir:
        validated_df = validate_csv_stream(
            spark, str(csv_dir), "monthly_actuals", files_per_batch, line_breaks
        )
    else:
        validated_df = validate_feed(
            Warehouse(spark, data_dir).stream("csv_records", files_per_batch),
            "monthly_actuals",
        )
    tables = {
        "landed_actuals": get_accepted_rows(validated_df),
        "landed_actuals_quarantine": get_rejected_records(validated_df),
    }
    writers = {
        name: df.writeStream.format("parquet").option(
            "path", outputs.path(f"{name}.parquet")
        )
        for name, df in tables.items()
    }
    run_available_now(outputs, **writers)
    return spark.read.schema(file_schema("monthly_actuals")).parquet(
        outputs.path("landed_actuals.parquet")
    )


def stream_monthly_units(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Aggregate streaming door reports by item and month and upsert the totals into ``monthly_units``.

    There is no watermark, because reports must be counted and deduplicated however late they arrive.
    The state store keeps one key per report on disk, evenly partitioned by ``report_id``.
    """
    outputs = Warehouse(spark, out_dir)
    monthly_df = (
        clean_sales_reports(
            Warehouse(spark, data_dir).stream("weekly_door_sales", files_per_batch)
        )
        .select(
            "report_id",
            "item_id",
            trunc("week", "month").alias("month_start"),
            "units",
            "received_at",
        )
        .dropDuplicates(["report_id"])
        .groupBy(MONTH_KEY)
        .agg(
            count("*").alias("report_count"),
            F.sum("units").alias("net_units"),
            F.max("received_at").alias("last_received_at"),
        )
    )
    target_table = outputs.table("monthly_units", MONTH_KEY)
    run_available_now(
        outputs,
        monthly_units=foreach_batch_writer(monthly_df, target_table.merge).outputMode(
            "update"
        ),
    )
    return (
        target_table.read()
        if target_table.exists()
        else spark.createDataFrame([], monthly_df.schema)
    )


def stream_forecast_tracking(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    tolerance: float = 0.25,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Track sales to date against the forecast in ``forecast_tracking`` as actuals are loaded.

    ``tracked_actuals`` holds the latest record per item and month. Each batch is merged into it, and
    the forecast comparison is recomputed only for the items in that batch.
    """
    inputs = Warehouse(spark, data_dir)
    outputs = Warehouse(spark, out_dir)
    forecasts_df = inputs.read("monthly_forecasts")
    actuals_df = inputs.stream("monthly_actuals", files_per_batch).select(
        *MONTH_KEY, "units_actual_month", "loaded_at"
    )
    actuals_table = outputs.table("tracked_actuals", MONTH_KEY)
    tracking_table = outputs.table("forecast_tracking", ["item_id"])

    def update_tracking(batch_df: DataFrame) -> None:
        merge_latest(actuals_table, batch_df, ["loaded_at"])
        item_ids_df = materialize(batch_df.select("item_id").distinct())
        batch_forecasts_df = lookup(forecasts_df, item_ids_df, "item_id", "left_semi")
        tracking_table.merge(
            track_sales_against_plan(
                batch_forecasts_df, actuals_table.read(only=item_ids_df), tolerance
            ),
            touched=item_ids_df,
        )

    run_available_now(
        outputs, forecast_tracking=foreach_batch_writer(actuals_df, update_tracking)
    )
    if tracking_table.exists():
        return tracking_table.read()
    return track_sales_against_plan(
        forecasts_df, spark.createDataFrame([], actuals_df.schema), tolerance
    )
