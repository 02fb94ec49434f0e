"""Data quality and reconciliation metrics for loaded tables."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    isnull,
    length,
    lit,
    when,
)

from debutcast.functions.measures import or_zero, total
from debutcast.sources.schemas import BIGINT, INT, ROW_KEYS, TEXT, file_schema


def audit_integrity(
    tables: Mapping[str, DataFrame], catalog: DataFrame, new_products: DataFrame
) -> DataFrame:
    """Count duplicate rows, unknown IDs and missing catalog products per table, using its ``ROW_KEYS``.

    Only the key columns are read and shuffled.
    """
    item_counts = [
        df.groupBy("item_id", *ROW_KEYS[table_name])
        .agg(count("*").alias("_copies"))
        .groupBy("item_id")
        .agg(F.sum("_copies").alias("rows"), count("*").alias("distinct_rows"))
        .withColumn("table_name", lit(table_name))
        for table_name, df in tables.items()
    ]
    known_ids = (
        catalog.select("product_id", lit(True))
        .union(new_products.select("new_product_id", lit(False)))
        .toDF("item_id", "in_catalog")
        .groupBy("item_id")
        .agg(bool_or("in_catalog").alias("in_catalog"))
    )
    # Emit one row per table so that empty tables still appear in the report.
    catalog_size = catalog.agg(count("*").alias("catalog_size")).withColumn(
        "table_name", explode(lit(list(tables)))
    )
    has_id = col("item_id").isNotNull()
    return (
        reduce(DataFrame.unionByName, item_counts)
        .join(known_ids, "item_id", "left")
        .unionByName(catalog_size, allowMissingColumns=True)
        .groupBy("table_name")
        .agg(
            total("rows").alias("row_count"),
            total(col("rows") - col("distinct_rows")).alias("repeated_rows"),
            total(when(~has_id, col("rows"))).alias("null_id_rows"),
            count_if(has_id).alias("distinct_ids"),
            count_if(has_id & col("in_catalog").isNull()).alias("unknown_ids"),
            (total("catalog_size") - count_if("in_catalog")).alias(
                "catalog_products_missing"
            ),
        )
    )


def build_load_report(
    table_name: str, loaded: DataFrame, quarantine: DataFrame, control_col: Column
) -> DataFrame:
    """Build a one-row report of a table's load counts, with a control total for source reconciliation."""
    rejected_count = (
        quarantine.filter(col("feed") == table_name).agg(count("*")).scalar()
    )
    counts = loaded.agg(
        count("*").alias("rows_loaded"),
        count_distinct(loaded.columns[0]).alias("distinct_ids"),
        total(control_col).alias("control_total"),
    )
    return counts.select(
        lit(table_name).alias("table_name"),
        "rows_loaded",
        rejected_count.alias("rows_rejected"),
        "distinct_ids",
        "control_total",
    )


def build_file_report(
    feed: str, files: DataFrame, loaded: DataFrame, quarantine: DataFrame
) -> DataFrame:
    """Count loaded and rejected rows per ``file_name``, with control totals of loaded rows for source reconciliation."""
    schema = file_schema(feed)
    row_metrics = {
        "null_fields": [isnull(field.name) for field in schema],
        "text_length": [
            length(field.name) for field in schema if field.dataType == TEXT
        ],
        "integer_total": [
            col(field.name) for field in schema if field.dataType in (INT, BIGINT)
        ],
    }
    row_totals = [
        sum((or_zero(term.cast(BIGINT)) for term in terms), lit(0)).alias(name)
        for name, terms in row_metrics.items()
    ]
    return (
        loaded.select("file_name", lit(1).alias("rows_loaded"), *row_totals)
        .unionByName(
            quarantine.select("file_name", lit(1).alias("rows_rejected")),
            allowMissingColumns=True,
        )
        .unionByName(files, allowMissingColumns=True)
        .groupBy(lit(feed).alias("feed"), "file_name")
        .agg(
            *(
                total(name).alias(name)
                for name in ("rows_loaded", "rows_rejected", *row_metrics)
            )
        )
    )
