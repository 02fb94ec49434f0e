"""Strict parsing and type validation of raw CSV records.

Spark's CSV parser silently repairs malformed quoting, and its casts accept ``2025-3`` as a
date. Ingestion must reject such records with a reason, so they are validated here using
built-in expressions and without a shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    length,
    lit,
    regexp_extract_all,
    replace,
    substring,
    transform,
    when,
)
from pyspark.sql.types import DataType, StructType

from debutcast.sources.schemas import (
    BIGINT,
    DATE,
    DOUBLE,
    INT,
    SCHEMAS,
    TEXT,
    file_schema,
)

FEEDS = ("product_catalog", "monthly_actuals", "scale_features", "new_products")

# Matches a single RFC 4180 field. Possessive quantifiers allow input of any length to be
# matched without backtracking.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",\r\n]*+)'

# Accepted format for each data type, ignoring leading and trailing spaces.
_TYPE_PATTERNS = {
    INT: r"[+-]?[0-9]+",
    BIGINT: r"[+-]?[0-9]+",
    DOUBLE: r"[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?",
    DATE: r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}",
}


def filter_data_records(records: DataFrame) -> DataFrame:
    """Drop header rows and empty records."""
    return records.filter((col("record_no") != 1) & (col("raw_text") != ""))


def validate_feed(records: DataFrame, feed: str) -> DataFrame:
    """Parse one feed's data records and add the validation columns from ``validate_fields``."""
    text = col("raw_text")
    is_well_formed = text.rlike(
        rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{{len(file_schema(feed)) - 1}}}\z"
    )
    raw_fields = regexp_extract_all(
        concat(text, lit(",")), lit(f"({_FIELD_PATTERN}),"), 1
    )
    fields = when(is_well_formed, transform(raw_fields, _unquote))
    feed_records = filter_data_records(records).filter(col("feed") == feed)
    # Explode a single-element array so downstream filters do not re-evaluate the split for each column.
    parsed_records = feed_records.select("*", explode(array(fields)).alias("fields"))
    return validate_fields(parsed_records, file_schema(feed))


def validate_fields(records: DataFrame, schema: StructType) -> DataFrame:
    """Replace the ``fields`` string array (null for malformed records) with validation result columns.

    ``row`` holds the typed values. ``reason`` is null for valid records, and otherwise one of
    ``malformed``, ``missing_id`` or ``bad_value``. For ``bad_value``, ``bad_column`` names the
    first invalid column.
    """
    cast_exprs = ", ".join(
        f"{_safe_cast_sql(f'fields[{position}]', field.dataType)} AS {field.name}"
        for position, field in enumerate(schema)
    )
    bad_column_cases = " ".join(
        f"WHEN fields[{position}] != '' AND row.{field.name} IS NULL THEN '{field.name}'"
        for position, field in enumerate(schema)
        if field.dataType != TEXT
    )
    has_id = col("row")[schema.names[0]].isNotNull()
    reason = (
        when(col("fields").isNull(), "malformed")
        .when(~has_id, "missing_id")
        .when(col("bad_column").isNotNull(), "bad_value")
    )
    return (
        records.withColumn("row", F.expr(f"struct({cast_exprs})"))
        .withColumn("bad_column", when(has_id, F.expr(f"CASE {bad_column_cases} END")))
        .withColumn("reason", reason)
        .drop("fields")
    )


def is_valid_csv_record(text: Column) -> Column:
    """Return whether ``text`` is exactly one valid RFC 4180 record."""
    return text.rlike(rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z")


def get_accepted_rows(validated: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Return the typed rows that passed validation, along with any ``extra_cols``."""
    return validated.filter(col("reason").isNull()).select("row.*", *extra_cols)


def get_rejected_records(validated: DataFrame) -> DataFrame:
    """Return the records that failed validation, with their source columns and rejection reason."""
    source_cols = [
        name for name in validated.columns if name in SCHEMAS["csv_records"].names
    ]
    return validated.filter(col("reason").isNotNull()).select(
        *source_cols, "reason", "bad_column"
    )


def get_all_rejected_records(records: DataFrame) -> DataFrame:
    """Return the rejected records across all feeds, including records from unknown feeds."""
    unknown_feed_records = filter_data_records(records).filter(
        ~col("feed").isin(*FEEDS)
    )
    unknown_feed_records = unknown_feed_records.withColumns(
        {"reason": lit("unknown_feed"), "bad_column": lit(None).cast(TEXT)}
    )
    rejected_by_feed = [
        get_rejected_records(validate_feed(records, feed)) for feed in FEEDS
    ]
    return reduce(
        DataFrame.unionByName,
        rejected_by_feed,
        get_rejected_records(unknown_feed_records),
    )


def _unquote(field: Column) -> Column:
    unquoted = replace(substring(field, lit(2), length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"'), unquoted).otherwise(field)


def _safe_cast_sql(expr: str, data_type: DataType) -> str:
    """Build SQL that casts ``expr`` to ``data_type``, yielding null for empty or invalid values."""
    if data_type == TEXT:
        return f"IF({expr} != '', {expr}, NULL)"
    cast_expr = f"try_cast({expr} AS {data_type.simpleString()})"
    is_valid_expr = rf"{expr} RLIKE r'\A *{_TYPE_PATTERNS[data_type]} *\z'"
    if data_type == DOUBLE:
        is_valid_expr += f" AND abs({cast_expr}) < double('infinity')"
    return f"IF({is_valid_expr}, {cast_expr}, NULL)"
