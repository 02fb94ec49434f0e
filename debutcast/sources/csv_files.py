"""Read and write CSV files with a header and RFC 4180 quoting."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    regexp_count,
    replace,
    struct,
    to_csv,
    url_decode,
    when,
)
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructField, StructType

from debutcast.sources.csv_records import validate_fields
from debutcast.sources.schemas import TEXT, file_schema
from debutcast.sources.tables import SUCCESS_MARKER_OPTIONS, Table
from debutcast.sources.warehouse import file_stream_reader

_CSV_OPTIONS = {
    "header": True,
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Maps schema column names to the alternative headers used in planners' spreadsheets.
_HEADER_ALIASES = {"new_product_id": "product_id"}


class CsvTable(Table):
    """A table stored as CSV files, each with a header. Only full overwrites are supported.

    Empty strings are written as null. Reads fail fast on any malformed record.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        super().__init__(spark, path)
        self.schema = schema

    def _save(self, df: DataFrame, path: str) -> None:
        df.select(self.schema.names).write.options(
            **_CSV_OPTIONS, **SUCCESS_MARKER_OPTIONS, emptyValue=""
        ).csv(path)

    def _load(self, path: str) -> DataFrame:
        reader = self.spark.read.options(
            **_CSV_OPTIONS, multiLine=True, lineSep="\n", mode="FAILFAST"
        )
        return reader.csv(path, self.schema)


def validate_csv_files(
    spark: SparkSession,
    path: str,
    table_name: str,
    by_position: bool = False,
    line_breaks: bool | None = None,
) -> DataFrame:
    """Read input CSV files and validate each record with ``validate_fields``.

    Columns are resolved by name from the files' shared header: missing columns are null and extra columns
    are dropped. With ``by_position``, headers are ignored and columns follow the table's schema order.

    Files are split across tasks unless quoted fields contain ``line_breaks``, which make record boundaries
    ambiguous. If ``line_breaks`` is None, it is inferred by scanning for a line with unbalanced quotes.
    """
    if line_breaks is None:
        line_breaks = (
            not spark.read.text(path)
            .filter(regexp_count("value", lit('"')) % 2 == 1)
            .isEmpty()
        )
    reader = spark.read.options(**_CSV_OPTIONS, multiLine=line_breaks)
    headers = file_schema(table_name).names if by_position else reader.csv(path).columns
    return _read_and_validate(
        reader.options(enforceSchema=by_position), path, table_name, headers
    )


def validate_csv_stream(
    spark: SparkSession,
    landing_dir: str,
    table_name: str,
    files_per_batch: int | None,
    line_breaks: bool = True,
) -> DataFrame:
    """Stream files from a directory and validate them like ``validate_csv_files``. Headers must match the table schema."""
    reader = file_stream_reader(spark, files_per_batch).options(
        multiLine=line_breaks, enforceSchema=False
    )
    return _read_and_validate(
        reader, landing_dir, table_name, file_schema(table_name).names
    )


def list_file_names(spark: SparkSession, path: str) -> DataFrame:
    """Return the ``file_name`` of every non-empty file without reading its contents."""
    return spark.read.format("binaryFile").load(path).select(_file_name())


def _file_name() -> Column:
    """Decode Spark's URI-encoded file name, preserving ``+`` instead of decoding it as a space."""
    return url_decode(replace("_metadata.file_name", lit("+"), lit("%2B"))).alias(
        "file_name"
    )


def _read_and_validate(
    reader: DataFrameReader | DataStreamReader,
    path: str,
    table_name: str,
    headers: list[str],
) -> DataFrame:
    schema = file_schema(table_name)
    source_cols = [
        name if name in headers else _HEADER_ALIASES.get(name) for name in schema.names
    ]
    if source_cols[0] not in headers:
        raise ValueError(f"{path} has no column {schema.names[0]}")

    string_schema = StructType(
        [StructField(name, TEXT) for name in [*headers, "raw_text"]]
    )
    records = reader.options(
        **_CSV_OPTIONS, columnPruning=False, columnNameOfCorruptRecord="raw_text"
    ).csv(path, string_schema)
    fields = array(
        *(col(name) if name in headers else lit(None) for name in source_cols)
    )
    serialized_record = to_csv(
        struct(*(col(f"`{name}`") for name in headers)), _CSV_OPTIONS
    )
    parsed_records = records.select(
        lit(table_name).alias("feed"),
        _file_name(),
        coalesce("raw_text", serialized_record).alias("raw_text"),
        when(col("raw_text").isNull(), fields).alias("fields"),
    )
    return validate_fields(parsed_records, schema)
