"""Access to a job's input and output tables."""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct
from pyspark.sql.streaming import DataStreamReader

from debutcast.session import unique_checkpoint_path, resolve_hadoop_path
from debutcast.sources.schemas import UNIQUE_ID_TABLES, SCHEMAS
from debutcast.sources.tables import Table

# A root with this prefix refers to a database in the session catalog instead of a directory.
DATABASE_PREFIX = "database:"

# Fall back to the output of ``create_blend_ratios`` when no external search has supplied matches.
FALLBACK_TABLES = {"analog_matches": "lookup_blend_ratios"}

# Minimum partition size when repartitioning source files, and the scan size per core at which that is skipped.
SMALLEST_PART_BYTES = 512 << 10
SCAN_PART_BYTES = 128 << 20


class _Delivery(NamedTuple):
    path: str
    files: int
    size: int
    modified: int


class Warehouse:
    """A directory of tables, with source tables at ``NAME.parquet`` and versioned tables at ``NAME``.

    ``root`` defaults to a new directory under ``spark.checkpoint.dir``. A root of ``database:NAME``
    gives read-only access to the tables and views in that database.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (
            str(root).rstrip("/") if root else unique_checkpoint_path(spark, "tables")
        )
        self._database = (
            self.root.removeprefix(DATABASE_PREFIX)
            if self.root.startswith(DATABASE_PREFIX)
            else None
        )

    def path(self, name: str) -> str:
        """Return the path of the named table, model or file set."""
        if self._database:
            raise ValueError(f"{name} needs a folder, but {self.root} is a database")
        return f"{self.root}/{name}"

    def table(self, name: str, key: Sequence[str] = ()) -> Table:
        """Return a handle to the named versioned table, which need not exist yet."""
        return Table(self.spark, self.path(name), key)

    def read(self, name: str) -> DataFrame:
        """Read a table with its declared schema, using the newer of the source and versioned tables.

        Ingestion keeps every record, so a versioned product table may contain duplicate IDs. These
        are deduplicated by keeping the row that sorts last on the remaining columns.
        """
        if self._database:
            return _conform_to_schema(
                self.spark.table(f"{self._database}.{name}"), name
            )
        if self._reads_delivery(name):
            return self.read_incoming(name)
        if (
            name in FALLBACK_TABLES
            and not self.table(name).exists()
            and self.table(FALLBACK_TABLES[name]).exists()
        ):
            return _conform_to_schema(self.table(FALLBACK_TABLES[name]).read(), name)
        df = _conform_to_schema(self.table(name).read(), name)
        if name not in UNIQUE_ID_TABLES:
            return df
        key, *value_cols = df.columns
        return (
            df.groupBy(key)
            .agg(F.max(struct(*value_cols)).alias("row"))
            .select(key, "row.*")
        )

    def read_incoming(self, name: str) -> DataFrame:
        """Read the source table to merge into the versioned table, falling back to ``read`` if there is none."""
        if not self._is_delivered(name):
            return self.read(name)
        reader = (
            self.spark.read.schema(SCHEMAS[name])
            if name in SCHEMAS
            else self.spark.read
        )
        return reader.parquet(self.path(f"{name}.parquet"))

    def read_spread(self, name: str) -> DataFrame:
        """Like ``read``, but repartition by the unique first column for expensive per-row processing.

        A source table with a few medium-sized files would use only one core per file, so it is
        repartitioned to increase parallelism. Larger tables keep their scan partitioning.
        """
        df = self.read(name)
        source_stats = self._delivery(name)
        parallelism = self.spark.sparkContext.defaultParallelism
        if source_stats is None or source_stats.size >= parallelism * SCAN_PART_BYTES:
            return df
        num_partitions = min(parallelism, source_stats.size // SMALLEST_PART_BYTES)
        return (
            df.repartition(num_partitions, df.columns[0])
            if num_partitions > source_stats.files
            else df
        )

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a versioned table and return its rows."""
        return self.table(name).overwrite(df)

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read a source table as a stream of incoming files."""
        reader = file_stream_reader(self.spark, files_per_batch)
        if self._database:
            return _conform_to_schema(reader.table(f"{self._database}.{name}"), name)
        if not self._is_delivered(name):
            raise FileNotFoundError(f"no delivered table at {self.path(name)}.parquet")
        # Use a glob pattern so the source can be either a single file or a directory.
        return reader.schema(SCHEMAS[name]).parquet(self.path(f"{{{name}.parquet}}"))

    def fingerprint(self, names: Sequence[str], *settings: object) -> str:
        """Return a short hash of the given tables' file metadata and the settings.

        Changes cannot be detected in a table that is not file-backed, so it yields a new hash on every call.
        """
        states = [
            self._delivery(name) or sorted(self.read(name).inputFiles()) or uuid.uuid4()
            for name in names
        ]
        return hashlib.sha256(repr([settings, states]).encode()).hexdigest()[:16]

    def _is_delivered(self, name: str) -> bool:
        if self._database:
            return False
        file_system, path = resolve_hadoop_path(
            self.spark, self.path(f"{name}.parquet")
        )
        return file_system.exists(path)

    def _reads_delivery(self, name: str) -> bool:
        if not self._is_delivered(name):
            return False
        versions = self.table(name).versions()
        source_path = self.path(f"{name}.parquet")
        return not versions or self._modified(
            f"{versions[-1].path}/_SUCCESS"
        ) < self._modified(source_path)

    def _modified(self, location: str) -> int:
        """Return the mtime of a file or a directory's newest entry, as object stores have no directory mtime."""
        file_system, path = resolve_hadoop_path(self.spark, location)
        return max(
            (status.getModificationTime() for status in file_system.listStatus(path)),
            default=0,
        )

    def _delivery(self, name: str) -> _Delivery | None:
        if not self._reads_delivery(name):
            return None
        file_system, path = resolve_hadoop_path(
            self.spark, self.path(f"{name}.parquet")
        )
        summary = file_system.getContentSummary(path)
        status = file_system.getFileStatus(path)
        return _Delivery(
            path.toString(),
            summary.getFileCount(),
            summary.getLength(),
            status.getModificationTime(),
        )


def file_stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    """Return a stream reader that reads all available files per micro-batch unless ``files_per_batch`` is set."""
    return (
        spark.readStream.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else spark.readStream
    )


def _conform_to_schema(df: DataFrame, name: str) -> DataFrame:
    """Select and cast an input table's declared columns, filling missing columns with nulls."""
    if name not in SCHEMAS:
        return df
    missing_cols = {
        field.name: lit(None) for field in SCHEMAS[name] if field.name not in df.columns
    }
    return df.withColumns(missing_cols).select(
        *(col(field.name).cast(field.dataType) for field in SCHEMAS[name])
    )
