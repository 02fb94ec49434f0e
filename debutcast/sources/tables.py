"""Versioned Parquet tables with atomic overwrites and merges on any file system Spark supports.

Overwriting a Parquet directory in place destroys the table if the job fails midway. Instead,
each write goes to a new version directory and is committed once Spark writes its
``_SUCCESS`` marker. Old versions are never deleted. Concurrent writers are not supported.
"""

from __future__ import annotations

import logging
import re
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructField, StructType

from debutcast.functions.key_filter import bloom_semi_join, bloom_anti_join
from debutcast.functions.measures import is_true, or_zero
from debutcast.session import list_files, resolve_hadoop_path
from debutcast.sources.schemas import BOOLEAN, INT

# A merge writes only a delta. Once this many accumulate they are compacted into one, or the table is rewritten
# if they have reached this fraction of the full snapshot's size. Small merges thus never rewrite a large table.
MERGES_BETWEEN_REWRITES = 8
COMPACTION_RATIO = 0.25

# Minimum snapshot size at which reads use a Bloom filter so unchanged rows bypass the join with the merged keys.
FILTERED_BYTES = 8 << 20

# The cluster may have disabled the _SUCCESS marker, so every write enables it explicitly.
SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}

_LOG = logging.getLogger(__name__)
_VERSION_FOLDER = re.compile(r"v(\d+)-(full|merge)(?:-(\w+))?")
_COMPACTED = "folded"
_MERGE_FIELDS = [StructField("_version", INT), StructField("_removed", BOOLEAN)]


class Version(NamedTuple):
    """A table version: either a full snapshot or a merge delta."""

    number: int
    is_full: bool
    label: str | None
    path: str


class Table:
    """A versioned Parquet table. ``key`` lists the merge key columns."""

    def __init__(self, spark: SparkSession, path: str, key: Sequence[str] = ()):
        self.spark = spark
        self.path = path
        self.key = list(key)
        self._schemas: dict[str, StructType] = {}

    def versions(self) -> list[Version]:
        """Return the committed versions, oldest first."""
        markers = list_files(self.spark, f"{self.path}/v*/_SUCCESS")
        return self._parse(
            [marker.getPath().getParent().getName() for marker in markers]
        )

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return bool(self.versions())

    def label(self) -> str | None:
        """Return the label of the latest committed version, if any."""
        versions = self.versions()
        return versions[-1].label if versions else None

    def version(self) -> int:
        """Return the latest committed version number."""
        return self._current()[-1].number

    def read(
        self, only: DataFrame | None = None, as_of: int | None = None
    ) -> DataFrame:
        """Read the latest version, or the ``as_of`` version. Later writes do not affect the returned DataFrame.

        ``only`` holds the values to filter on for one or more key columns. This filter is applied
        first, so looking up a few keys scans a large table without shuffling it.
        """

        def filter_by_keys(df: DataFrame) -> DataFrame:
            return (
                df
                if only is None
                else df.join(only, only.columns, "left_semi").select(df.columns)
            )

        snapshot, *deltas = self._current(as_of)
        if not deltas:
            return filter_by_keys(self._load(snapshot.path))
        df = filter_by_keys(
            self._with_marks(snapshot, [snapshot, *deltas]).filter(
                ~is_true(col("_removed"))
            )
        )
        if only is None and self._bytes(snapshot) >= max(
            FILTERED_BYTES, 2 * sum(map(self._bytes, deltas))
        ):
            keys_df = self._with_marks(snapshot, deltas).select(
                self.key or self._stored_key(deltas[-1])
            )
            df = bloom_anti_join(df, keys_df).union(
                self._newest(bloom_semi_join(df, keys_df), snapshot, deltas)
            )
        else:
            df = self._newest(df, snapshot, deltas)
        return df.drop(*(field.name for field in _MERGE_FIELDS))

    def overwrite(self, df: DataFrame, label: str | None = None) -> DataFrame:
        """Write ``df`` as a new full snapshot and read it back. ``label`` records its provenance."""
        path = f"{self.path}/v{self._next_number():06d}-full" + (
            f"-{label}" if label else ""
        )
        self._save(df, path)
        _LOG.info("wrote %s", path)
        return self._load(path)

    def merge(self, df: DataFrame, touched: DataFrame | None = None) -> None:
        """Upsert ``df``, replacing all rows for existing keys and inserting rows for new keys.

        Keys in ``touched`` that are absent from ``df`` are deleted. Merges are
        idempotent, so they are safe to replay after a failure.
        """
        if not self.key:
            raise ValueError(f"merging into {self.path} needs a key")
        if not self.exists():
            self.overwrite(df)
            return
        changes_df = df.withColumn("_removed", lit(False))
        if touched is not None:
            tombstones_df = touched.select(*self.key, lit(True).alias("_removed"))
            changes_df = changes_df.unionByName(tombstones_df, allowMissingColumns=True)
        version_number = self._next_number()
        version_col = lit(version_number).alias("_version", metadata={"key": self.key})
        self._save(
            changes_df.select("*", version_col),
            f"{self.path}/v{version_number:06d}-merge",
        )
        _LOG.info("merged version %d into %s", version_number, self.path)
        snapshot, *deltas = self._current()
        if len(deltas) >= MERGES_BETWEEN_REWRITES:
            self._compact(snapshot, deltas)

    def _compact(self, snapshot: Version, deltas: list[Version]) -> None:
        if sum(map(self._bytes, deltas)) >= COMPACTION_RATIO * self._bytes(snapshot):
            self.overwrite(self.read())
            return
        compacted_df = self._newest(
            self._with_marks(snapshot, deltas), snapshot, deltas
        ).withMetadata("_version", {"key": self.key})
        self._save(
            compacted_df.hint("rebalance"),
            f"{self.path}/v{self._next_number():06d}-merge-{_COMPACTED}",
        )

    def _with_marks(self, snapshot: Version, versions: list[Version]) -> DataFrame:
        """Read the given versions, including each row's merge version number and tombstone flag."""
        schema = StructType(self._load(snapshot.path).schema.fields + _MERGE_FIELDS)
        return self.spark.read.schema(schema).parquet(
            *(version.path for version in versions)
        )

    def _newest(
        self, df: DataFrame, snapshot: Version, deltas: list[Version]
    ) -> DataFrame:
        """Drop rows superseded by a later merge on the same key."""
        key = self.key or self._stored_key(deltas[-1])
        latest_df = self._with_marks(snapshot, deltas).groupBy(key).max("_version")
        join_conditions = [col(name).eqNullSafe(col(f"_{name}")) for name in key]
        join_conditions.append(or_zero("_version") < col("_newest"))
        return df.join(
            latest_df.toDF(*(f"_{name}" for name in key), "_newest"),
            join_conditions,
            "left_anti",
        )

    def _bytes(self, version: Version) -> int:
        file_system, path = resolve_hadoop_path(self.spark, version.path)
        return file_system.getContentSummary(path).getLength()

    def _save(self, df: DataFrame, path: str) -> None:
        df.write.options(**SUCCESS_MARKER_OPTIONS).parquet(path)
        self._schemas[path] = df.schema

    def _load(self, path: str) -> DataFrame:
        if path not in self._schemas:
            self._schemas[path] = self.spark.read.parquet(path).schema
        return self.spark.read.schema(self._schemas[path]).parquet(path)

    def _current(self, as_of: int | None = None) -> list[Version]:
        """Return the latest full snapshot followed by the merge deltas that apply to it."""
        active = []
        for version in self.versions():
            if as_of is None or version.number <= as_of:
                retained = (
                    []
                    if version.is_full
                    else active[:1] if version.label == _COMPACTED else active
                )
                active = [*retained, version]
        if not active or not active[0].is_full:
            raise FileNotFoundError(f"no finished table at {self.path}")
        return active

    def _stored_key(self, delta: Version) -> list[str]:
        return self.spark.read.parquet(delta.path).schema["_version"].metadata["key"]

    def _next_number(self) -> int:
        directories = list_files(self.spark, f"{self.path}/v*")
        all_versions = self._parse(
            [directory.getPath().getName() for directory in directories]
        )
        return all_versions[-1].number + 1 if all_versions else 1

    def _parse(self, names: list[str]) -> list[Version]:
        matches = filter(None, map(_VERSION_FOLDER.fullmatch, names))
        versions = [
            Version(int(m[1]), m[2] == "full", m[3], f"{self.path}/{m[0]}")
            for m in matches
        ]
        return sorted(versions, key=lambda version: version.number)
