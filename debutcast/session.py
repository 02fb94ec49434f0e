"""Spark session setup and helpers for materializing intermediate results to shared storage."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from functools import partial
from typing import TypeVar

from py4j.java_gateway import JavaObject
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"

# Deletes a query's shuffle files as soon as it finishes, instead of waiting for garbage collection.
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

SESSION_DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Capturing the Python call site of every column expression makes building plans ten times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # JVM case mapping produces the same tokens and saves each executor seconds of building ICU tables.
    "spark.sql.icu.caseMappings.enabled": "false",
}

# Thread-local property, inherited by child threads, that holds the directory of the innermost ``scratch_scope``.
_SCOPE_PROPERTY = "debutcast.scratch.scope"


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session; ``master`` defaults to the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("debutcast")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SESSION_DEFAULTS, **(conf or {})}).getOrCreate()


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the original values on exit."""
    original = {name: spark.conf.get(name, None) for name in settings}
    overrides = {
        name: value for name, value in settings.items() if original[name] != value
    }
    for name, value in overrides.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name in overrides:
            if original[name] is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, original[name])


def prefer_shuffled_hash_join(spark: SparkSession) -> AbstractContextManager[None]:
    """Prefer shuffled hash joins over sort-merge joins when no build-side partition exceeds the advisory size."""
    advisory_size = spark.conf.get(
        "spark.sql.adaptive.advisoryPartitionSizeInBytes", "64m"
    )
    return configured(
        spark,
        {"spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": advisory_size},
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's initial number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors, as set by ``spark.checkpoint.dir``.

    Falls back to a temporary directory in local mode. On a cluster the setting is required,
    because a node-local directory would be lost along with its node.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="debutcast-"))
        checkpoint_dir = sc.getCheckpointDir()
    return checkpoint_dir.rstrip("/")


def unique_checkpoint_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def create_scratch_dir(spark: SparkSession) -> str:
    """Create a checkpoint subdirectory that is deleted when its ``scratch_scope`` or the application ends."""
    scope_dir = spark.sparkContext.getLocalProperty(_SCOPE_PROPERTY)
    scratch_dir = (
        f"{scope_dir}/{uuid.uuid4().hex}"
        if scope_dir
        else unique_checkpoint_path(spark, "scratch")
    )
    file_system, path = resolve_hadoop_path(spark, scratch_dir)
    file_system.mkdirs(path)
    if not scope_dir:
        file_system.deleteOnExit(path)
    return scratch_dir


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Place scratch directories created in the block under a new parent directory, and delete it on exit."""
    sc = spark.sparkContext
    scope_dir = unique_checkpoint_path(spark, "scratch")
    outer_scope_dir = sc.getLocalProperty(_SCOPE_PROPERTY)
    sc.setLocalProperty(_SCOPE_PROPERTY, scope_dir)
    try:
        yield
    finally:
        sc.setLocalProperty(_SCOPE_PROPERTY, outer_scope_dir)
        file_system, path = resolve_hadoop_path(spark, scope_dir)
        file_system.delete(path, True)


def materialize(rows: DataFrame, compression: str | None = None) -> DataFrame:
    """Write ``rows`` to a scratch directory and read them back, so they are computed once and survive executor loss.

    Unlike a checkpoint, a Parquet copy provides size statistics for join planning, can be
    counted from file footers and supports column pruning.
    """
    return _materialize_as_parquet(
        rows, create_scratch_dir(rows.sparkSession), compression
    )


def materialize_result(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of a multi-step computation and clean up its intermediate scratch and shuffle files."""
    result_dir = create_scratch_dir(spark)
    with scratch_scope(spark), configured(spark, {SHUFFLE_CLEANUP_SETTING: "true"}):
        return _materialize_as_parquet(compute(), result_dir)


def materialize_all(*dfs: DataFrame) -> list[DataFrame]:
    """Materialize independent DataFrames concurrently."""
    return run_concurrently(
        dfs[0].sparkSession, *(partial(materialize, df) for df in dfs)
    )


def resolve_hadoop_path(
    spark: SparkSession, location: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a location."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def list_files(spark: SparkSession, pattern: str) -> list[JavaObject]:
    """Return the Hadoop ``FileStatus`` of every file or directory matching a glob pattern."""
    file_system, path = resolve_hadoop_path(spark, pattern)
    return list(file_system.globStatus(path) or [])


def run_concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently and return their results in argument order."""
    get_checkpoint_dir(spark)
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def _materialize_as_parquet(
    rows: DataFrame, empty_dir: str, compression: str | None = None
) -> DataFrame:
    rows.write.parquet(empty_dir, mode="append", compression=compression)
    return rows.sparkSession.read.schema(rows.schema).parquet(empty_dir)
