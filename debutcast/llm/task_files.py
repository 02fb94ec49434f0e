"""Helpers for reading and writing files directly from tasks, for formats that Spark has no writer for."""

from __future__ import annotations

from pyarrow import fs
from pyspark.sql import SparkSession

from debutcast.session import resolve_hadoop_path


def qualify_uri(spark: SparkSession, location: str) -> str:
    """Return the fully qualified URI of ``location``, so tasks resolve it to the same path as Spark."""
    file_system, path = resolve_hadoop_path(spark, location)
    return file_system.makeQualified(path).toUri().toASCIIString().rstrip("/")


def resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Return the PyArrow file system and path for a URI produced by ``qualify_uri``."""
    return fs.FileSystem.from_uri(uri)
