"""Helpers for running streaming queries with the ``availableNow`` trigger."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from debutcast.session import configured, scratch_scope
from debutcast.sources.warehouse import Warehouse

# Keep state on disk in RocksDB rather than on the heap, and checkpoint changelogs rather than full snapshots.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# Serialize query startup so one thread cannot unset the state store settings while another query copies them.
_START_LOCK = Lock()


def run_available_now(outputs: Warehouse, **writers: DataStreamWriter) -> None:
    """Process all available data, checkpointing each query under ``progress/NAME``."""
    queries = []
    try:
        with _START_LOCK, _use_state_store_defaults(outputs.spark):
            for name, writer in writers.items():
                checkpoint_path = outputs.path(f"progress/{name}")
                queries.append(
                    writer.option("checkpointLocation", checkpoint_path)
                    .trigger(availableNow=True)
                    .start()
                )
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()


def foreach_batch_writer(
    stream_df: DataFrame, process_batch: Callable[[DataFrame], None]
) -> DataStreamWriter:
    """Return a writer that calls ``process_batch`` on each micro-batch.

    The callback must be idempotent, as batches can be replayed. Its scratch data is deleted when it returns.
    """
    aqe_settings = {
        "spark.sql.adaptive.enabled": stream_df.sparkSession.conf.get(
            "spark.sql.adaptive.enabled"
        )
    }

    def run_batch(batch_df: DataFrame, _: int) -> None:
        # Streaming queries disable adaptive query execution in their cloned session, but the batch
        # queries in ``process_batch`` rely on it to handle skewed keys.
        with configured(batch_df.sparkSession, aqe_settings), scratch_scope(
            stream_df.sparkSession
        ):
            process_batch(batch_df)

    return stream_df.writeStream.foreachBatch(run_batch)


@contextmanager
def _use_state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset state store settings; queries copy them at startup."""
    unset_keys = [key for key in _STATE_SETTINGS if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, _STATE_SETTINGS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
