"""Broadcast a model of bounded size to the executors."""

from __future__ import annotations

from typing import Generic, TypeVar

from pyspark import cloudpickle
from pyspark.sql import SparkSession

Model = TypeVar("Model")


class BroadcastModel(Generic[Model]):
    """A broadcast model serialized with its class definitions, so executors do not need this package installed."""

    def __init__(self, spark: SparkSession, model: Model):
        self._pickled = spark.sparkContext.broadcast(cloudpickle.dumps(model))

    def load(self) -> Model:
        """Deserialize a copy of the model that the calling task can safely mutate."""
        return cloudpickle.loads(self._pickled.value)

    def release(self) -> None:
        """Unpersist the broadcast to free executor memory; a later ``load`` fetches the model again."""
        self._pickled.unpersist()
