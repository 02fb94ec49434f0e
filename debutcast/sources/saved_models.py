"""Persistence for fitted Spark ML pipelines, stored alongside the warehouse tables."""

from __future__ import annotations

import uuid

from pyspark.ml import PipelineModel
from pyspark.sql.functions import lit

from debutcast.sources.warehouse import Warehouse


class SavedModel:
    """A named model. Each save writes a new directory, and a single-row table points to the latest completed one."""

    def __init__(self, warehouse: Warehouse, name: str):
        self._current = warehouse.table(name)

    def save(self, model: PipelineModel) -> None:
        """Save the model. The previous version stays active until the save completes."""
        model_dir = f"model_{uuid.uuid4().hex}"
        model.save(f"{self._current.path}/{model_dir}")
        pointer = self._current.spark.range(1, numPartitions=1).select(
            lit(model_dir).alias("folder")
        )
        self._current.overwrite(pointer, label=model_dir)

    def load(self) -> PipelineModel:
        """Load the most recently saved model."""
        model_dir = self._current.label()
        if model_dir is None:
            raise FileNotFoundError(f"no saved model at {self._current.path}")
        return PipelineModel.load(f"{self._current.path}/{model_dir}")
