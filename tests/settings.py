"""Temporary configuration overrides scoped to a ``with`` block."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import pytest
from pyspark.sql import SparkSession

from debutcast.operators import (
    blocks,
    components,
    joins,
    term_vectors,
    text_search,
    vector_index,
    vector_scan,
)
from debutcast.session import configured


@contextmanager
def as_if_large(spark: SparkSession) -> Iterator[None]:
    """Force large-scale code paths on small data: many partitions, blocks and hot keys, and no auto-broadcast joins."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "17",
    }
    with configured(spark, settings), pytest.MonkeyPatch.context() as patch:
        patch.setattr(blocks, "SCORES_PER_CHUNK", 100)
        patch.setattr(components, "BATCHES_AT_ONCE", 1)
        patch.setattr(vector_scan, "BLOCK_ROWS", 32)
        patch.setattr(vector_index, "REGION_ROWS", 16)
        patch.setattr(text_search, "BLOCK_ROWS", 32)
        patch.setattr(term_vectors, "COMMON_TERMS", 6)
        patch.setattr(joins, "SAMPLED_SHARE", 0.5)
        patch.setattr(joins, "FREQUENT_ROWS", 20)
        patch.setattr(joins, "SHARD_ROWS", 4)
        yield
