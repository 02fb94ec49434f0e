"""Tests that description encoding bounds the text held in memory and uses one Python worker per task."""

import numpy as np
import pytest

from debutcast.models import text_model
from debutcast.models.text_model import TextModel
from debutcast.operators import description_index, term_vectors
from debutcast.plans.descriptions import sync_vector_index
from tests.helpers import sorted_tuples


def test_large_batch_is_encoded_in_chunks_with_consistent_vectors(spark, monkeypatch):
    # Synthetic data: 2.5 MB of random words in one batch, with each text appearing twice.
    rng = np.random.default_rng(0)
    oversized_chunks = spark.sparkContext.accumulator(0)
    texts = [
        " ".join(f"w{word}" for word in rng.integers(900, size=500)) for _ in range(500)
    ] * 2
    products_df = spark.createDataFrame(
        list(enumerate(texts)), "number int, description string"
    ).coalesce(1)
    original_known_terms = text_model.known_terms

    def spy_known_terms(texts, rare, common):
        oversized_chunks.add(int(texts.nbytes > 1 << 20))
        return original_known_terms(texts, rare, common)

    monkeypatch.setattr(term_vectors, "COMMON_TERMS", 400)
    monkeypatch.setattr(text_model, "known_terms", spy_known_terms)
    vectors = [
        vector
        for _, vector in sorted_tuples(
            TextModel.fit(products_df, dimensions=4).embed(products_df)
        )
    ]
    assert oversized_chunks.value == 0
    assert vectors[:500] == vectors[500:]
    assert np.linalg.norm(vectors, axis=1) == pytest.approx(np.ones(1000))


def test_index_sync_materializes_embeddings_before_cluster_assignment(
    spark, awkward_dir, monkeypatch, capsys
):
    original_placed = description_index.placed
    monkeypatch.setattr(
        description_index,
        "placed",
        lambda df, centroids: df.explain() or original_placed(df, centroids),
    )
    sync_vector_index(spark, awkward_dir, batches=1)
    plan = capsys.readouterr().out
    assert "Physical Plan" in plan and "ArrowEvalPython" not in plan
