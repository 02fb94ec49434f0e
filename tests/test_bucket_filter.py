"""Test that the Jaccard similarity join shuffles only buckets that may contain a query."""

import numpy as np

from debutcast.operators import text_overlap
from tests.helpers import sorted_tuples


def test_filter_prunes_unqueried_buckets_and_keeps_all_pairs_when_saturated(
    spark, monkeypatch
):
    # Synthetic data: candidates are random words, and each query is a candidate plus one extra word.
    rng = np.random.default_rng(6)
    texts = [
        " ".join(f"w{word}" for word in rng.choice(5000, 20, replace=False))
        for _ in range(400)
    ]
    rows = [(f"{i:03d}", text) for i, text in enumerate(texts)]
    candidates_df = spark.createDataFrame(
        rows, "candidate_id string, description string"
    )
    queries_df = spark.createDataFrame(
        [(row_id, f"{text} new") for row_id, text in rows[:20]],
        ["query_id", "description"],
    )
    posting_counts = []
    original_salted_join = text_overlap.salted_join

    def salted_join_spy(left, right, key, right_id):
        if key == "bucket":
            posting_counts.append(right.count())
        return original_salted_join(left, right, key, right_id)

    monkeypatch.setattr(text_overlap, "salted_join", salted_join_spy)
    expected, (bands, _) = [
        (row_id, row_id, 20 / 21) for row_id, _ in rows[:20]
    ], text_overlap.choose_band_layout(0.6, 20)
    assert (
        sorted_tuples(
            text_overlap.jaccard_similarity_join(queries_df, candidates_df, 0.6)
        )
        == expected
    )
    assert posting_counts[0] < 0.1 * 400 * bands

    monkeypatch.setattr(text_overlap, "SEGMENT_BYTES", 1)
    monkeypatch.setattr(text_overlap, "MAX_SEGMENTS", 3)
    assert (
        sorted_tuples(
            text_overlap.jaccard_similarity_join(queries_df, candidates_df, 0.6)
        )
        == expected
    )
    assert posting_counts[1] > 0.9 * 400 * bands
