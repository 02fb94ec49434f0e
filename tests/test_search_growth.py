"""Test that row replication in searches stays bounded regardless of the number of blocks and zones."""

import numpy as np
import pytest
from pyspark.sql import GroupedData

from debutcast.jobs import JOBS
from debutcast.operators import blocks, text_search, vector_index, vector_scan
from tests.helpers import (
    assert_same_rows,
    write_input_tables,
    launch,
    make_match,
    sorted_tuples,
)

PRODUCTS = 240

VECTOR_SEARCH_JOBS = [
    "match_rank_audit",
    "forecast_from_descriptions",
    "nearest_analogs_by_text",
    "refresh_forecasts_after_changes",
    "forecast_end_to_end_resumable",
    "create_blend_ratios",
]


@pytest.fixture(scope="module")
def scattered_dir(tmp_path_factory):
    # Synthetic data: with random vectors and words, an index can prune almost no candidates.
    rng = np.random.default_rng(5)
    indices = range(PRODUCTS)

    def make_products(id_column, prefix):
        texts = [
            " ".join(f"w{word}" for word in rng.integers(40, size=8)) for _ in indices
        ]
        return [
            {id_column: f"{prefix}{i}", "description": text}
            for i, text in enumerate(texts)
        ]

    return write_input_tables(
        tmp_path_factory.mktemp("scattered"),
        new_products=make_products("new_product_id", "N"),
        product_catalog=make_products("product_id", "P"),
        product_embeddings=[
            {"product_id": f"{prefix}{i}", "embedding": rng.normal(size=32).tolist()}
            for prefix in "NP"
            for i in indices
        ],
        analog_matches=[make_match(f"N{i}", f"P{i}", 0.5) for i in indices],
        monthly_actuals=[
            row for i in indices for row in launch(f"P{i}", 2025, 1, range(i, i + 6))
        ],
    )


@pytest.fixture
def shuffled_rows(spark, monkeypatch):
    """Shrink blocks and zones, and record the row count of every shuffle that co-locates blocks."""
    for module in (vector_scan, text_search):
        monkeypatch.setattr(module, "BLOCK_ROWS", 40)
    for module in (vector_index, text_search):
        monkeypatch.setattr(module, "PAIRS_WORTH_AN_INDEX", float("-inf"))
    monkeypatch.setattr(vector_index, "REGION_ROWS", 40)
    monkeypatch.setattr(text_search, "RARE_POSTINGS", 2)
    dataframe_cls = type(spark.range(0))
    row_counts = []
    original_cogroup = GroupedData.cogroup
    original_repartition_by_range = dataframe_cls.repartitionByRange

    def spy_cogroup(left, right):
        row_counts.append(
            sum(
                size
                for side in (left, right)
                for (size,) in sorted_tuples(side.count(), "count")
            )
        )
        return original_cogroup(left, right)

    def spy_repartition_by_range(df, *args):
        row_counts.append(df.count())
        return original_repartition_by_range(df, *args)

    monkeypatch.setattr(GroupedData, "cogroup", spy_cogroup)
    monkeypatch.setattr(dataframe_cls, "repartitionByRange", spy_repartition_by_range)
    return row_counts


def test_large_group_search_is_exact_with_bounded_replication(
    spark, shuffled_rows, monkeypatch
):
    vectors = np.random.default_rng(2).normal(size=(900, 4))
    vectors[::5] = vectors[0]
    rows = [
        (f"{i:03d}", [None, "a", "b"][i % 3], vector.tolist())
        for i, vector in enumerate(vectors)
    ]
    queries_df = spark.createDataFrame(
        rows, "query_id string, shelf string, vector array<double>"
    )
    candidates_df = queries_df.withColumnRenamed("query_id", "candidate_id")
    neighbors = vector_scan.nearest_within(
        queries_df, candidates_df, 3, ["shelf"]
    ).toArrow()
    assert neighbors.num_rows == 3 * 600
    assert max(shuffled_rows) <= 600

    monkeypatch.setattr(blocks, "MAX_COPIES", float("inf"))
    monkeypatch.setattr(vector_scan, "BLOCK_ROWS", 1000)
    assert_same_rows(
        neighbors, vector_scan.nearest_within(queries_df, candidates_df, 3, ["shelf"])
    )


def test_stored_index_search_is_exact_with_bounded_replication(
    spark, scattered_dir, shuffled_rows, tmp_path
):
    entries = sorted_tuples(
        JOBS["sync_vector_index"](spark, scattered_dir, str(tmp_path)),
        "product_id",
        "embedding",
    )
    matches_df = JOBS["search_stored_index"](
        spark, scattered_dir, index_dir=str(tmp_path)
    )
    rows = sorted_tuples(
        matches_df, "query_product_id", "match_rank", "match_score", "query_embedding"
    )
    assert len(rows) == 3 * PRODUCTS
    assert 0 < max(shuffled_rows) <= 3 * 2 * PRODUCTS

    catalog_vectors = np.array(
        [vector / np.linalg.norm(vector) for _, vector in entries]
    )
    for _, rank, score, vector in rows:
        assert score == pytest.approx(
            np.sort(catalog_vectors @ vector)[-rank] / np.linalg.norm(vector), abs=1e-9
        )
