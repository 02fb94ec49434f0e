"""Tests that the rank audit avoids redundant vector shuffles and dot products. All test data is synthetic."""

import numpy as np
import pytest

from debutcast.operators import analog_search, blocks, vector_scan
from debutcast.plans.matching import match_rank_audit
from tests.helpers import (
    STATEMENTS,
    assert_same_rows,
    write_input_tables,
    make_match,
    run_sql,
    sorted_tuples,
)

NEW_PRODUCTS, MATCHES, CATALOG = 40, 3, 400


@pytest.fixture(scope="module")
def matched_dir(tmp_path_factory):
    rng = np.random.default_rng(4)
    new_ids = [f"N{i}" for i in range(NEW_PRODUCTS)]
    catalog_ids = [f"P{i}" for i in range(CATALOG)]
    return write_input_tables(
        tmp_path_factory.mktemp("matched"),
        product_catalog=[{"product_id": product} for product in catalog_ids],
        product_embeddings=[
            {"product_id": product, "embedding": rng.normal(size=32).tolist()}
            for product in new_ids + catalog_ids
        ],
        analog_matches=[
            make_match(query_id, matched_id, 0.5)
            for query_id, matched_id in zip(new_ids * MATCHES, catalog_ids)
        ],
    )


def test_vectors_are_joined_only_for_matched_products(spark, matched_dir, monkeypatch):
    row_counts = []
    original_lookup = analog_search.lookup
    monkeypatch.setattr(
        analog_search,
        "lookup",
        lambda *args: row_counts.append(args[1].count()) or original_lookup(*args),
    )
    assert_same_rows(
        match_rank_audit(spark, matched_dir),
        run_sql(STATEMENTS["match_rank_audit"], matched_dir),
    )
    assert row_counts == [NEW_PRODUCTS * MATCHES, NEW_PRODUCTS]


@pytest.mark.parametrize("block_rows", [30, vector_scan.BLOCK_ROWS])
def test_catalog_is_scored_about_once_per_query_product(
    spark, matched_dir, monkeypatch, block_rows
):
    scored_pairs = spark.sparkContext.accumulator(0)
    original_compare_blocks = blocks.compare_blocks

    def spy_compare_blocks(queries, candidates, kernel, *args):
        def spy_kernel(left, right):
            scored_pairs.add(
                len({tuple(vector) for vector in left["vector"].to_pylist()})
                * right.num_rows
            )
            return kernel(left, right)

        return original_compare_blocks(queries, candidates, spy_kernel, *args)

    monkeypatch.setattr(vector_scan, "compare_blocks", spy_compare_blocks)
    monkeypatch.setattr(vector_scan, "BLOCK_ROWS", block_rows)
    assert_same_rows(
        match_rank_audit(spark, matched_dir),
        run_sql(STATEMENTS["match_rank_audit"], matched_dir),
    )
    assert 0 < scored_pairs.value < 1.2 * NEW_PRODUCTS * CATALOG


@pytest.mark.parametrize("stretch_rows", [1, 3, 100])
def test_ranking_handles_duplicates_near_ties_and_invalid_rows(
    spark, tmp_path, monkeypatch, stretch_rows
):
    monkeypatch.setattr(vector_scan, "STRETCH_ROWS", stretch_rows)
    slopes = {
        "N": 0.0,
        "twin": 0.0,
        "near": 0.5,
        "copy": 0.5,
        "next": 0.5000001,
        "far": 9.0,
        "broken": float("nan"),
    }
    vectors = {product: [1.0, slope] + [0.0] * 30 for product, slope in slopes.items()}
    catalog_ids = ["near", "copy", "next", "far", "broken", "blank"]
    data_dir = write_input_tables(
        tmp_path,
        product_catalog=[{"product_id": product} for product in catalog_ids],
        product_embeddings=[
            {"product_id": product, "embedding": vectors.get(product)}
            for product in [*slopes, "blank", None]
        ],
        analog_matches=[
            *(
                make_match("N", matched_id, None)
                for matched_id in [*catalog_ids, "near", "twin", "unknown", None]
            ),
            *(
                make_match(query_id, "next", 0.5)
                for query_id in ("twin", "blank", "unknown", None)
            ),
        ],
    )
    ranks = sorted_tuples(
        match_rank_audit(spark, data_dir),
        "query_product_id",
        "matched_product_id",
        "true_rank",
    )
    assert ranks == [
        ("N", "copy", 1),
        ("N", "far", 4),
        ("N", "near", 1),
        ("N", "next", 3),
        ("twin", "next", 3),
    ]
