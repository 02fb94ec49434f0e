"""Test vector search results against a brute-force baseline."""

import numpy as np
import pytest
from pyspark.sql.functions import lit

from debutcast.jobs import JOBS
from debutcast.operators import vector_index
from debutcast.operators.copies import search_deduplicated
from debutcast.operators.vector_index import VectorIndex
from debutcast.operators.vector_scan import nearest_within
from debutcast.plans.matching import (
    create_blend_ratios,
    nearest_analogs_approximate,
    nearest_analogs_with_hints,
)
from debutcast.sources.warehouse import Warehouse
from tests.helpers import (
    STATEMENTS,
    assert_same_rows,
    write_input_tables,
    run_sql,
    sorted_tuples,
    read_unit_vectors,
)

VECTOR_SEARCH_JOBS = [
    "create_blend_ratios",
    "suggest_like_cluster",
    "match_rank_audit",
    "nearest_analogs_with_hints",
    "backtest_analog_count",
    "stream_new_product_matches",
]


def create_vector_df(spark, id_column, vectors):
    rows = [(f"{i:04d}", vector.tolist()) for i, vector in enumerate(vectors)]
    return spark.createDataFrame(rows, f"{id_column} string, vector array<double>")


def compute_cosine_similarities(left, right):
    left, right = (
        matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
        for matrix in (left, right)
    )
    return np.stack([(vector * right).sum(axis=1) for vector in left])


@pytest.fixture(scope="module")
def clustered():
    """Return query and candidate vectors drawn from 12 clusters; a third of the candidates are identical."""
    rng = np.random.default_rng(7)
    centroids = rng.normal(size=(12, 8))
    vectors = centroids[rng.integers(12, size=360)] + rng.normal(
        scale=0.2, size=(360, 8)
    )
    vectors *= rng.uniform(0.1, 10, size=(360, 1))
    vectors[::3] = vectors[0]
    return vectors[:60], vectors[60:]


def get_expected_top_k_ids(queries, candidates, k):
    top_k = np.argsort(
        -compute_cosine_similarities(queries, candidates), axis=1, kind="stable"
    )[:, :k]
    return [
        (f"{query:04d}", rank + 1, f"{top_k[query, rank]:04d}")
        for query, rank in np.ndindex(top_k.shape)
    ]


@pytest.mark.parametrize("k", [1, 4])
def test_block_scan_is_exact_and_breaks_ties_by_id(spark, clustered, many_tasks, k):
    result_df = nearest_within(
        create_vector_df(spark, "query_id", clustered[0]),
        create_vector_df(spark, "candidate_id", clustered[1]),
        k,
    )
    assert sorted_tuples(
        result_df, "query_id", "rank", "candidate_id"
    ) == get_expected_top_k_ids(*clustered, k)


@pytest.mark.parametrize("k", [3, 25])
def test_index_search_is_exact(spark, clustered, many_tasks, k):
    index = VectorIndex.build(
        create_vector_df(spark, "candidate_id", clustered[1]), cells=40
    )
    result_df = index.nearest(create_vector_df(spark, "query_id", clustered[0]), k)
    assert sorted_tuples(
        result_df, "query_id", "rank", "candidate_id"
    ) == get_expected_top_k_ids(*clustered, k)


def test_index_search_is_exact_with_centroids_trained_on_sample(
    spark, clustered, monkeypatch
):
    monkeypatch.setattr(vector_index, "TRAINING_ROWS_PER_CELL", 4)
    index = VectorIndex.build(
        create_vector_df(spark, "candidate_id", clustered[1]), cells=12
    ).materialized()
    result_df = index.nearest(create_vector_df(spark, "query_id", clustered[0]), 3)
    assert sorted_tuples(
        result_df, "query_id", "rank", "candidate_id"
    ) == get_expected_top_k_ids(*clustered, 3)


def test_count_closer_is_exact_and_prunes_most_cells(spark, clustered, monkeypatch):
    monkeypatch.setattr(vector_index, "REGION_ROWS", 1)
    index = VectorIndex.build(
        create_vector_df(spark, "candidate_id", clustered[1]), cells=40
    )
    queries_df = create_vector_df(spark, "query_id", clustered[0]).withColumn(
        "floor", lit(0.95)
    )
    closer_counts = (compute_cosine_similarities(*clustered) > 0.95).sum(axis=1)
    expected = [
        (f"{query:04d}", count) for query, count in enumerate(closer_counts) if count
    ]
    assert sorted_tuples(index.count_closer(queries_df)) == expected
    routes_df, members_df = index.reachable_zones(queries_df)
    assert (
        routes_df.count()
        < 0.3 * len(closer_counts) * members_df.select("zone").distinct().count()
    )


def test_grouped_search_is_exact_and_prunes_most_pairs(spark, monkeypatch):
    monkeypatch.setattr(vector_index, "PAIRS_WORTH_AN_INDEX", 0)
    monkeypatch.setattr(vector_index, "REGION_ROWS", 100)
    rng = np.random.default_rng(1)
    scored_pair_count = spark.sparkContext.accumulator(0)
    vectors = rng.normal(size=(25, 16))[rng.integers(25, size=4400)] + rng.normal(
        0, 0.15, (4400, 16)
    )

    def zero_bonus_spy(queries, candidates):
        scored_pair_count.add(queries.num_rows * candidates.num_rows)
        return lambda chunk: np.zeros(
            (chunk.stop - chunk.start, candidates.num_rows), np.float32
        )

    queries_df = create_vector_df(spark, "query_id", vectors[:400]).selectExpr(
        "*", "query_id % 2 AS shelf", "0D AS top_bonus"
    )
    candidates_df = create_vector_df(spark, "candidate_id", vectors[400:]).selectExpr(
        "*", "candidate_id % 2 AS shelf"
    )
    result_df = vector_index.nearest(
        queries_df, candidates_df, 3, ["shelf"], zero_bonus_spy
    )
    assert_same_rows(result_df, nearest_within(queries_df, candidates_df, 3, ["shelf"]))
    assert 0 < scored_pair_count.value < 0.25 * 400 * 2000


def test_exact_and_approximate_searches_share_one_stored_index(
    spark, awkward_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(vector_index, "PAIRS_WORTH_AN_INDEX", float("-inf"))
    for job in (
        "create_blend_ratios",
        "forecast_end_to_end_resumable",
        "nearest_analogs_approximate",
    ):
        JOBS[job](spark, awkward_dir, str(tmp_path))
        assert (
            len(Warehouse(spark, tmp_path).table("catalog_index_members").versions())
            == 1
        )


def test_match_count_is_configurable(spark, sample_dir):
    match_counts_df = (
        create_blend_ratios(spark, sample_dir, matches=5)
        .groupBy("query_product_id")
        .count()
    )
    assert set(sorted_tuples(match_counts_df, "count")) == {(5,)}


@pytest.mark.parametrize("tables", ["large_dir", "awkward_dir"])
def test_approximate_search_has_high_recall(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    queries = read_unit_vectors(data_dir, "new_products", "new_product_id")
    candidates = read_unit_vectors(data_dir, "product_catalog", "product_id")
    scores = dict(
        zip(
            queries,
            compute_cosine_similarities(
                np.stack(list(queries.values())), np.stack(list(candidates.values()))
            ),
        )
    )
    candidate_indices = {candidate: i for i, candidate in enumerate(candidates)}

    actual = sorted_tuples(nearest_analogs_approximate(spark, data_dir))
    assert [row[:2] for row in actual] == [
        (query, rank) for query in sorted(queries) for rank in (1, 2, 3)
    ]
    assert actual == sorted(actual, key=lambda row: (row[0], -row[3], row[2]))
    assert len({(query, candidate) for query, _, candidate, _ in actual}) == len(actual)
    assert all(
        score == pytest.approx(scores[query][candidate_indices[candidate]], abs=1e-12)
        for query, _, candidate, score in actual
    )
    assert (
        np.mean(
            [
                score >= np.partition(scores[query], -3)[-3] - 1e-6
                for query, _, _, score in actual
            ]
        )
        >= 0.95
    )


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_approximate_search_returns_all_ranks_and_respects_hints(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    key_columns = ("query_product_id", "matched_product_id")
    expected = run_sql(STATEMENTS["nearest_analogs_with_hints"], data_dir)
    actual = nearest_analogs_with_hints(spark, data_dir, recall=0.95).toArrow()
    assert sorted_tuples(actual, "query_product_id", "match_rank") == sorted_tuples(
        expected, "query_product_id", "match_rank"
    )
    assert (
        len(
            set(sorted_tuples(actual, *key_columns))
            & set(sorted_tuples(expected, *key_columns))
        )
        >= 0.9 * expected.num_rows
    )
    assert set(sorted_tuples(actual, *key_columns)) <= set(
        sorted_tuples(
            nearest_analogs_with_hints(spark, data_dir, matches=1000), *key_columns
        )
    )


def test_vectors_are_deduplicated_before_search(spark, clustered):
    def search(queries_df, candidates_df):
        assert (queries_df.count(), candidates_df.count()) == (40 + 1, 200 + 3)
        return nearest_within(queries_df, candidates_df, 3)

    queries_df = create_vector_df(spark, "query_id", clustered[0])
    candidates_df = create_vector_df(spark, "candidate_id", clustered[1])
    result_df = search_deduplicated(search, queries_df, candidates_df, 3, "vector")
    assert sorted_tuples(
        result_df, "query_id", "rank", "candidate_id"
    ) == get_expected_top_k_ids(*clustered, 3)


def test_approximate_search_falls_back_to_full_search_with_too_few_candidates(
    spark, clustered
):
    index = VectorIndex.build(
        create_vector_df(spark, "candidate_id", clustered[1]), cells=100
    )
    result_df = index.approximate_nearest(
        create_vector_df(spark, "query_id", clustered[0]), k=20, recall=0.0
    )
    assert result_df.count() == 20 * len(clustered[0])


def test_stored_index_is_reused_until_catalog_changes(spark, tmp_path):
    def make_embedding(product_id, slope):
        return {"product_id": product_id, "embedding": [1.0, slope] + [0.0] * 30}

    def search():
        return sorted_tuples(
            nearest_analogs_approximate(spark, data_dir, warehouse.root),
            "match_rank",
            "matched_product_id",
        )

    warehouse = Warehouse(spark, tmp_path / "out")
    data_dir = write_input_tables(
        tmp_path / "in",
        new_products=[{"new_product_id": "N"}],
        product_catalog=[{"product_id": "far"}],
        product_embeddings=[
            make_embedding("N", 0.0),
            make_embedding("far", 2.0),
            make_embedding("near", 0.1),
        ],
    )
    assert search() == search() == [(1, "far")]
    assert len(warehouse.table("catalog_index_members").versions()) == 1
    write_input_tables(tmp_path / "in", product_catalog=[{"product_id": "near"}])
    assert search() == [(1, "near"), (2, "far")]


@pytest.mark.parametrize("job", ["suggest_like_cluster", "stream_new_product_matches"])
def test_recall_below_one_returns_most_exact_matches(spark, sample_dir, job):
    expected = run_sql(STATEMENTS[job], sample_dir)
    key_columns = expected.column_names[:2]
    actual = sorted_tuples(JOBS[job](spark, sample_dir, recall=0.98), *key_columns)
    assert (
        len(set(actual) & set(sorted_tuples(expected, *key_columns)))
        >= 0.9 * expected.num_rows
    )
