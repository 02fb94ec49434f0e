"""Tests for text search against brute-force references and for text model quality."""

import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from debutcast.functions import sparse_vectors
from debutcast.functions.term_counts import count_terms
from debutcast.functions.text import has_tokens, tokens
from debutcast.models.text_model import TextModel
from debutcast.operators import term_vectors, text_overlap, text_search
from debutcast.plans import descriptions
from debutcast.sources.warehouse import Warehouse
from tests.awkward_tables import EDGE_CASE_TEXTS
from tests.helpers import (
    STATEMENTS,
    assert_same_rows,
    write_input_tables,
    make_description_rows,
    read_input_rows,
    make_match,
    run_sql,
    sorted_tuples,
)


def reference_jaccard_pairs(data_dir, threshold):
    def read_token_sets(table, id_column):
        rows = read_input_rows(data_dir, table)
        return {
            row[id_column]: set(
                re.findall("[a-z0-9]+", (row["description"] or "").lower())
            )
            for row in rows
        }

    catalog = read_token_sets("product_catalog", "product_id")
    return {
        (query, product): len(query_tokens & product_tokens)
        / len(query_tokens | product_tokens)
        for query, query_tokens in read_token_sets(
            "new_products", "new_product_id"
        ).items()
        for product, product_tokens in catalog.items()
        if query_tokens
        and len(query_tokens & product_tokens) / len(query_tokens | product_tokens)
        >= threshold
    }


@pytest.mark.parametrize("icu", ["true", "false"])
def test_count_terms_matches_spark_tokenization(spark, configure, icu):
    configure({"spark.sql.icu.caseMappings.enabled": icu})
    uppercase_chars = [
        char for char in map(chr, range(0x20000)) if char.lower() != char
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "b a B\x00a 2in1",
        *uppercase_chars,
        "x".join(uppercase_chars),
    ]
    tokens_df = spark.createDataFrame(
        [(text,) for text in texts], "text string"
    ).select(tokens("text"), has_tokens("text"))
    term_counts = count_terms(pa.array(texts))
    terms = term_counts.per_text(term_counts.terms.take(term_counts.term)).to_pylist()
    counts = term_counts.per_text(term_counts.count).to_pylist()
    for (spark_tokens, spark_has_tokens), *terms_and_counts in zip(
        tokens_df.collect(), terms, counts, strict=True
    ):
        assert list(zip(*terms_and_counts)) == sorted(Counter(spark_tokens).items())
        assert bool(spark_has_tokens) == bool(spark_tokens)


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
@pytest.mark.parametrize(
    "join_cost", [1, 20, 10**6], ids=["mostly joined", "mixed", "all scanned"]
)
def test_pruned_text_search_is_exact(spark, request, monkeypatch, tables, join_cost):
    monkeypatch.setattr(text_search, "PAIRS_WORTH_AN_INDEX", 0)
    monkeypatch.setattr(text_search, "SCANNED_PER_JOINED_PAIR", join_cost)
    monkeypatch.setattr(text_search, "RARE_POSTINGS", 8)
    monkeypatch.setattr(sparse_vectors, "DENSE_TERMS", 5)
    data_dir = request.getfixturevalue(tables)
    expected = run_sql(STATEMENTS["nearest_analogs_by_text"], data_dir)
    assert_same_rows(descriptions.nearest_analogs_by_text(spark, data_dir), expected)


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_lsh_banding_has_high_recall_and_no_false_positives(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    expected = reference_jaccard_pairs(data_dir, 0.6)
    rows = sorted_tuples(descriptions.similar_descriptions_approximate(spark, data_dir))
    actual = {(query, product): score for query, product, score in rows}
    assert len(actual) == len(rows) >= 0.95 * len(expected) > 0
    assert actual.items() <= expected.items()
    assert all(pair in actual for pair, score in expected.items() if score == 1)


def test_splitting_skewed_buckets_preserves_all_pairs(spark, awkward_dir, many_tasks):
    actual = sorted_tuples(
        descriptions.similar_descriptions_approximate(
            spark, awkward_dir, threshold=0.4, miss_rate=1e-9
        )
    )
    assert actual == sorted(
        (*pair, score)
        for pair, score in reference_jaccard_pairs(awkward_dir, 0.4).items()
    )


def test_term_in_every_description_has_zero_weight(spark, tmp_path):
    data_dir = write_input_tables(
        tmp_path,
        product_catalog=make_description_rows(
            "product_id", A="sock", B="Wool sock wool", C=None
        ),
        new_products=make_description_rows("new_product_id", N="sock"),
    )
    assert sorted_tuples(descriptions.catalog_term_vectors(spark, data_dir)) == [
        ("A", "sock", 1, 0.0),
        ("B", "sock", 1, 0.0),
        ("B", "wool", 2, 1.0),
    ]
    assert descriptions.nearest_analogs_by_text(spark, data_dir).isEmpty()


def test_nearest_embedding_predicts_subcategory(spark, sample_dir):
    rows = sorted_tuples(descriptions.learn_description_embeddings(spark, sample_dir))
    vectors = {product: vector for _, product, vector in rows if vector and any(vector)}
    assert np.linalg.norm(list(vectors.values()), axis=1) == pytest.approx(1)

    catalog = [
        row
        for row in read_input_rows(sample_dir, "product_catalog")
        if row["product_id"] in vectors
    ]
    matrix = np.array([vectors[row["product_id"]] for row in catalog])
    subcategory_matches = [
        catalog[np.argmax(matrix @ vectors[row["new_product_id"]])]["subcategory"]
        == row["subcategory"]
        for row in read_input_rows(sample_dir, "new_products")
        if row["new_product_id"] in vectors
    ]
    assert np.mean(subcategory_matches) > 0.7


def test_embeddings_for_blank_out_of_vocabulary_and_equivalent_texts(spark, tmp_path):
    data_dir = write_input_tables(
        tmp_path / "in",
        product_catalog=make_description_rows(
            "product_id", A="wool sock", B="sock", blank=" - "
        ),
        new_products=make_description_rows(
            "new_product_id", same="WOOL, Sock!", unknown="parka", null=None
        ),
    )
    outputs = Warehouse(spark, tmp_path / "out")
    embeddings_df = descriptions.learn_description_embeddings(
        spark, data_dir, outputs.root
    )
    vectors = dict(sorted_tuples(embeddings_df, "product_id", "embedding"))
    assert vectors["blank"] is None and vectors["null"] is None
    assert vectors["unknown"] == [0.0] * 64
    assert vectors["same"] == vectors["A"]
    assert np.linalg.norm(vectors["B"]) == pytest.approx(1)

    texts_df = (
        Warehouse(spark, data_dir)
        .read("new_products")
        .select("new_product_id", "description")
    )
    assert (
        dict(
            sorted_tuples(
                TextModel.from_rows(outputs.read("text_model")).embed(texts_df)
            )
        )["same"]
        == vectors["same"]
    )


def test_paraphrases_without_shared_tokens_are_similar(spark, tmp_path):
    rng = np.random.default_rng(3)
    topics = [[f"theme{topic}word{word}" for word in range(8)] for topic in range(70)]
    catalog = {
        f"P{i}": " ".join(rng.choice(topics[i % 70], 5, replace=False))
        for i in range(700)
    }
    catalog.update(
        reworded=" ".join(topics[0][4:]), unrelated=" ".join(topics[1][4:]), blank=""
    )
    data_dir = write_input_tables(
        tmp_path,
        product_catalog=make_description_rows("product_id", **catalog),
        new_products=make_description_rows("new_product_id", N=" ".join(topics[0][:4])),
        analog_matches=[
            make_match("N", item, None)
            for item in ("reworded", "reworded", "unrelated", "blank", "ghost")
        ],
    )
    rows = sorted_tuples(
        descriptions.semantic_pair_similarity(spark, data_dir),
        "matched_product_id",
        "semantic_similarity",
    )
    scores = dict(rows)
    assert len(rows) == 4 and scores["blank"] is None and scores["ghost"] is None
    assert 0.8 < scores["reworded"] <= 1 and 0 <= scores["unrelated"] < 0.3


@pytest.mark.parametrize(
    "job",
    [
        "catalog_term_vectors",
        "nearest_analogs_by_text",
        "similar_descriptions_approximate",
    ],
)
def test_catalog_without_tokens_returns_no_rows(spark, tmp_path, job):
    catalog = make_description_rows("product_id", A=None, B="軽い")
    new_products = make_description_rows("new_product_id", N="sock", M="")
    data_dir = write_input_tables(
        tmp_path, product_catalog=catalog, new_products=new_products
    )
    assert getattr(descriptions, job)(spark, data_dir).isEmpty()


def test_new_products_without_tokens_have_no_matches(spark, tmp_path):
    catalog = make_description_rows("product_id", A="sock", B="boot")
    new_products = make_description_rows("new_product_id", N=None)
    data_dir = write_input_tables(
        tmp_path, product_catalog=catalog, new_products=new_products
    )
    assert descriptions.nearest_analogs_by_text(spark, data_dir).isEmpty()


def test_band_layout_bounds_miss_rate_and_random_collisions():
    for num_texts in (10**4, 10**6, 10**8, 10**10):
        num_bands, hashes_per_band = text_overlap.choose_band_layout(0.6, num_texts)
        assert (1 - 0.6**hashes_per_band) ** num_bands <= text_overlap.MISS_RATE
        assert (
            num_texts * text_overlap.BASELINE_SIMILARITY**hashes_per_band
            < 2 * text_overlap.RANDOM_COLLISIONS_PER_BAND
        )


def test_vocabulary_includes_rare_and_long_terms(spark, tmp_path):
    texts = {
        f"P{i}": " ".join(f"t{i}x{word}" for word in range(10)) for i in range(14_000)
    }
    data_dir = write_input_tables(
        tmp_path,
        product_catalog=make_description_rows("product_id", **texts, long="w" * 41),
        new_products=make_description_rows("new_product_id", same=texts["P13999"]),
    )
    vectors = dict(sorted_tuples(descriptions.embed_products(spark, data_dir)))
    assert np.linalg.norm(list(vectors.values()), axis=1) == pytest.approx(
        np.ones(14_002)
    )
    assert vectors["same"] == vectors["P13999"]


def test_similarities_do_not_depend_on_which_terms_are_broadcast(
    spark, awkward_dir, monkeypatch
):
    def compute_cosine_similarities():
        vectors = np.array(
            [
                row[2]
                for row in sorted_tuples(
                    descriptions.learn_description_embeddings(spark, awkward_dir)
                )
                if row[2]
            ]
        )
        return vectors @ vectors.T

    full_broadcast_similarities = compute_cosine_similarities()
    monkeypatch.setattr(term_vectors, "COMMON_TERMS", 8)
    assert compute_cosine_similarities() == pytest.approx(
        full_broadcast_similarities, abs=1e-6
    )
