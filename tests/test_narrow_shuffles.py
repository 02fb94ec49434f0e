"""Tests that texts, vectors and sales are shuffled only when needed, without changing results."""

import pytest
from pyspark.sql import GroupedData
from pyspark.sql.functions import array, col, concat, floor, greatest, lit, nullif

from debutcast.functions import key_filter
from debutcast.models.text_model import TextModel, fit_term_vectors
from debutcast.operators import copies, matches, signatures, term_vectors
from debutcast.plans.matching import create_blend_ratios
from debutcast.session import materialize
from debutcast.sources import tables
from debutcast.sources.warehouse import Warehouse
from tests.helpers import (
    assert_same_rows,
    write_input_tables,
    launch,
    make_match,
    sorted_tuples,
)


@pytest.fixture
def rows_passed(monkeypatch):
    """Return a helper that patches a function to record the row count of one argument on each call."""

    def install_spy(target, name, arg_index):
        row_counts = []
        original_func = getattr(target, name)
        monkeypatch.setattr(
            target,
            name,
            lambda *args: row_counts.append(args[arg_index].count())
            or original_func(*args),
        )
        return row_counts

    return install_spy


@pytest.mark.parametrize("words", [1, 16, key_filter.FILTER_WORDS])
def test_bloom_filter_splits_rows_without_false_negatives(spark, monkeypatch, words):
    monkeypatch.setattr(key_filter, "FILTER_WORDS", words)
    df = spark.range(2000).select("id", nullif(col("id") % 1000, lit(0)).alias("key"))
    matching_df = df.filter("id % 10 = 0")
    keys_df = matching_df.select(col("key").cast("int"))
    filtered_df = key_filter.bloom_semi_join(df, keys_df)
    assert set(sorted_tuples(matching_df)) <= set(sorted_tuples(filtered_df))
    assert_same_rows(filtered_df.union(key_filter.bloom_anti_join(df, keys_df)), df)


def test_shared_rare_terms_are_shuffled_once(spark, monkeypatch):
    # Synthetic data: groups of ten texts with two group-specific terms, plus many texts with one out-of-vocabulary term.
    texts = (
        [f"wool sock a{i % 40} b{i % 40}" for i in range(400)]
        + ["wool zzz"] * 600
        + [None, "-"]
    )
    products_df = spark.createDataFrame(
        list(enumerate(texts)), "number int, description string"
    )
    terms_df = materialize(
        fit_term_vectors(products_df.filter("number < 400"), dimensions=4)
    )
    expected = TextModel.from_rows(terms_df, 4).embed(products_df).toArrow()
    group_sizes = []
    original_cogroup = GroupedData.cogroup

    def spy_cogroup(left, right):
        group_sizes.extend(
            [size for (size,) in sorted_tuples(side.count(), "count")]
            for side in (left, right)
        )
        return original_cogroup(left, right)

    monkeypatch.setattr(GroupedData, "cogroup", spy_cogroup)
    monkeypatch.setattr(term_vectors, "COMMON_TERMS", 8)
    monkeypatch.setattr(term_vectors, "SHARD_BYTES", 4000)
    assert_same_rows(TextModel.from_rows(terms_df, 4).embed(products_df), expected)
    texts_per_shard, terms_per_shard = group_sizes
    assert sum(terms_per_shard) == 80
    assert max(texts_per_shard) < 200


def test_table_read_joins_only_rows_affected_by_merges(
    spark, tmp_path, monkeypatch, rows_passed
):
    monkeypatch.setattr(tables, "FILTERED_BYTES", 0)
    df = spark.range(5000, numPartitions=1).select(
        nullif("id", lit(0)).alias("key"), col("id").alias("value")
    )
    updates_df = df.filter("value < 10").withColumn("value", -1 - col("value"))
    table = tables.Table(spark, str(tmp_path), ["key"])
    table.overwrite(df)
    table.merge(updates_df, touched=df.filter("value < 20"))
    row_counts = rows_passed(tables.Table, "_newest", 1)
    assert_same_rows(
        tables.Table(spark, str(tmp_path)).read(),
        df.filter("value >= 20").union(updates_df),
    )
    assert 0 < max(row_counts) < 50


def test_descriptions_are_joined_only_for_matched_products(spark, rows_passed):
    id_col = col("id").cast("string")
    description_col = concat(lit("sock "), "id").alias("description")
    catalog_df = spark.range(2000).select(
        id_col.alias("product_id"), id_col.alias("title"), description_col
    )
    new_products_df = spark.range(1).select(
        id_col.alias("new_product_id"), description_col
    )
    matches_df = spark.range(3).select(
        lit("0").alias(matches.QUERY_ID_COL), id_col.alias(matches.MATCH_ID_COL)
    )
    row_counts = rows_passed(matches, "lookup", 1)
    scored_df = matches.with_similarity(matches_df, new_products_df, catalog_df)
    assert sorted_tuples(scored_df) == [
        ("0", "0", 1.0),
        ("0", "1", 1 / 3),
        ("0", "2", 1 / 3),
    ]
    assert 0 < max(row_counts) < 10


def test_only_vectors_with_many_duplicates_are_ranked(spark, rows_passed):
    vector_col = array(greatest(floor(col("id") / 2), lit(9))).alias("vector")
    candidates_df = spark.range(2000).select(
        col("id").alias("candidate_id"), vector_col
    )
    expected_df = copies.first_copies(candidates_df, 3, "vector")
    row_counts = rows_passed(copies, "first_copies", 0)
    assert_same_rows(
        copies.limit_materialized_duplicates(candidates_df, 3, "vector"), expected_df
    )
    assert 20 <= max(row_counts) < 30


def test_sales_curves_are_built_only_for_matched_items(spark, tmp_path, rows_passed):
    sales = [row for i in range(300) for row in launch(f"P{i}", 2025, 1, [i] * 6)]
    inputs = Warehouse(
        spark,
        write_input_tables(
            tmp_path, monthly_actuals=sales, analog_matches=[make_match("N", "P7", 0.5)]
        ),
    )
    row_counts = rows_passed(signatures, "monthly_curves", 0)
    signatures_df = signatures.monthly_signatures(
        inputs.read("analog_matches"), inputs.read("monthly_actuals")
    )
    assert sorted_tuples(signatures_df, "normalized_month", "scale_units") == [
        (month, 42.0) for month in range(6)
    ]
    assert 6 <= max(row_counts) < 30
