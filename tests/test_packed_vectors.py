"""Tests that packed term vectors are compact and give exact cosine similarities for every term encoding."""

import numpy as np
import pytest

from debutcast.operators import term_vectors, text_search
from debutcast.plans.descriptions import nearest_analogs_by_text
from tests.helpers import (
    STATEMENTS,
    assert_same_rows,
    write_input_tables,
    make_description_rows,
    run_sql,
)


@pytest.fixture(scope="module")
def worded_dir(tmp_path_factory):
    # Synthetic data: 50 random words per text, plus a term whose count overflows the short encoding.
    rng = np.random.default_rng(4)
    texts = [
        " ".join(f"w{word}" for word in rng.choice(300, 50, replace=False))
        for _ in range(60)
    ]
    catalog = {f"P{i}": text for i, text in enumerate(texts[10:])}
    new_products = {f"N{i}": text for i, text in enumerate(texts[:10])}
    return write_input_tables(
        tmp_path_factory.mktemp("worded"),
        product_catalog=make_description_rows(
            "product_id", **catalog, long="w1 " * 20_000 + "w2 " * 16_383
        ),
        new_products=make_description_rows(
            "new_product_id", **new_products, long="w2 " * 16_384 + texts[0]
        ),
    )


def test_common_terms_pack_into_under_five_bytes_each(spark, worded_dir, monkeypatch):
    bytes_per_vector = []
    original_scan = text_search._scan

    def spy_scan(queries_df, candidates_df, *args):
        vectors = candidates_df.select("vector").toArrow()
        bytes_per_vector.append(vectors.nbytes / vectors.num_rows)
        return original_scan(queries_df, candidates_df, *args)

    monkeypatch.setattr(text_search, "_scan", spy_scan)
    nearest_analogs_by_text(spark, worded_dir)
    assert 0 < max(bytes_per_vector) < 5 * 50


@pytest.mark.parametrize("common_terms", [0, 100, 1000])
def test_scores_do_not_depend_on_which_terms_are_common(
    spark, worded_dir, monkeypatch, common_terms
):
    monkeypatch.setattr(term_vectors, "COMMON_TERMS", common_terms)
    expected = run_sql(STATEMENTS["nearest_analogs_by_text"], worded_dir)
    assert_same_rows(nearest_analogs_by_text(spark, worded_dir), expected)
