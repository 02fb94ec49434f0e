"""Test the persisted description index against a full rebuild and brute-force search."""

import re
from datetime import datetime

import numpy as np
import pytest

from debutcast.models.text_model import TextModel
from debutcast.operators import vector_index
from debutcast.operators.description_index import DescriptionIndex
from debutcast.plans.descriptions import search_stored_index, sync_vector_index
from debutcast.sources.warehouse import Warehouse
from tests.helpers import (
    STATEMENTS,
    write_input_tables,
    make_description_rows,
    read_input_rows,
    run_sql,
    sorted_tuples,
)


@pytest.fixture(scope="module", params=["sample_dir", "awkward_dir"])
def synced(request, spark, tmp_path_factory):
    """Return the input directory, index warehouse and index entries after syncing in three batches."""
    data_dir = request.getfixturevalue(request.param)
    warehouse = Warehouse(spark, tmp_path_factory.mktemp("index"))
    return (
        data_dir,
        warehouse,
        sorted_tuples(sync_vector_index(spark, data_dir, warehouse.root, batches=3)),
    )


def encode_products(spark, warehouse, products):
    products_df = spark.createDataFrame(
        products, "product_id string, description string"
    )
    vectors = sorted_tuples(DescriptionIndex(warehouse).model.embed(products_df))
    return {
        product_id: np.float32(vector).astype(float)
        for product_id, vector in vectors
        if vector
    }


def test_synced_index_matches_full_rebuild_with_same_model(spark, synced):
    data_dir, warehouse, entries = synced
    merged_rows = sorted_tuples(
        run_sql(STATEMENTS["merge_catalog_edits"], data_dir),
        "product_id",
        "title",
        "description",
    )
    vectors = encode_products(
        spark, warehouse, [(product_id, text) for product_id, _, text in merged_rows]
    )
    original_texts = {
        row["product_id"]: row["description"] or ""
        for row in read_input_rows(data_dir, "product_catalog")
    }

    def get_sync_state(product_id, text):
        if not re.search("[a-z0-9]", original_texts.get(product_id, "").lower()):
            return "added"
        return "kept" if original_texts[product_id] == text else "refreshed"

    assert entries == [
        (*row, get_sync_state(row[0], row[2]), vectors[row[0]].tolist())
        for row in merged_rows
        if row[0] in vectors
    ]


@pytest.mark.parametrize("through_cells", [False, True])
def test_search_matches_brute_force(spark, synced, monkeypatch, through_cells):
    data_dir, warehouse, entries = synced
    if through_cells:
        monkeypatch.setattr(vector_index, "PAIRS_WORTH_AN_INDEX", float("-inf"))
        monkeypatch.setattr(vector_index, "REGION_ROWS", 50)
    ids, matrix = zip(
        *((row[0], row[4] / np.linalg.norm(row[4])) for row in entries if any(row[4]))
    )
    queries = [
        (row["new_product_id"], row["description"])
        for row in read_input_rows(data_dir, "new_products")
    ]
    expected = [
        (query_id, rank, ids[pos])
        for query_id, vector in encode_products(spark, warehouse, queries).items()
        if vector.any()
        for rank, pos in enumerate(
            np.argsort(
                -(matrix @ vector / np.linalg.norm(vector)).round(9), kind="stable"
            )[:3],
            1,
        )
    ]
    matches_df = search_stored_index(spark, data_dir, index_dir=warehouse.root)
    assert (
        sorted_tuples(
            matches_df, "query_product_id", "match_rank", "matched_product_id"
        )
        == expected
    )


def test_sync_embeds_only_new_or_changed_text_and_is_idempotent(
    spark, tmp_path, monkeypatch
):
    edits = make_description_rows(
        "product_id",
        retitled="wool sock",
        rewritten="wool hat",
        added="zzz",
        blanked="-",
        deleted=None,
    )
    data_dir = write_input_tables(
        tmp_path / "in",
        product_catalog=make_description_rows(
            "product_id",
            **dict.fromkeys(
                ["kept", "retitled", "rewritten", "blanked", "deleted"], "wool sock"
            )
        ),
    )
    sync_vector_index(spark, data_dir, str(tmp_path / "out"))
    edit_fields = {"edit_id": 1, "edited_at": datetime(2026, 5, 1), "title": "Fresh"}
    write_input_tables(
        tmp_path / "in",
        catalog_edits=[
            {**row, **edit_fields, "is_delete": row["description"] is None}
            for row in edits
        ],
    )

    embedded_ids, original_embed = [], TextModel.embed
    monkeypatch.setattr(
        TextModel,
        "embed",
        lambda model, df: embedded_ids.extend(sorted_tuples(df, "product_id"))
        or original_embed(model, df),
    )
    for _ in range(2):
        index_df = sync_vector_index(spark, data_dir, str(tmp_path / "out"), batches=1)
        assert embedded_ids == [("added",), ("rewritten",)]
        assert sorted_tuples(index_df, "product_id", "title", "sync_state") == [
            ("added", "Fresh", "added"),
            ("kept", None, "kept"),
            ("retitled", "Fresh", "kept"),
            ("rewritten", "Fresh", "refreshed"),
        ]
