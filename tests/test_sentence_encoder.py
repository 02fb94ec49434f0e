"""Sentence encoder tests using a stub model that maps each token to a three-dimensional embedding."""

from datetime import datetime

import numpy as np
import pytest

from debutcast.models.sentence_encoder import SentenceEncoder
from debutcast.plans.catalog import apply_embedding_sync
from debutcast.plans.descriptions import embed_products, semantic_pair_similarity
from tests.helpers import (
    write_input_tables,
    make_description_rows,
    make_match,
    sorted_tuples,
)

pytest.importorskip("onnxruntime")
tokenizers = pytest.importorskip("tokenizers")

TOKEN_EMBEDDINGS = {
    "[PAD]": [9, 9, 9],
    "[UNK]": [0, 0, 0],
    "[CLS]": [0, 0, 0],
    "sneaker": [1, 0, 0],
    "trainer": [1, 0, 0],
    "parka": [0, 1, 0],
    "scarf": [0, 0, 1],
}
FLOAT, INT64 = 1, 7


def encode_varint(value):
    return (
        bytes([value])
        if value < 128
        else bytes([value % 128 + 128]) + encode_varint(value // 128)
    )


def encode_protobuf_message(*fields):
    """Serialize (field number, value) pairs as a protobuf message."""
    encoded = b""
    for field_number, value in fields:
        if isinstance(value, int):
            encoded += encode_varint(field_number << 3) + encode_varint(value)
        else:
            encoded += (
                encode_varint(field_number << 3 | 2) + encode_varint(len(value)) + value
            )
    return encoded


def build_embedding_lookup_model(embeddings):
    """Build a serialized ONNX model that maps each token ID to its row of the embedding matrix."""

    def encode_value_info(name, elem_type):
        return encode_protobuf_message(
            (1, name),
            (2, encode_protobuf_message((1, encode_protobuf_message((1, elem_type))))),
        )

    weights = encode_protobuf_message(
        *((1, size) for size in embeddings.shape),
        (2, FLOAT),
        (8, b"table"),
        (9, embeddings.tobytes())
    )
    gather = encode_protobuf_message(
        (1, b"table"), (1, b"input_ids"), (2, b"vectors"), (4, b"Gather")
    )
    inputs = [
        (11, encode_value_info(name, INT64))
        for name in (b"input_ids", b"attention_mask")
    ]
    graph = encode_protobuf_message(
        (1, gather),
        (2, b"lookup"),
        (5, weights),
        *inputs,
        (12, encode_value_info(b"vectors", FLOAT))
    )
    return encode_protobuf_message(
        (1, 8), (7, graph), (8, encode_protobuf_message((2, 13)))
    )


@pytest.fixture(scope="module")
def encoder_dir(tmp_path_factory):
    model_dir = tmp_path_factory.mktemp("encoder")
    vocab = {token: token_id for token_id, token in enumerate(TOKEN_EMBEDDINGS)}
    tokenizer = tokenizers.Tokenizer(tokenizers.models.WordLevel(vocab, "[UNK]"))
    tokenizer.pre_tokenizer = tokenizers.pre_tokenizers.Whitespace()
    tokenizer.post_processor = tokenizers.processors.TemplateProcessing(
        "[CLS] $A", special_tokens=[("[CLS]", 2)]
    )
    tokenizer.enable_truncation(3)
    tokenizer.save(str(model_dir / "tokenizer.json"))
    (model_dir / "model.onnx").write_bytes(
        build_embedding_lookup_model(np.array(list(TOKEN_EMBEDDINGS.values()), "<f4"))
    )
    return str(model_dir)


def test_embedding_covers_full_text_and_ignores_padding(spark, encoder_dir):
    long_text = "parka " * 300 + "scarf " * 400
    texts = {
        "long": long_text,
        "short": "sneaker",
        "unknown": "zzz",
        "blank": " \n",
        "null": None,
    }
    products_df = spark.createDataFrame(
        list(texts.items()), "product_id string, description string"
    ).coalesce(1)
    assert dict(
        sorted_tuples(SentenceEncoder(encoder_dir, window=8).embed(products_df))
    ) == {
        "long": pytest.approx([0, 0.6, 0.8]),
        "short": [1, 0, 0],
        "unknown": [0, 0, 0],
        "blank": None,
        "null": None,
    }


def test_synonyms_are_scored_as_similar(spark, encoder_dir, tmp_path):
    data_dir = write_input_tables(
        tmp_path,
        new_products=make_description_rows("new_product_id", N="sneaker"),
        product_catalog=make_description_rows(
            "product_id", alike="trainer", unlike="parka"
        ),
        analog_matches=[
            make_match("N", product, None) for product in ("alike", "unlike", "ghost")
        ],
    )
    scored_df = semantic_pair_similarity(spark, data_dir, encoder_dir=encoder_dir)
    assert set(sorted_tuples(scored_df, "model")) == {("pretrained_encoder",)}
    assert sorted_tuples(scored_df.drop("model")) == [
        ("N", "alike", 1),
        ("N", "ghost", None),
        ("N", "unlike", 0),
    ]


def test_launched_product_is_embedded_once_from_catalog_description(
    spark, encoder_dir, tmp_path
):
    data_dir = write_input_tables(
        tmp_path,
        new_products=make_description_rows(
            "new_product_id", launched="scarf", new="sneaker"
        ),
        product_catalog=make_description_rows(
            "product_id", launched="parka", blank=" "
        ),
    )
    embeddings_df = embed_products(spark, data_dir, encoder_dir=encoder_dir)
    assert sorted_tuples(embeddings_df) == [("launched", [0, 1, 0]), ("new", [1, 0, 0])]


def test_embedding_sync_encodes_only_changed_products(spark, encoder_dir, tmp_path):
    edited_rows = make_description_rows(
        "product_id", rewritten="parka", added="scarf", deleted=None
    )
    edited_at = datetime(2026, 5, 1)
    data_dir = write_input_tables(
        tmp_path / "in",
        product_catalog=make_description_rows(
            "product_id", kept="scarf", rewritten="scarf", deleted="scarf"
        ),
        product_embeddings=[
            {"product_id": item, "embedding": [1, 2, 3]}
            for item in ("kept", "rewritten", "deleted")
        ],
        catalog_edits=[
            {
                **row,
                "edit_id": edit_id,
                "edited_at": edited_at,
                "is_delete": row["description"] is None,
            }
            for edit_id, row in enumerate(edited_rows)
        ],
    )
    for _ in range(2):
        synced_df = apply_embedding_sync(
            spark, data_dir, tmp_path / "out", encoder_dir=encoder_dir, dimensions=3
        )
        assert sorted_tuples(synced_df) == [
            ("added", [0, 0, 1]),
            ("kept", [1, 2, 3]),
            ("rewritten", [0, 1, 0]),
        ]
