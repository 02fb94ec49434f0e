from __future__ import annotations

import random
import struct
from itertools import product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from debutcast.llm.piece_lattice import occurrence_ranges, suffix_array
from debutcast.llm.piece_vocabulary import PieceVocabulary
from debutcast.llm.sentence_pieces import Codec, SentencePieces
from debutcast.llm.subwords import tokenizer_path
from tests.llm.corpus import as_multiset, documents, edge_case_rows


@pytest.fixture(scope="module")
def vocabulary():
    return PieceVocabulary(Path(tokenizer_path("piece_bpe_32k.model")).read_bytes())


def make_model_proto(model_type, scores):
    """Build the serialized protobuf for a synthetic SentencePiece model without byte fallback."""

    def encode_field(field_number, payload):
        return bytes([8 * field_number + 2, len(payload)]) + payload

    pieces = [
        encode_field(
            1, encode_field(1, piece.encode()) + b"\x15" + struct.pack("<f", score)
        )
        for piece, score in scores.items()
    ]
    return b"".join(
        [
            encode_field(1, encode_field(1, b"<unk>") + b"\x18\x02"),
            *pieces,
            encode_field(2, bytes([0x18, model_type])),
        ]
    )


def test_binary_search_finds_every_occurrence():
    text = np.random.default_rng(0).choice(
        np.array([0, 2, 300, 70_000], np.uint32), 3000
    )
    patterns = np.array(
        [
            [*word, 0, 0, 0, 0][:5]
            for size in (1, 2, 5)
            for word in product([2, 300, 70_000], repeat=size)
        ],
        np.uint32,
    )
    suffixes = suffix_array(text, 5)
    for pattern, start, end in zip(
        patterns, *occurrence_ranges(text, suffixes, patterns)
    ):
        windows = np.lib.stride_tricks.sliding_window_view(
            text, np.count_nonzero(pattern)
        )
        assert sorted(suffixes[start:end]) == list(
            np.flatnonzero((windows == pattern[pattern > 0]).all(axis=1))
        )


def test_encode_matches_sentencepiece(vocabulary):
    rng = random.Random(0)
    fragments = [
        *"   \n\t\x00\x01aaee=.-1é東\U0001f600\U00010348▁",
        " " * 17,
        "<s>",
        "<0x41>",
        *rng.sample(vocabulary.pieces, 40),
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 14))) for _ in range(5000)]
    texts += [*vocabulary.pieces, "a" * 100_001, "=" * 777, " " * 100]
    assert Codec(vocabulary).encode(
        pa.array(texts)
    ).to_pylist() == vocabulary.library.encode(texts)


def test_decode_matches_sentencepiece_for_arbitrary_ids(vocabulary):
    rng = random.Random(0)
    sequences = [
        [rng.randrange(rng.choice([3, 300, 32_000])) for _ in range(rng.randint(0, 8))]
        for _ in range(3000)
    ]
    assert Codec(vocabulary).decode(pa.array(sequences)).to_pylist() == [
        vocabulary.library.decode(ids) or "" for ids in sequences
    ]
    assert (
        Codec(vocabulary).decode(pa.array([[None], [-1], [32_000]])).to_pylist()
        == [" ⁇ "] * 3
    )


def test_cross_word_merges_with_tied_scores_match_sentencepiece():
    rng = random.Random(1)
    pieces = [
        *"ab▁",
        *("".join(rng.choices("ab▁", k=rng.randint(2, 5))) for _ in range(80)),
    ]
    bpe_vocab = PieceVocabulary(
        make_model_proto(2, {piece: -rng.randint(1, 6) for piece in pieces})
    )
    texts = [
        "".join(rng.choices("aaabbb ?", k=rng.randint(0, 30))) for _ in range(2000)
    ]
    assert Codec(bpe_vocab).encode(
        pa.array(texts)
    ).to_pylist() == bpe_vocab.library.encode(texts)


def test_unigram_encoding_finds_maximum_likelihood_segmentation():
    rng = random.Random(2)
    pieces = [
        *"abc▁",
        *(
            rng.choice("▁abc") + "".join(rng.choices("abc", k=rng.randint(1, 3)))
            for _ in range(60)
        ),
    ]
    unigram_vocab = PieceVocabulary(
        make_model_proto(1, {piece: -rng.uniform(2, 9) for piece in pieces})
    )
    texts = ["".join(rng.choices("aabbcc ?", k=rng.randint(1, 30))) for _ in range(500)]
    for actual, expected in zip(
        Codec(unigram_vocab).encode(pa.array(texts)).to_pylist(),
        unigram_vocab.library.encode(texts),
    ):
        assert unigram_vocab.scores[actual].sum() == pytest.approx(
            unigram_vocab.scores[expected].sum()
        )
        assert unigram_vocab.library.decode(actual) == unigram_vocab.library.decode(
            expected
        )


@pytest.mark.parametrize(
    "rows", [edge_case_rows(), [(1, None)], []], ids=["odd", "null", "empty"]
)
def test_column_encode_decode_round_trip(spark, vocabulary, rows):
    tokenizer = SentencePieces(spark, tokenizer_path("piece_bpe_32k.model"))
    encoded_df = documents(spark, rows).withColumn("ids", tokenizer.encode())
    actual = (
        (doc_id, tuple(ids), text)
        for doc_id, ids, text in encoded_df.select(
            "doc_id", "ids", tokenizer.decode()
        ).collect()
    )
    assert as_multiset(actual) == as_multiset(
        (doc_id, tuple(vocabulary.library.encode(text or "")), text or "")
        for doc_id, text in rows
    )
