from __future__ import annotations

import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from debutcast.llm.packing import (
    assemble_sequences,
    pack,
    plan_slots,
    tokenize_and_split,
)
from debutcast.llm.subwords import SubwordTokenizer, tokenizer_path
from tests.llm.corpus import as_multiset, documents, edge_case_rows, generate_text


@pytest.fixture(scope="module")
def subwords(spark):
    return SubwordTokenizer(spark, tokenizer_path("byte_bpe_50k.json"))


@pytest.fixture(scope="module")
def plain_ids():
    tokenizer = Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json"))
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


def reference_best_fit(lengths, capacity):
    remaining_capacities = []
    for length in sorted(lengths, reverse=True):
        remaining = min(
            (remaining for remaining in remaining_capacities if remaining >= length),
            default=capacity,
        )
        if remaining < capacity:
            remaining_capacities.remove(remaining)
        remaining_capacities.append(remaining - length)
    return sorted(capacity - remaining for remaining in remaining_capacities)


def test_distinct_word_encoding_matches_full_text_encoding(subwords, plain_ids):
    rng = random.Random(0)
    fragments = [
        *"    \n\t\r\x0b\x1c\x00\u00a0\u0085\u2003\u3000'ab1.<é東\U0001f600",
        "'s",
        "'ll",
        "the",
        "<|endoftext|>",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 12))) for _ in range(5000)]
    encode = subwords.encoder(end_id=0)
    assert encode(pa.array(texts)).to_pylist() == [plain_ids(text) for text in texts]
    assert encode(pa.array(["", ""])).to_pylist() == [[0], [0]]


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        SubwordTokenizer(spark, tokenizer_path("word_bpe_49k.json"))


@pytest.mark.parametrize("seed", range(5))
def test_slot_plan_matches_best_fit_decreasing_reference(seed):
    rng = random.Random(seed)
    lengths = rng.choices(rng.sample(range(1, 65), 4 + 14 * seed), k=700)
    sequence_lengths = Counter()
    for slots in plan_slots(Counter(lengths), 64):
        for sequence_id in range(
            slots.first_sequence, slots.first_sequence + slots.sequences
        ):
            assert sequence_lengths[sequence_id] == slots.first_offset
            sequence_lengths[sequence_id] += slots.each * slots.length
    assert sorted(sequence_lengths.values()) == reference_best_fit(lengths, 64)


def test_plan_size_is_bounded_for_large_piece_counts():
    rng = random.Random(0)
    assert (
        len(
            plan_slots(
                {length: rng.randint(1, 10**12) for length in range(1, 2049)}, 2048
            )
        )
        < 20_000
    )


def test_packs_every_token_once_without_gaps(spark, many_tasks, subwords, plain_ids):
    rows = [
        *((i, generate_text(i, i)) for i in range(60)),
        (70, "a" + " a" * 62),
        *edge_case_rows(),
    ]
    packed_df = pack(
        tokenize_and_split(documents(spark, rows), subwords, capacity=64), capacity=64
    )

    expected = []
    for doc_id, text in rows:
        token_ids = np.array(plain_ids(text), "<u4")
        stops = range(len(token_ids), 0, -64)[::-1]
        for piece, (start, stop) in enumerate(zip([0, *stops], stops)):
            expected.append(
                (doc_id, piece, start, stop - start, token_ids[start:stop].tobytes())
            )
    pieces = packed_df.collect()
    assert as_multiset(piece[:5] for piece in pieces) == as_multiset(expected)

    sequences = defaultdict(bytes)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert 4 * piece.offset == len(sequences[piece.sequence_id])
        sequences[piece.sequence_id] += piece.ids
    assert sorted(
        len(token_ids) // 4 for token_ids in sequences.values()
    ) == reference_best_fit([row[3] for row in expected], 64)
    assert (
        dict(assemble_sequences(packed_df).select("sequence_id", "ids").collect())
        == sequences
    )


def test_pack_preserves_columns_that_collide_with_internal_names(spark):
    pieces_df = spark.createDataFrame(
        [(3, "a", "b", None)] * 3, "length int, rank string, row string, shard int"
    )
    assert as_multiset(pack(pieces_df, capacity=7)) == as_multiset(
        (3, "a", "b", None, *slot) for slot in [(0, 0), (0, 3), (1, 0)]
    )


def test_rejects_piece_longer_than_capacity(spark):
    with pytest.raises(ValueError, match="between 1 and 4"):
        pack(spark.createDataFrame([(5,)], "length int"), capacity=4)


def test_empty_input_returns_no_rows(spark, subwords):
    assert pack(tokenize_and_split(documents(spark, []), subwords)).isEmpty()
