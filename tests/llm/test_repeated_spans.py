from __future__ import annotations

import os
import random
from collections import Counter
from contextlib import closing
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest

from debutcast.llm.batches import flat_bytes
from debutcast.llm.collection_bwt import SequentialStore, build_index
from debutcast.llm.repeated_spans import (
    SpanSettings,
    _trim_passages,
    repeated_spans,
    remove_repeated_spans,
)
from tests.llm.corpus import as_multiset, documents, edge_case_rows, generate_text


def reference_repeated_spans(rows, width):
    texts = [(text or "").encode() for _, text in rows]
    window_counts = Counter(
        text[pos : pos + width]
        for text in texts
        for pos in range(len(text) - width + 1)
    )
    for (doc_id, _), text in zip(rows, texts):
        repeated_mask = np.zeros(len(text), dtype=bool)
        for pos in range(len(text) - width + 1):
            if window_counts[text[pos : pos + width]] > 1:
                repeated_mask[pos : pos + width] = True
        span_count = sum(
            is_repeated for is_repeated, _ in groupby(repeated_mask.tolist())
        )
        yield doc_id, len(text), span_count, np.frombuffer(text, np.uint8)[
            ~repeated_mask
        ].tobytes()


def found(spark, rows, settings):
    return as_multiset(
        repeated_spans(documents(spark, rows), settings).selectExpr(
            "doc_id", "n_bytes", "size(spans)", "kept"
        )
    )


@pytest.mark.parametrize("block_entries", [3, 16, 1000])
def test_index_matches_naive_suffix_sort(tmp_path, block_entries):
    for seed in range(25):
        rng = random.Random(seed)
        alphabet = b"ab\x00\xff"[: rng.randint(1, 4)]
        strings = [
            bytes(rng.choices(alphabet, k=rng.randint(1, 14)))
            for _ in range(rng.randint(1, 7))
        ]
        data, offsets = flat_bytes(pa.array(strings))
        with closing(SequentialStore(tmp_path.as_uri(), block_entries)) as store:
            build_index(data, offsets, store)
            blocks = list(store.blocks())
            assert len(os.listdir(tmp_path)) == (len(blocks) > 1)
        assert max(map(len, blocks)) <= block_entries

        starts, lcp_lengths, symbols = zip(
            *[entry for block in blocks for entry in block.tolist()][len(strings) :]
        )
        suffixes = [
            data[start : offsets[offsets > start][0]].tobytes() for start in starts
        ]
        assert suffixes == sorted(
            string[pos:] for string in strings for pos in range(len(string))
        )
        assert list(lcp_lengths) == [
            len(os.path.commonprefix(pair)) for pair in zip([b"", *suffixes], suffixes)
        ]
        assert list(symbols) == [
            0 if start in offsets else data[start - 1] for start in starts
        ]
    assert not os.listdir(tmp_path)


def test_spans_match_brute_force(spark):
    passage = generate_text(1, 70)
    digits = "".join(random.Random(0).choices("0123456789", k=200))
    rows = [
        *(
            (
                doc_id,
                f"{generate_text(100 + doc_id, 40)} {passage} {generate_text(200 + doc_id, 40)}",
            )
            for doc_id in range(4)
        ),
        (10, f"<{digits}>"),
        (11, f"[{digits}]"),
        (12, f"({digits[::-1][:199]})"),
        (13, f"/{digits[::-1][:199]}/"),
        (14, "a" * 201),
        (15, "b" * 200),
        (16, "spam " * 3000),
        (17, f"{generate_text(2, 50)} and {generate_text(2, 50)}"),
        (18, generate_text(3, 60)[:150]),
        (19, generate_text(3, 60)[150:300]),
        (20, generate_text(3, 60)),
        *edge_case_rows(),
    ]
    expected = as_multiset(reference_repeated_spans(rows, 200))
    assert {
        (10, 202, 1, b"<>"),
        (14, 201, 1, b""),
        (15, 200, 0, b"b" * 200),
    } <= expected.keys()
    assert found(spark, rows, SpanSettings()) == expected


def test_skewed_anchors_and_disk_spill_do_not_change_spans(spark, many_tasks):
    rng = random.Random(1)
    rows = [
        (
            doc_id,
            "".join(rng.choices(["a", "b", "é", "hot-line"], k=rng.randint(0, 24))),
        )
        for doc_id in range(70)
    ]
    settings = SpanSettings(
        min_bytes=12, collection_bytes=200, block_entries=64, crowded_passages=3
    )
    assert found(spark, rows, settings) == as_multiset(
        reference_repeated_spans(rows, 12)
    )


def test_span_removal_preserves_valid_utf8_and_other_columns(spark):
    shared = generate_text(4, 60)
    # In UTF-8, é and © share their last byte, while é and è share their first byte.
    docs = documents(
        spark,
        [
            (1, f"one é{shared}é!"),
            (2, f"two ©{shared}è?"),
            (3, shared),
            (4, None),
            (5, ""),
        ],
    )
    deduplicated_df = remove_repeated_spans(docs)
    assert deduplicated_df.columns == docs.columns
    assert as_multiset(deduplicated_df.select("doc_id", "text", "key")) == as_multiset(
        [
            (1, "one !", "extra"),
            (2, "two ?", "extra"),
            (4, None, "extra"),
            (5, "", "extra"),
        ]
    )


def test_empty_input_has_no_spans(spark):
    assert not found(spark, [], SpanSettings())


def test_indexes_only_candidate_spans(spark, monkeypatch):
    indexed_bytes = spark.sparkContext.accumulator(0)

    def build_index_spy(data, offsets, store):
        indexed_bytes.add(len(data))
        build_index(data, offsets, store)

    monkeypatch.setattr("debutcast.llm.repeated_spans.build_index", build_index_spy)
    rng = random.Random(2)
    short_repeat = rng.randbytes(95).hex()
    long_repeat = rng.randbytes(100).hex()
    rows = [
        *(
            (doc_id, f"{marker}{short_repeat}{marker}{rng.randbytes(20).hex()}")
            for doc_id, marker in enumerate("ghijklmnop")
        ),
        (10, f"<{long_repeat}>"),
        (11, f"[{long_repeat}]"),
    ]
    assert found(spark, rows, SpanSettings()) == as_multiset(
        reference_repeated_spans(rows, 200)
    )
    assert indexed_bytes.value == 2 * len(long_repeat)


@pytest.mark.parametrize(("width", "min_bytes"), [(1, 1), (1, 3), (3, 6), (5, 8)])
def test_trimming_preserves_repeated_windows(width, min_bytes):
    def count_repeated_windows(texts):
        window_counts = Counter(
            text[pos : pos + min_bytes]
            for text in texts
            for pos in range(len(text) - min_bytes + 1)
        )
        return {window: count for window, count in window_counts.items() if count > 1}

    for seed in range(100):
        rng = random.Random(seed)
        texts = [
            bytes(rng.choices(b"ab\x00", k=min_bytes + rng.randint(0, 12)))
            for _ in range(rng.randint(1, 12))
        ]
        passages = pa.record_batch(
            {"anchor": [0] * len(texts), "passage": texts, "bytes": texts}
        )
        trimmed = _trim_passages(passages, width, min_bytes).to_pylist()
        assert count_repeated_windows(
            row["bytes"] for row in trimmed
        ) == count_repeated_windows(texts)
        assert all(
            row["passage"].startswith(row["bytes"], row["shift"]) for row in trimmed
        )
