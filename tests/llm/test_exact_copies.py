from __future__ import annotations

import hashlib
import re
from collections import defaultdict

import pytest
from pyspark.sql.functions import col

from debutcast.llm.exact_copies import (
    chunked,
    find_exact_duplicates,
    remove_exact_duplicates,
)
from tests.llm.corpus import (
    as_multiset,
    documents,
    nulls_last,
    edge_case_rows,
    generate_text,
)

ROWS = [
    (3, generate_text(1, 900)),
    (2, generate_text(1, 900).replace(" ", " \t\r\n")),
    (4, generate_text(1, 900) + " "),
    (5, generate_text(1, 900).replace("a", "A", 1)),
    (6, generate_text(2, 400) + generate_text(3, 400)),
    (7, generate_text(3, 400) + generate_text(2, 400)),
    (8, "a\u00a0b"),
    (9, "a b"),
    (10, "z" * 8192),
    (11, "z" * 12288),
    (12, " "),
    *edge_case_rows(),
]


def reference_exact_duplicates(rows):
    ids_by_text = defaultdict(list)
    for doc_id, text in rows:
        ids_by_text[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    for text, doc_ids in ids_by_text.items():
        doc_ids.sort(key=nulls_last)
        for rank, doc_id in enumerate(doc_ids):
            yield doc_id, doc_ids[0], len(doc_ids), rank == 0, hashlib.sha256(
                text.encode()
            ).hexdigest()


@pytest.mark.parametrize("chunk_bytes, hash_bits", [(1024, 64), (256, 2)])
def test_duplicate_groups_match_reference_despite_hash_collisions(
    spark, many_tasks, chunk_bytes, hash_bits
):
    groups_df = find_exact_duplicates(documents(spark, ROWS), chunk_bytes, hash_bits)
    assert as_multiset(groups_df.drop("key")) == as_multiset(
        reference_exact_duplicates(ROWS)
    )


def test_insertion_changes_only_nearby_chunks(spark):
    text = generate_text(5, 5000).replace("\n", " ")
    texts_df = spark.createDataFrame(
        [(text,), ("Something new. " + text,)], "text string"
    )
    before, after = (
        row[0] for row in texts_df.select(chunked(col("text"), 256)["chunks"]).collect()
    )
    assert b"".join(before) == text.encode()
    assert all(64 <= len(chunk) <= 1024 for chunk in before[:-1])
    assert len(before) > 50 and len(set(after) - set(before)) <= 3


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    docs_df = documents(spark, ROWS)
    deduped_df = remove_exact_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert as_multiset(deduped_df) <= as_multiset(docs_df)
    assert as_multiset(deduped_df.select("doc_id")) == as_multiset(
        (row[0],) for row in reference_exact_duplicates(ROWS) if row[3]
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_exact_duplicates(documents(spark, [])).isEmpty()
