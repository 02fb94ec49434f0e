from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from debutcast.llm.bit_planes import find_pairs_within_radius
from debutcast.llm.simhash import (
    SimHashSettings,
    bucket_masks,
    find_near_duplicates,
    remove_near_duplicates,
)
from tests.llm.corpus import (
    as_multiset,
    documents,
    nulls_last,
    edge_case_rows,
    generate_text,
    split_into_words,
)


def make_near_duplicate_chain():
    """Yield texts two word edits apart, so the first and last are connected only transitively."""
    rng = random.Random(0)
    words = generate_text(1, 500).split(" ")
    for step in range(40):
        for _ in range(2):
            words[rng.randrange(len(words))] = f"edit{step}"
        yield 100 - step, " ".join(words)


ROWS = [
    *make_near_duplicate_chain(),
    (1, "Two WORDS"),
    (2, "two\n words"),
    (3, "É a b c"),
    (4, "é a b c"),
    *edge_case_rows(),
]


def reference_simhash(text):
    words = split_into_words(text, lower=True)
    shingles = [
        " ".join(words[pos : pos + 4])
        for pos in range(max(len(words) - 3, min(len(words), 1)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes & np.uint64(1 << bit)) > len(hashes)
    )


def reference_near_duplicates(rows):
    fingerprints = [reference_simhash(text) for _, text in rows]
    labels = list(range(len(rows)))
    for left, right in combinations(range(len(rows)), 2):
        if (fingerprints[left] ^ fingerprints[right]).bit_count() <= 4:
            labels = [
                labels[left] if label == labels[right] else label for label in labels
            ]
    for (doc_id, _), fingerprint, component in zip(rows, fingerprints, labels):
        yield doc_id, fingerprint, min(
            (row[0] for row, label in zip(rows, labels) if label == component),
            key=nulls_last,
        ), component


@pytest.mark.parametrize("radius", [0, 1, 4, 7, 8, 20, 63])
def test_bit_plane_search_matches_brute_force_hamming_search(radius):
    rng = np.random.default_rng(radius)
    flip_masks = (
        np.packbits(rng.random((300, 64)) < (radius + 1) / 128, axis=1)
        .view(np.uint64)
        .ravel()
    )
    fingerprints = (
        flip_masks ^ rng.integers(0, 2**64, 2, dtype=np.uint64)[rng.integers(0, 2, 300)]
    )
    bucket_ends = np.repeat([1, 64, 70, 299, 300], [1, 63, 6, 229, 1])
    actual = [
        pair
        for left, right in find_pairs_within_radius(fingerprints, bucket_ends, radius)
        for pair in zip(left, right)
    ]
    candidate_pairs = (
        (left, right)
        for left in range(300)
        for right in range(left + 1, bucket_ends[left])
    )
    assert actual and sorted(actual) == [
        pair
        for pair in candidate_pairs
        if int(fingerprints[pair[0]] ^ fingerprints[pair[1]]).bit_count() <= radius
    ]


@pytest.mark.parametrize("fingerprints", [0, 10**6, 10**9, 10**11])
def test_bucket_masks_tolerate_four_bit_flips_and_bound_bucket_size(fingerprints):
    settings = SimHashSettings()
    rng = random.Random(0)
    masks = [mask % 2**64 for mask in bucket_masks(fingerprints, settings)]
    for _ in range(2000):
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), 4))
        assert any(not mask & flip_mask for mask in masks)
    assert (
        fingerprints / 2 ** min(mask.bit_count() for mask in masks)
        <= settings.bucket_rows
    )


@pytest.mark.parametrize("bucket_rows", [4096, 3])
def test_connected_components_match_brute_force(spark, many_tasks, bucket_rows):
    component_rows = find_near_duplicates(
        documents(spark, ROWS), SimHashSettings(bucket_rows=bucket_rows)
    ).collect()
    expected = list(reference_near_duplicates(ROWS))
    assert any(
        (a[1] ^ b[1]).bit_count() > 4 and a[3] == b[3]
        for a, b in combinations(expected, 2)
    )
    actual = (
        (row.doc_id, row.fingerprint % 2**64, row.component_id)
        for row in component_rows
    )
    assert as_multiset(actual) == as_multiset(row[:3] for row in expected)


def test_deduplication_keeps_one_row_per_component(spark):
    docs = documents(spark, ROWS)
    deduplicated_df = remove_near_duplicates(docs)
    canonical_ids = {
        component: canonical_id
        for _, _, canonical_id, component in reference_near_duplicates(ROWS)
    }
    assert deduplicated_df.columns == docs.columns
    assert as_multiset(deduplicated_df.select("doc_id")) == as_multiset(
        zip(canonical_ids.values())
    )


def test_deduplication_handles_empty_input(spark):
    assert remove_near_duplicates(documents(spark, [])).isEmpty()
