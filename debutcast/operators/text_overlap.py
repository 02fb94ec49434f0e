"""Jaccard similarity join on description token sets, using MinHash LSH banding.

See Leskovec, Rajaraman and Ullman, "Mining of Massive Datasets", chapter 3. Random bucket
collisions are pruned inside the join by a token bitmap filter, which has no false negatives
(Sandes, Teodoro and Melo, "Bitmap filter", 2017). Most of a candidate's buckets contain no query;
a Bloom filter of the query buckets drops those before they are materialized or shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pandas.util import hash_array
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    bit_count,
    col,
    explode,
    expr,
    md5,
    split,
    unhex,
)

from debutcast.functions.term_counts import count_terms
from debutcast.functions.text import has_tokens, jaccard
from debutcast.functions.vectors import to_list_array
from debutcast.operators.joins import lookup, salted_join
from debutcast.session import materialize, materialize_all

# False negative rate for a pair exactly at the threshold; more similar pairs are missed less often.
MISS_RATE = 0.02

# Similarity of unrelated descriptions that share a template. Bands are sized to separate such pairs.
BASELINE_SIMILARITY = 0.25

# Comparing the bitmaps of this many random collisions costs as much as shuffling one more band.
RANDOM_COLLISIONS_PER_BAND = 50

BITMAP_WORDS = 4

# Bloom filter sizing: bits per query bucket and bytes per segment. The filter is broadcast, so it is
# capped at 34 MB. A more saturated filter prunes fewer buckets but never loses a pair.
FILTER_BITS_PER_BUCKET = 16
SEGMENT_BYTES = 1 << 16
MAX_SEGMENTS = 512


def jaccard_similarity_join(
    queries: DataFrame,
    candidates: DataFrame,
    threshold: float,
    miss_rate: float = MISS_RATE,
) -> DataFrame:
    """Return nearly all pairs whose Jaccard similarity (``score``) is at least ``threshold``.

    Each side needs its id column and ``description``. Identical token sets are deduplicated
    before the search and always match each other.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    if not 0 < miss_rate < 1:
        raise ValueError("the miss rate must lie between 0 and 1")
    layout = choose_band_layout(
        threshold, min(queries.count(), candidates.count()), miss_rate
    )
    query_texts, candidate_texts = materialize_all(
        _build_token_sets(queries, "query"), _build_token_sets(candidates, "candidate")
    )
    query_id_map, query_sets = _deduplicate_token_sets(query_texts, "query", layout)
    bucket_filter = _build_bucket_filter(query_sets, bands=layout[0])
    candidate_id_map, candidate_sets = _deduplicate_token_sets(
        candidate_texts, "candidate", layout, bucket_filter
    )

    # Each differing bit implies a token that is in only one of the two sets.
    hamming_distance = sum(
        bit_count(expr(f"query_bits{word} ^ candidate_bits{word}"))
        for word in range(BITMAP_WORDS)
    )
    max_distance = (col("query_size") + col("candidate_size")) * (
        (1 - threshold) / (1 + threshold)
    ) + 1e-6
    collisions = salted_join(
        _build_postings(query_sets, "query"),
        _build_postings(candidate_sets, "candidate"),
        "bucket",
        "candidate_set",
    )
    pairs = (
        collisions.where(hamming_distance <= max_distance)
        .select("query_set", "candidate_set")
        .distinct()
    )

    pairs = lookup(
        pairs,
        candidate_sets.select("candidate_set", col("text").alias("theirs")),
        "candidate_set",
    )
    pairs = lookup(pairs, query_sets.select("query_set", "text"), "query_set")
    scored = pairs.select(
        "query_set",
        "candidate_set",
        jaccard(_words("text"), _words("theirs")).alias("score"),
    )
    matches = materialize(scored).where(col("score") >= threshold)
    product_pairs = salted_join(
        lookup(matches, query_id_map, "query_set"),
        candidate_id_map,
        "candidate_set",
        "candidate_id",
    )
    return product_pairs.select("query_id", "candidate_id", "score")


def choose_band_layout(
    threshold: float, texts: int, miss_rate: float = MISS_RATE
) -> tuple[int, int]:
    """Return the band count and hashes per band that minimize the combined shuffle and collision cost.

    Both grow with the number of texts, which bounds the random collisions per text in each band.
    """

    def required_bands(hashes_per_band: int) -> int:
        return (
            1
            if threshold == 1
            else math.ceil(
                math.log(miss_rate) / math.log1p(-(threshold**hashes_per_band))
            )
        )

    def estimate_cost(hashes_per_band: int) -> float:
        return required_bands(hashes_per_band) * (
            RANDOM_COLLISIONS_PER_BAND + texts * BASELINE_SIMILARITY**hashes_per_band
        )

    hashes_per_band = 1
    while estimate_cost(hashes_per_band + 1) < estimate_cost(hashes_per_band):
        hashes_per_band += 1
    return required_bands(hashes_per_band), hashes_per_band


def _build_token_sets(products: DataFrame, side: str) -> DataFrame:
    """Return each product's sorted distinct tokens as ``text``, dropping products without tokens."""

    @arrow_udf("string")
    def sorted_tokens(texts: pa.Array) -> pa.Array:
        term_counts = count_terms(texts)
        return pc.binary_join(
            term_counts.per_text(term_counts.terms.take(term_counts.term)), " "
        )

    with_tokens = products.where(has_tokens("description"))
    return with_tokens.select(f"{side}_id", sorted_tokens("description").alias("text"))


def _deduplicate_token_sets(
    texts: DataFrame,
    side: str,
    layout: tuple[int, int],
    bucket_filter: Broadcast[np.ndarray] | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Return the token set to product id mapping, and the distinct sets with their ``bits`` and filtered ``buckets``."""
    digest = unhex(md5("text")).alias(f"{side}_set")
    token_sets = (
        texts.select("text")
        .distinct()
        .select(digest, "text", _sketch("text", *layout, bucket_filter).alias("sketch"))
    )
    return texts.select(digest, f"{side}_id"), materialize(
        token_sets.select(f"{side}_set", "text", "sketch.*")
    )


def _build_bucket_filter(token_sets: DataFrame, bands: int) -> Broadcast[np.ndarray]:
    """Build and broadcast a Bloom filter of all buckets in the materialized token sets."""
    num_segments = min(
        token_sets.count() * bands * FILTER_BITS_PER_BUCKET // (8 * SEGMENT_BYTES) + 1,
        MAX_SEGMENTS,
    )

    def build_partial_segments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        bitsets = np.zeros((num_segments, SEGMENT_BYTES), dtype=np.uint8)
        for batch in batches:
            np.bitwise_or.at(
                bitsets.ravel(),
                *_filter_bit_positions(
                    batch["buckets"].flatten().to_numpy(), bitsets.size
                ),
            )
        for segment in np.flatnonzero(bitsets.any(axis=1)):
            yield pa.record_batch(
                {"segment": [segment], "marks": [bitsets[segment].tobytes()]}
            )

    def merge_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bitsets = {}
        for batch in batches:
            for segment, partial_bitset in zip(
                batch["segment"].to_pylist(), batch["marks"]
            ):
                bitsets[segment] = bitsets.get(segment, 0) | np.frombuffer(
                    partial_bitset.as_py(), np.uint8
                )
        for segment, merged_bitset in bitsets.items():
            yield pa.record_batch(
                {"segment": [segment], "marks": [merged_bitset.tobytes()]}
            )

    schema = "segment bigint, marks binary"
    bloom = np.zeros((num_segments, SEGMENT_BYTES), dtype=np.uint8)
    partial_segments = token_sets.select("buckets").mapInArrow(
        build_partial_segments, schema
    )
    for segment_id, segment_bytes in (
        partial_segments.repartition("segment")
        .mapInArrow(merge_segments, schema)
        .collect()
    ):
        bloom[segment_id] = np.frombuffer(segment_bytes, np.uint8)
    return token_sets.sparkSession.sparkContext.broadcast(bloom.ravel())


def _filter_bit_positions(
    buckets: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each bucket's byte offset and bit mask in a Bloom filter of ``size`` bytes."""
    hashes = ((buckets.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> 32).astype(
        np.uint32
    )
    return (hashes >> 3) % size, 1 << (hashes & 7).astype(np.uint8)


def _build_postings(token_sets: DataFrame, side: str) -> DataFrame:
    bitmap_columns = [
        col("bits")[word].alias(f"{side}_bits{word}") for word in range(BITMAP_WORDS)
    ]
    sketches = token_sets.select(
        f"{side}_set", col("size").alias(f"{side}_size"), *bitmap_columns, "buckets"
    )
    return sketches.withColumn("bucket", explode("buckets")).drop("buckets")


def _words(text_column: str) -> Column:
    return split(text_column, " ")


def _sketch(
    text_column: str,
    bands: int,
    hashes_per_band: int,
    bucket_filter: Broadcast[np.ndarray] | None,
) -> Column:
    """Compute a token set's ``size``, per-band LSH buckets (pruned by ``bucket_filter`` if given) and bitmap words."""
    multipliers = (
        np.random.default_rng(0).integers(
            1 << 32, size=(bands, hashes_per_band), dtype=np.uint32
        )
        | 1
    )

    @arrow_udf("size int, buckets array<bigint>, bits array<bigint>")
    def compute_sketch(texts: pa.Array) -> pa.Array:
        term_counts = count_terms(texts)
        token_hashes = hash_array(
            term_counts.terms.to_numpy(zero_copy_only=False), categorize=False
        ).view(np.int64)[term_counts.term]
        starts = term_counts.offsets[:-1]
        low_bits = token_hashes.astype(np.uint32)
        buckets = np.zeros((bands, len(texts)), dtype=np.int64)
        keep_mask = np.ones(buckets.shape, dtype=bool)
        for band_buckets, band_mask, band_multipliers in zip(
            buckets, keep_mask, multipliers
        ):
            for multiplier in band_multipliers:
                band_buckets += np.minimum.reduceat(low_bits * multiplier, starts)
                band_buckets *= multiplier
            if bucket_filter:
                byte_offsets, bit_masks = _filter_bit_positions(
                    band_buckets, len(bucket_filter.value)
                )
                band_mask[:] = bucket_filter.value[byte_offsets] & bit_masks
        bucket_lists = pa.ListArray.from_arrays(
            np.append(0, keep_mask.sum(axis=0).cumsum()).astype(np.int32),
            buckets.T[keep_mask.T],
        )
        word_idx, bit_idx = np.divmod((token_hashes >> 32) % (64 * BITMAP_WORDS), 64)
        bits = [
            np.bitwise_xor.reduceat((word_idx == word) << bit_idx, starts)
            for word in range(BITMAP_WORDS)
        ]
        fields = (
            np.diff(term_counts.offsets),
            bucket_lists,
            to_list_array(np.stack(bits, axis=1)),
        )
        return pa.StructArray.from_arrays(fields, ["size", "buckets", "bits"])

    return compute_sketch(text_column)
