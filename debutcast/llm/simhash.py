"""Near-duplicate detection with SimHash fingerprints (Charikar, 2002; Manku, Jain and Das Sarma, 2007).

However the bits are divided into blocks, fingerprints within Hamming distance ``radius`` differ in
at most ``radius`` blocks. Each fingerprint is therefore bucketed by every combination of all but
``radius`` blocks, and ``bit_planes`` compares the fingerprints within each bucket. No matching pair
is missed, and each task emits only a spanning forest of its matches.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import combinations, repeat
from math import comb

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    ceil,
    col,
    count,
    explode,
    explode_outer,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from debutcast.llm.batches import (
    flat_bytes,
    sizes_to_offsets,
    segment_ids,
    apply_kernel,
    concat_ranges,
    value_sizes,
    split_words,
    rebatch_by_key,
)
from debutcast.llm.bit_planes import BITS, find_pairs_within_radius
from debutcast.llm.documents import document_key, filter_by_verdicts, text_or_empty
from debutcast.operators.components import connected_components, min_component_labels
from debutcast.operators.joins import lookup
from debutcast.session import materialize, materialize_result, get_shuffle_partitions

HASH_SEED = 42


@dataclass(frozen=True)
class SimHashSettings:
    """SimHash parameters: words per shingle (``shingle_words``) and maximum Hamming distance of a match (``radius``).

    Buckets target half of ``bucket_rows`` and are split when they exceed ``bucket_rows``. This never affects results.
    """

    shingle_words: int = 4
    radius: int = 4
    bucket_rows: int = 4096

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 <= self.radius < BITS:
            raise ValueError(
                f"shingles need a word, and the radius must lie between 0 and {BITS - 1}"
            )


def find_near_duplicates(
    docs: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Cluster near-duplicates, returning ``doc_id``, ``key``, ``fingerprint``, ``component_id`` and ``kept`` per row.

    ``component_id`` is the smallest ``doc_id`` in the connected component, and ``kept`` flags that
    document and any exact duplicates of its row. Null ids sort last, and ties are broken by text hash.
    Texts without words, including nulls, have fingerprint 0 and are matched like any other.
    """

    def build_clusters() -> DataFrame:
        fingerprint_col = fingerprint(text_or_empty(), settings.shingle_words).alias(
            "fingerprint"
        )
        fingerprinted = materialize(
            docs.select("doc_id", document_key().alias("key"), fingerprint_col)
        )
        first_doc = F.min(
            struct(col("doc_id").isNull().alias("is_nameless"), "doc_id", "key")
        ).alias("first")
        nodes = materialize(fingerprinted.groupBy("fingerprint").agg(first_doc))

        edges = materialize(_find_edges(nodes.select("fingerprint"), settings))
        components = materialize(
            connected_components(edges)
            .toDF("fingerprint", "component")
            .join(nodes, "fingerprint")
        )
        representatives = lookup(
            components.drop("first"),
            components.groupBy("component").agg(F.min("first").alias("first")),
            "component",
        )
        assignments = nodes.join(components, "fingerprint", "left_anti").unionByName(
            representatives.drop("component")
        )
        return lookup(fingerprinted, assignments, "fingerprint").select(
            *fingerprinted.columns,
            col("first.doc_id").alias("component_id"),
            (col("key") == col("first.key")).alias("kept"),
        )

    return materialize_result(docs.sparkSession, build_clusters)


def remove_near_duplicates(
    docs: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Deduplicate ``docs``, keeping exactly one row per cluster found by ``find_near_duplicates``."""
    return filter_by_verdicts(docs, find_near_duplicates(docs, settings))


def fingerprint(text: Column, shingle_words: int) -> Column:
    """Compute a text's 64-bit SimHash: the bits set in more than half of its shingles' XXH64 hashes.

    Repeated shingles count each time, and ASCII letters are lowercased first. A text with fewer than
    ``shingle_words`` words is treated as a single shingle.
    """
    return apply_kernel(
        lambda: partial(_compute_fingerprints, shingle_words=shingle_words),
        "bigint",
        text,
    )


def bucket_masks(num_fingerprints: int, settings: SimHashSettings) -> list[int]:
    """Return bit masks such that any two fingerprints within the radius are equal under at least one mask.

    More blocks give wider masks and therefore smaller buckets, but replicate each fingerprint more often.
    """

    def estimate_cost(num_blocks: int) -> float:
        bucket_size = num_fingerprints / 2 ** (
            BITS * (num_blocks - settings.radius) / num_blocks
        )
        return comb(num_blocks, settings.radius) * (
            settings.bucket_rows / 4 + bucket_size
        )

    num_blocks = min(range(settings.radius + 1, BITS + 1), key=estimate_cost)
    block_masks = [
        sum(1 << bit for bit in range(block, BITS, num_blocks))
        for block in range(num_blocks)
    ]
    masks = [
        sum(selected)
        for selected in combinations(block_masks, num_blocks - settings.radius)
    ]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    words = split_words(pc.ascii_lower(texts))
    data, offsets = flat_bytes(words.joined())
    first_word = sizes_to_offsets(words.per_text)
    word_offsets = sizes_to_offsets(value_sizes(words.values) + 1)
    shingle_counts = np.where(
        words.per_text > 0, np.maximum(words.per_text - shingle_words + 1, 1), 0
    )
    row_ids = segment_ids(shingle_counts)
    start_words = concat_ranges(first_word[:-1], shingle_counts)
    shift = (offsets - word_offsets[first_word])[row_ids]
    starts = word_offsets[start_words] + shift
    stops = (
        word_offsets[np.minimum(start_words + shingle_words, first_word[row_ids + 1])]
        - 1
        + shift
    )

    shingles = map(
        data.tobytes().__getitem__, map(slice, starts.tolist(), stops.tolist())
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8", len(row_ids)
    )
    byte_to_bits = np.unpackbits(
        np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
    ).astype(float)
    bit_counts = [
        np.bincount(row_ids * 256 + byte, minlength=256 * len(texts)).reshape(-1, 256)
        @ byte_to_bits
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    return pa.array(
        np.packbits(
            2 * np.hstack(bit_counts) > shingle_counts[:, None], bitorder="little"
        ).view("<i8")
    )


def _find_edges(fingerprints: DataFrame, settings: SimHashSettings) -> DataFrame:
    """Return edges, without self-loops, that give the same connected components as all pairs within the radius."""

    def build_spanning_forest(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(batches, "bucket"):
            buckets = batch["bucket"].to_numpy()
            values = batch["fingerprint"].to_numpy()
            labels = np.arange(len(batch))
            bucket_ends = np.searchsorted(buckets, buckets, side="right")
            for left, right in find_pairs_within_radius(
                values.view(np.uint64), bucket_ends, settings.radius
            ):
                labels = min_component_labels(labels[left], labels[right], len(batch))[
                    labels
                ]
            is_non_root = values != values[labels]
            yield pa.record_batch(
                {"node": values[is_non_root], "neighbour": values[labels][is_non_root]}
            )

    bucketed = _assign_buckets(fingerprints, settings).repartition(
        get_shuffle_partitions(fingerprints.sparkSession), "bucket"
    )
    return (
        bucketed.sortWithinPartitions("bucket")
        .mapInArrow(build_spanning_forest, "node bigint, neighbour bigint")
        .distinct()
    )


def _assign_buckets(fingerprints: DataFrame, settings: SimHashSettings) -> DataFrame:
    """Return one row per fingerprint and bucket. Oversized buckets are sharded, and each shard pair forms a bucket."""
    masks = lit(bucket_masks(fingerprints.count(), settings)).cast("array<bigint>")
    bucketed = fingerprints.withColumn("mask", explode(masks)).select(
        "fingerprint",
        xxhash64("mask", col("fingerprint").bitwiseAND(col("mask"))).alias("bucket"),
    )
    num_shards = ceil(count("*") / settings.bucket_rows).alias("shards")
    oversized_buckets = materialize(
        bucketed.groupBy("bucket").agg(num_shards).filter(col("shards") > 1)
    )
    other_shards = array_remove(sequence(lit(0), col("shards") - 1), col("own"))
    return (
        lookup(bucketed, oversized_buckets, "bucket", "left")
        .withColumn("own", pmod(xxhash64("fingerprint"), "shards"))
        .withColumn("other", explode_outer(other_shards))
        .select(
            "fingerprint",
            xxhash64("bucket", least("own", "other"), greatest("own", "other")).alias(
                "bucket"
            ),
        )
    )
