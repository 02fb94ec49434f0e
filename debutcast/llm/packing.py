"""Pack tokenized documents into training sequences using best-fit bin packing on a length histogram.

Pieces of equal length are interchangeable in best-fit decreasing, so it can run on their counts (Krell
et al., 2021). The size of the resulting plan does not scale with the number of pieces. Each piece is
then assigned to a planned slot by its rank among pieces of the same length.
"""

from __future__ import annotations

import json
from bisect import bisect_left, insort
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    call_function,
    col,
    collect_list,
    concat,
    from_json,
    lit,
    pmod,
    posexplode,
    row_number,
    sort_array,
    struct,
    to_json,
    xxhash64,
)

from debutcast.llm.batches import (
    Kernel,
    binary_array,
    list_array,
    sizes_to_offsets,
    apply_kernel,
    concat_ranges,
    value_sizes,
    struct_array,
)
from debutcast.llm.documents import text_or_empty
from debutcast.llm.subwords import ENCODE_BATCH_BYTES, SubwordTokenizer
from debutcast.session import materialize, get_shuffle_partitions

SEQUENCE_TOKENS = 2048

# Rank pieces in about this many shards per shuffle partition to avoid partition skew.
SHARDS_PER_PARTITION = 32


class Slots(NamedTuple):
    """A range of slots for pieces of one ``length``, starting at ``first_rank``.

    Covers ``sequences`` consecutive sequences from ``first_sequence``, with ``each`` slots apiece from ``first_offset``.
    """

    length: int
    first_rank: int
    first_sequence: int
    sequences: int
    each: int
    first_offset: int


def tokenize_and_split(
    docs: DataFrame,
    tokenizer: SubwordTokenizer,
    capacity: int = SEQUENCE_TOKENS,
    end_id: int = 0,
) -> DataFrame:
    """Tokenize, append ``end_id`` and split into rows of ``doc_id``, ``piece``, ``start``, ``length`` and ``ids``.

    Only documents longer than ``capacity`` are split, with the remainder in the first piece. ``ids``
    holds little-endian uint32 values. A null or empty text encodes to just the end id.
    """

    def make_kernel() -> Kernel:
        encode = tokenizer.encoder(end_id)

        def encode_and_split(texts: pa.Array) -> pa.Array:
            ids = encode(texts)
            token_counts = value_sizes(ids)
            piece_counts = -(-token_counts // capacity)
            stops = (
                np.repeat(token_counts - (piece_counts - 1) * capacity, piece_counts)
                + concat_ranges(0, piece_counts) * capacity
            )
            lengths = np.minimum(stops, capacity)
            packed_ids = binary_array(
                ids.flatten().to_numpy().astype("<u4", copy=False),
                sizes_to_offsets(lengths),
            )
            return list_array(
                struct_array(start=stops - lengths, length=lengths, ids=packed_ids),
                sizes_to_offsets(piece_counts),
            )

        return encode_and_split

    schema = "array<struct<start: bigint, length: bigint, ids: binary>>"
    encoded_df = docs.select(
        "doc_id",
        apply_kernel(make_kernel, schema, text_or_empty(), ENCODE_BATCH_BYTES).alias(
            "parts"
        ),
    )
    return encoded_df.select(
        "doc_id", posexplode("parts").alias("piece", "part")
    ).select("doc_id", "piece", "part.*")


def pack(pieces_df: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Assign a ``sequence_id`` and ``offset`` to each row. ``length`` must be between 1 and ``capacity``.

    Sequences are numbered from 0 and filled from offset 0 without gaps. Every row gets its own slot,
    including duplicates; pieces of equal length are assigned in an order determined by their content.
    """
    spark = pieces_df.sparkSession
    input_df = materialize(pieces_df.drop("sequence_id", "offset"), "zstd")
    histogram = dict(input_df.groupBy("length").count().limit(capacity + 1).collect())
    plan = np.array(plan_slots(histogram, capacity), dtype=np.int64).reshape(
        -1, len(Slots._fields)
    )
    slots_df = spark.createDataFrame(pa.table(dict(zip(Slots._fields, plan.T))))

    slot_index = col("rank") - col("first_rank")
    ranked_df = _rank_within_length(
        input_df.select("length", struct("*").alias("row")), histogram
    )
    return (
        ranked_df.join(broadcast(slots_df), "length")
        .filter((slot_index >= 0) & (slot_index < col("sequences") * col("each")))
        .select(
            "row.*",
            (
                col("first_sequence") + call_function("div", slot_index, col("each"))
            ).alias("sequence_id"),
            (col("first_offset") + slot_index % col("each") * col("length")).alias(
                "offset"
            ),
        )
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return the concatenated ``ids`` per ``sequence_id``, with the piece ``lengths`` needed for attention masks."""
    sorted_pieces = sort_array(collect_list(struct("offset", "length", "ids"))).alias(
        "pieces"
    )
    ids = aggregate("pieces.ids", lit(b""), lambda acc, x: concat(acc, x))
    sequences_df = packed_df.groupBy("sequence_id").agg(sorted_pieces)
    return sequences_df.select(
        "sequence_id", ids.alias("ids"), col("pieces.length").alias("lengths")
    )


def plan_slots(histogram: Mapping[int, int], capacity: int) -> list[Slots]:
    """Build a best-fit decreasing packing plan from a histogram of piece lengths.

    Sequences with the same layout form a run. Each length adds at most three runs, and a sequence holds
    fewer than sqrt(2 * capacity) distinct lengths, so the plan's size is bounded by ``capacity`` alone.
    """
    if any(length is None or not 1 <= length <= capacity for length in histogram):
        raise ValueError(f"every length must lie between 1 and {capacity}")
    # Runs are (free space, first sequence, sequence count), sorted by free space. The last covers all empty sequences.
    runs = [(capacity, 0, sum(histogram.values()))]
    plan = []
    for length in sorted(histogram, reverse=True):
        num_assigned = 0
        while num_remaining := histogram[length] - num_assigned:
            free_space, first_sequence, num_sequences = runs.pop(
                bisect_left(runs, (length,))
            )
            # Adding a piece only tightens the fit, so a sequence stays the best fit until it runs out of space.
            per_sequence = min(free_space // length, num_remaining)
            num_used = min(num_sequences, num_remaining // per_sequence)
            plan.append(
                Slots(
                    length,
                    num_assigned,
                    first_sequence,
                    num_used,
                    per_sequence,
                    capacity - free_space,
                )
            )
            num_assigned += num_used * per_sequence
            insort(runs, (free_space - per_sequence * length, first_sequence, num_used))
            if num_used < num_sequences:
                insort(
                    runs,
                    (free_space, first_sequence + num_used, num_sequences - num_used),
                )
    return plan


def _rank_within_length(df: DataFrame, histogram: Mapping[int, int]) -> DataFrame:
    """Add a zero-based ``rank`` per length. To handle skew, shard each length by its share of pieces and tokens."""
    piece_counts = np.bincount(list(histogram) or [1], list(histogram.values()) or [1])
    token_counts = piece_counts * np.arange(len(piece_counts))
    target_shards = SHARDS_PER_PARTITION * get_shuffle_partitions(df.sparkSession)
    shard_counts = np.ceil(
        target_shards
        * (piece_counts / piece_counts.sum() + token_counts / token_counts.sum())
        / 2
    ).astype(int)
    num_shards = from_json(lit(json.dumps(shard_counts.tolist())), "array<int>")[
        col("length").cast("int")
    ]
    sharded_df = df.withColumn("content", xxhash64(to_json("row"))).withColumn(
        "shard", pmod("content", num_shards)
    )

    # Collects one row per shard: at most target_shards, plus one for each length.
    shard_sizes = sharded_df.groupBy("length", "shard").count().toArrow()
    shard_sizes = shard_sizes.sort_by([("length", "ascending"), ("shard", "ascending")])
    lengths = shard_sizes["length"].to_numpy()
    global_offsets = sizes_to_offsets(shard_sizes["count"].to_numpy())
    rank_offsets = pa.array(
        global_offsets[:-1] - global_offsets[np.searchsorted(lengths, lengths)]
    )
    offsets_df = df.sparkSession.createDataFrame(
        shard_sizes.drop_columns("count").append_column("before", rank_offsets)
    )
    rank_in_shard = row_number().over(
        Window.partitionBy("length", "shard").orderBy("content")
    )
    return sharded_df.join(broadcast(offsets_df), ["length", "shard"]).withColumn(
        "rank", col("before") + rank_in_shard - 1
    )
