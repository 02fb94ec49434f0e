"""TF-IDF vectors for the ``description`` column. The vocabulary is kept as a DataFrame, so it can be any size."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    greatest,
    length,
    lit,
    log,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sha2,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from debutcast.functions.measures import total
from debutcast.functions.term_counts import TermCounts, count_terms, split_batches
from debutcast.functions.text import has_tokens
from debutcast.operators.joins import lookup
from debutcast.operators.ordering import filter_most_frequent
from debutcast.session import materialize

# Count and length limits for the frequent terms that are broadcast, keeping the broadcast under 16 MB.
# All other terms are joined, so neither limit affects results.
COMMON_TERMS = 1 << 18
COMMON_TERM_LENGTH = 40

# Target bytes per shard and shards per task when cogrouping texts with the vocabulary rows for their rare terms.
SHARD_BYTES = 1 << 20
SHARDS_PER_TASK = 32

# Maps a batch of texts and the vocabulary rows for their rare terms to output rows.
TextMap = Callable[[pa.RecordBatch, pa.Table], pa.Table]


def term_statistics(products: DataFrame) -> DataFrame:
    """Compute each term's ``document_frequency`` and ``idf`` over the ``documents`` that contain any term.

    ``term_id`` is nondeterministic across evaluations unless the statistics are materialized.
    """

    def count_document_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            term_counts = count_terms(batch["description"])
            yield pa.record_batch(
                {"term": term_counts.terms, "texts": np.bincount(term_counts.term)}
            )

    return (
        products.select("description")
        .mapInArrow(count_document_frequencies, "term string, texts bigint")
        .groupBy("term")
        .agg(F.sum("texts").alias("document_frequency"))
        .withColumn(
            "documents", products.agg(count_if(has_tokens("description"))).scalar()
        )
        .withColumn(
            "idf", log((col("documents") + 1) / (col("document_frequency") + 1))
        )
        .withColumn("term_id", monotonically_increasing_id())
    )


def known_terms(
    texts: pa.Array, rare: pa.Table, common: pa.Table
) -> tuple[TermCounts, pa.Table]:
    """Return term counts and each term's vocabulary row (all null if out of vocabulary). Runs on executors."""
    term_counts = count_terms(texts)
    matched_common = common.filter(pc.is_in(common["term"], term_counts.terms))
    batch_vocabulary = pa.concat_tables(
        [matched_common, rare], promote_options="default"
    )
    return term_counts, batch_vocabulary.take(
        pc.index_in(term_counts.terms, batch_vocabulary["term"])
    )


class WeightedTerms(NamedTuple):
    """Product IDs and term counts for a batch, with a term ID, IDF and weight per (product, term) entry.

    Each product's weights are L2-normalized, or all 0. Out-of-vocabulary terms have weight 0.
    """

    ids: pa.Array
    counted: TermCounts
    term_id: np.ndarray
    idf: np.ndarray
    weight: np.ndarray


@dataclass(frozen=True)
class Vocabulary:
    """Materialized term ``statistics``, with the ``common`` terms also held in a broadcast table.

    Common terms account for nearly all tokens and would be skewed join keys. They are looked up
    map-side, so only the few remaining terms need a join.
    """

    statistics: DataFrame
    common: Broadcast[pa.Table]
    is_all_common: bool

    @classmethod
    def of(
        cls,
        statistics: DataFrame,
        columns: Sequence[str] = ("term_id", "idf"),
        broadcast_fraction: float = 1.0,
    ) -> Vocabulary:
        """Build from ``columns`` of materialized statistics, broadcasting up to ``broadcast_fraction * COMMON_TERMS`` terms."""
        num_terms = statistics.count()
        broadcast_limit = int(broadcast_fraction * COMMON_TERMS)
        short_terms = statistics.filter(length("term") <= COMMON_TERM_LENGTH)
        common_df = (
            short_terms
            if num_terms <= broadcast_limit
            else filter_most_frequent(
                short_terms, "document_frequency", broadcast_limit
            )
        )
        common = common_df.select("term", *columns).toArrow()
        common_broadcast = statistics.sparkSession.sparkContext.broadcast(common)
        return cls(
            statistics.select("term", *columns),
            common_broadcast,
            common.num_rows == num_terms,
        )

    def term_weights(self, products: DataFrame) -> DataFrame:
        """Return one row per ``product_id`` and description ``term``, with ``term_count`` and ``weight``."""

        def to_record_batch(batch: WeightedTerms) -> pa.RecordBatch:
            term_counts = batch.counted
            columns = (
                batch.ids.take(term_counts.row),
                term_counts.terms.take(term_counts.term),
                term_counts.count,
                batch.weight,
            )
            return pa.record_batch(
                list(columns), ["product_id", "term", "term_count", "weight"]
            )

        schema = "product_id string, term string, term_count bigint, weight double"
        return self.map_weights(products, "product_id", to_record_batch, schema)

    def map_weights(
        self,
        products: DataFrame,
        id_col: str,
        transform_batch: Callable[[WeightedTerms], pa.RecordBatch],
        schema: str,
    ) -> DataFrame:
        """Compute TF-IDF weights for each batch of products and apply ``transform_batch`` to the result."""
        common = self.common

        def compute_weights(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rare = pa.Table.from_struct_array(batch["rare"].flatten())
                term_counts, term_stats = known_terms(
                    batch["description"], rare, common.value
                )
                term_id, idf = (
                    term_stats[name].fill_null(0).to_numpy()[term_counts.term]
                    for name in ("term_id", "idf")
                )
                tf_idf = term_counts.count * idf
                norms = np.sqrt(np.bincount(term_counts.row, tf_idf * tf_idf))
                weight = tf_idf / np.where(norms > 0, norms, 1)[term_counts.row]
                yield transform_batch(
                    WeightedTerms(batch["id"], term_counts, term_id, idf, weight)
                )

        texts = products.select(col(id_col).alias("id"), "description")
        return self.with_rare_terms(texts).mapInArrow(compute_weights, schema)

    def with_rare_terms(self, texts: DataFrame) -> DataFrame:
        """Add ``rare``: the statistics of the description's in-vocabulary terms that are not broadcast."""
        common = self.common
        empty_array = array().cast(f"array<{self.statistics.schema.simpleString()}>")
        if self.is_all_common:
            return texts.withColumn("rare", empty_array)

        def extract_rare_terms(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in split_batches(batches):
                row_indices, terms = _find_uncommon_terms(
                    batch["description"], common.value
                )
                yield pa.record_batch(
                    {"_text": batch["_text"].take(row_indices), "term": terms}
                )

        hashed_texts = texts.withColumn("_text", unhex(sha2("description", 256)))
        text_terms = (
            hashed_texts.select("_text", "description")
            .mapInArrow(extract_rare_terms, "_text binary, term string")
            .distinct()
        )
        rare_term_stats = (
            lookup(text_terms, self.statistics, "term")
            .groupBy("_text")
            .agg(collect_list(struct(*self.statistics.columns)).alias("rare"))
        )
        return (
            lookup(hashed_texts, rare_term_stats, "_text", "left")
            .withColumn("rare", coalesce("rare", empty_array))
            .drop("_text")
        )

    def map_texts(
        self, texts: DataFrame, transform_batch: TextMap, schema: StructType | str
    ) -> DataFrame:
        """Apply ``transform_batch`` to each batch of texts and the vocabulary rows for its rare terms.

        Intended for transforms that read or produce a full vector per term. ``with_rare_terms`` would duplicate it
        for every text; here, texts that share a rare term are usually colocated in a shard that receives it once.
        """
        common = self.common

        def map_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in split_batches(batches):
                yield from transform_batch(
                    batch, common.value.schema.empty_table()
                ).to_batches()

        def map_shard(shard: pa.Table, rare: pa.Table) -> pa.Table:
            batches = shard.drop_columns("_shard").to_batches()
            terms = rare.drop_columns("_reader")
            return pa.concat_tables(
                transform_batch(batch, terms) for batch in split_batches(batches)
            )

        if self.is_all_common:
            return texts.mapInArrow(map_batches, schema)
        sharded_texts, num_partitions = self._sharded(texts)
        shard_terms = sharded_texts.select(
            col("_shard").alias("_reader"), explode("_rare").alias("term")
        ).distinct()
        terms_by_shard = (
            lookup(shard_terms, self.statistics, "term")
            .repartition(num_partitions, "_reader")
            .groupBy("_reader")
        )
        texts_by_shard = (
            sharded_texts.select(*texts.columns, "_shard")
            .repartition(num_partitions, "_shard")
            .groupBy("_shard")
        )
        return texts_by_shard.cogroup(terms_by_shard).applyInArrow(map_shard, schema)

    def _sharded(self, texts: DataFrame) -> tuple[DataFrame, int]:
        """Return the texts with their ``_rare`` terms and ``_shard``, and the number of partitions to use.

        Texts are sharded by the minimum hash of their rare terms. Texts with no rare terms, and those
        whose shard key holds more than ``SHARD_BYTES`` in total, are distributed evenly by row ID.
        """
        common = self.common
        parallelism = texts.sparkSession.sparkContext.defaultParallelism

        @arrow_udf("array<string>")
        def extract_rare_terms(descriptions: pa.Array) -> pa.Array:
            term_lists = []
            for batch in split_batches(
                [pa.record_batch({"description": descriptions})]
            ):
                row_indices, terms = _find_uncommon_terms(
                    batch["description"], common.value
                )
                offsets = np.searchsorted(
                    row_indices, np.arange(batch.num_rows + 1)
                ).astype(np.int32)
                term_lists.append(pa.ListArray.from_arrays(offsets, terms))
            return pa.concat_arrays(term_lists)

        # Apply a minimum size, since even rows with no text use memory.
        row_bytes = greatest(octet_length("description"), lit(64))
        helper_cols = {
            "_rare": extract_rare_terms("description"),
            "_row": monotonically_increasing_id(),
            "_bytes": row_bytes,
        }
        colocation_key = coalesce(
            array_min(transform("_rare", lambda term: xxhash64(term))), "_row"
        )
        keyed_texts = materialize(
            texts.withColumns(helper_cols).withColumn("_anchor", colocation_key), "zstd"
        )
        bytes_per_key = keyed_texts.groupBy("_anchor").agg(
            F.sum("_bytes").alias("_crowd")
        )
        skewed_keys = materialize(bytes_per_key.filter(col("_crowd") > SHARD_BYTES))
        num_shards = keyed_texts.agg(total("_bytes")).first()[0] // SHARD_BYTES + 1
        shard_key = when(col("_crowd").isNull(), col("_anchor")).otherwise(col("_row"))
        sharded_texts = lookup(keyed_texts, skewed_keys, "_anchor", "left").withColumn(
            "_shard", pmod(xxhash64(shard_key), num_shards)
        )
        return sharded_texts, max(
            num_shards // SHARDS_PER_TASK + 1, min(num_shards, parallelism)
        )


def _find_uncommon_terms(
    texts: pa.Array, common: pa.Table
) -> tuple[np.ndarray, pa.Array]:
    """Return the row indices and terms of entries not in ``common``, ordered by row. Runs on executors."""
    term_counts = count_terms(texts)
    common_terms = common["term"]
    is_uncommon = (
        term_counts.numbers_among(
            common_terms.filter(pc.is_in(common_terms, term_counts.terms))
        )
        < 0
    )
    return term_counts.row[is_uncommon], term_counts.terms.take(
        term_counts.term[is_uncommon]
    )
