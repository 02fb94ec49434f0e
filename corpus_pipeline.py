"""Five-stage pipeline from raw documents to packed training sequences. Each stage writes a Parquet table.

Every stage takes a Spark session, the previous stage's output and the input table directory.
All stages except the last preserve their input columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, length

from debutcast.llm.exact_copies import remove_exact_duplicates
from debutcast.llm.packing import pack, tokenize_and_split
from debutcast.llm.quality import filter_by_quality
from debutcast.llm.queries import PACKING_VOCABULARY
from debutcast.llm.repeated_spans import remove_repeated_spans
from debutcast.llm.simhash import remove_near_duplicates
from debutcast.llm.subwords import SubwordTokenizer, tokenizer_path
from debutcast.session import create_scratch_dir, scratch_scope
from debutcast.sources.warehouse import Warehouse


def drop_poor_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass the combined quality rules. Null and blank texts are dropped."""
    return filter_by_quality(docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the smallest id. Null is treated as empty."""
    return remove_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate each SimHash cluster, keeping the smallest id. Texts without words form one cluster."""
    return remove_near_duplicates(docs)


def cut_repeated_spans(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove every repeated 200-byte substring and recompute ``n_chars``.

    Documents whose entire text is removed are dropped. Texts that were already null or empty are kept.
    """
    deduped_df = remove_repeated_spans(docs)
    if "n_chars" not in docs.columns:
        return deduped_df
    return deduped_df.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split documents into chunks of token ``ids`` and pack them into sequences. Null text yields only the EOS id."""
    chunks_df = tokenize_and_split(
        docs, SubwordTokenizer(spark, tokenizer_path(PACKING_VOCABULARY))
    )
    return pack(chunks_df.withColumn("ids_crc32", crc32("ids")))


STAGES = [
    ("quality_rules", drop_poor_documents),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("suffix_array_dedup", cut_repeated_spans),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table and return the packed chunks.

    A rerun with the same ``out_dir`` and unchanged documents resumes after the last completed stage.
    """
    inputs = Warehouse(spark, sf_dir)
    outputs = Warehouse(spark, out_dir or create_scratch_dir(spark))
    docs = inputs.read_spread("documents")
    fingerprint = inputs.fingerprint(["documents"], [name for name, _ in STAGES])
    for name, stage in STAGES:
        table = outputs.table(name)
        if table.label() != fingerprint:
            with scratch_scope(spark):
                table.overwrite(stage(spark, docs, sf_dir), fingerprint)
        docs = table.read()
    return docs
