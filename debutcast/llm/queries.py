"""Queries that run each corpus operator on a full table and return results small enough to compare and audit."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, length, lower, lpad, sha1, sha2, size

from debutcast.functions.measures import is_true
from debutcast.llm import packing, warc
from debutcast.llm.documents import text_or_empty
from debutcast.llm.exact_copies import find_exact_duplicates
from debutcast.llm.language_id import LanguageIdentifier
from debutcast.llm.language_model import attention_scores
from debutcast.llm.main_text import fit_labeller, extract_main_text
from debutcast.llm.quality import score_quality
from debutcast.llm.repeated_spans import repeated_spans
from debutcast.llm.sentence_pieces import SentencePieces
from debutcast.llm.simhash import find_near_duplicates
from debutcast.llm.subwords import SubwordTokenizer, tokenizer_path
from debutcast.session import create_scratch_dir
from debutcast.sources.warehouse import Warehouse

# Vocabulary files that the jobs expect in the tokenizer directory.
PACKING_VOCABULARY = "byte_bpe_50k.json"
SCORING_VOCABULARY = "byte_bpe_multi_50k.tiktoken"
PIECE_MODEL = "piece_bpe_32k.model"

# Number of folds. Models are evaluated on one held-out fold and trained on the rest.
FOLDS = 5

WARC_ROUND_TRIP_SQL = """
WITH payloads AS (SELECT page_id, coalesce(html, '') AS payload FROM pages),
originals AS (
    SELECT *, if(strlen(payload) < 1000, NULL, nullif(max(page_id) OVER (PARTITION BY payload), page_id)) AS refers_to
    FROM payloads
)
SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
       CASE WHEN refers_to IS NULL THEN 'response' ELSE 'revisit' END AS record_type, refers_to
FROM originals
"""

EXACT_COPY_REPORT_SQL = r"""
WITH texts AS (SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS text FROM documents)
SELECT doc_id, min(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       doc_id = min(doc_id) OVER copies AS kept, sha256(text) AS text_sha256
FROM texts
WINDOW copies AS (PARTITION BY text)
"""


def warc_round_trip(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write all pages as WARC files to the new directory ``out_dir``, read them back and summarize each record."""
    archive_dir = out_dir or create_scratch_dir(spark)
    warc.write_archive(Warehouse(spark, data_dir).read_spread("pages"), archive_dir)
    payload_cols = {
        "payload_bytes": length("payload").cast("bigint"),
        "payload_digest": sha1("payload"),
    }
    records = (
        warc.read_archive(spark, archive_dir).withColumns(payload_cols).drop("payload")
    )
    return warc.resolve_revisits(records, list(payload_cols)).select(
        "page_id", *payload_cols, "record_type", "refers_to"
    )


def repeated_span_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all repeated 200-byte substrings and report what was removed and retained per document."""
    return repeated_spans(_documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def exact_copy_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicates after whitespace normalization and identify the document to keep in each group."""
    return find_exact_duplicates(_documents(spark, data_dir)).drop("key")


def language_model_scores(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Score all documents with word-frequency and attention models, both trained with fold 1 held out."""
    docs = _documents(spark, data_dir)
    is_held_out = _in_fold(1)
    tokenizer = SubwordTokenizer(
        spark, tokenizer_path(SCORING_VOCABULARY, tokenizer_dir)
    )
    metric_cols = [
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
        "n_subwords",
    ]
    return attention_scores(docs, ~is_held_out, tokenizer).select(
        "doc_id", is_held_out.alias("held_out"), *metric_cols
    )


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's text metrics, quality score and whether it passes the quality filter."""
    scored = score_quality(_documents(spark, data_dir))
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return scored.select("doc_id", *metric_cols, "base_failed", "kept", "quality")


def near_copy_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate cluster."""
    hex_fingerprint = lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint")
    return find_near_duplicates(_documents(spark, data_dir)).select(
        "doc_id", hex_fingerprint, "component_id"
    )


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    pages = Warehouse(spark, data_dir).read_spread("pages")
    return extract_main_text(pages, fit_labeller(pages)).withColumn(
        "n_chars", length("text").cast("bigint")
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into 2048-token sequences and return the position of each chunk."""
    tokenizer = SubwordTokenizer(
        spark, tokenizer_path(PACKING_VOCABULARY, tokenizer_dir)
    )
    chunks = packing.tokenize_and_split(_documents(spark, data_dir), tokenizer)
    return packing.pack(chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def sentence_piece_ids(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode all documents with SentencePiece and report whether each round trip is lossless."""
    tokenizer = SentencePieces(spark, tokenizer_path(PIECE_MODEL, tokenizer_dir))
    docs = _documents(spark, data_dir).select(
        "doc_id", text_or_empty().alias("text"), tokenizer.round_trip().alias("trip")
    )
    return docs.select(
        "doc_id",
        "trip.ids",
        size("trip.ids").cast("bigint").alias("n_tokens"),
        sha2("trip.decoded", 256).alias("decoded_sha256"),
        (col("trip.decoded") == col("text")).alias("round_trip"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of each document using models trained with fold 0 held out."""
    docs = _documents(spark, data_dir)
    is_held_out = _in_fold(0)
    return (
        LanguageIdentifier.fit(docs.filter(~is_held_out))
        .identify(docs)
        .select(
            "doc_id",
            is_held_out.alias("held_out"),
            col("closest").alias("lang_pred"),
            "score",
            "bits_per_char",
            col("language").alias("lang_accepted"),
        )
    )


def _in_fold(fold: int) -> Column:
    """Return whether a document is in ``fold``. Rows with a null id are in no fold, so are always training data."""
    return is_true(crc32(col("doc_id").cast("string")) % FOLDS == fold)


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return Warehouse(spark, data_dir).read_spread("documents")
