from __future__ import annotations

import re
import zlib

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from debutcast.llm import queries
from tests.llm.corpus import as_multiset

COLUMNS = {
    queries.warc_round_trip: "page_id:bigint,payload_bytes:bigint,payload_digest:string,record_type:string,"
    "refers_to:bigint",
    queries.repeated_span_report: "doc_id:bigint,n_bytes:bigint,n_removed:bigint,n_spans:bigint,kept_sha256:string",
    queries.exact_copy_report: "doc_id:bigint,keep_id:bigint,group_size:bigint,kept:boolean,text_sha256:string",
    queries.language_model_scores: "doc_id:bigint,held_out:boolean,n_tokens:bigint,n_known:bigint,train_tokens:bigint,"
    "base_score:double,score:double,n_subwords:bigint",
    queries.quality_report: "doc_id:bigint,n_words:bigint,word_chars:bigint,n_symbols:bigint,n_dup_lines:bigint,"
    "n_repeat_words:bigint,base_failed:boolean,kept:boolean,quality:double",
    queries.near_copy_report: "doc_id:bigint,fingerprint:string,component_id:bigint",
    queries.page_main_texts: "page_id:bigint,url:string,text:string,n_chars:bigint",
    queries.packed_pieces: "doc_id:bigint,piece:int,start:bigint,length:bigint,ids_crc32:bigint,sequence_id:bigint,"
    "offset:bigint",
    queries.sentence_piece_ids: "doc_id:bigint,ids:array<int>,n_tokens:bigint,decoded_sha256:string,round_trip:boolean",
    queries.document_languages: "doc_id:bigint,held_out:boolean,lang_pred:string,score:double,bits_per_char:double,"
    "lang_accepted:string",
}


@pytest.mark.parametrize("query", COLUMNS, ids=lambda query: query.__name__)
def test_empty_input_returns_no_rows_with_expected_schema(
    spark, sample_dir, tmp_path, query
):
    for filename in ("documents.parquet", "pages.parquet"):
        pq.write_table(
            pq.read_schema(f"{sample_dir}/{filename}").empty_table(),
            tmp_path / filename,
        )
    result_df = query(spark, str(tmp_path))
    assert (
        result_df.schema.simpleString() == f"struct<{COLUMNS[query]}>"
        and not result_df.collect()
    )


@pytest.mark.parametrize(
    "query, sql",
    [
        (queries.warc_round_trip, queries.WARC_ROUND_TRIP_SQL),
        (queries.exact_copy_report, queries.EXACT_COPY_REPORT_SQL),
    ],
    ids=["warc_round_trip", "exact_copy_report"],
)
def test_results_match_reference_sql(spark, sample_dir, tmp_path, query, sql):
    conn = duckdb.connect()
    for name in ("documents", "pages"):
        table = pq.read_table(f"{sample_dir}/{name}.parquet")
        with_duplicates = pa.concat_tables([table, table[:60]])
        with_duplicates = with_duplicates.set_column(
            0, table.field(0), [range(len(with_duplicates))]
        )
        pq.write_table(with_duplicates, tmp_path / f"{name}.parquet")
        conn.register(name, with_duplicates)
    assert as_multiset(query(spark, str(tmp_path))) == as_multiset(
        conn.sql(sql).fetchall()
    )


def test_fingerprints_are_sixteen_hex_digits(spark, sample_dir):
    assert all(
        re.fullmatch("[0-9a-f]{16}", row.fingerprint)
        for row in queries.near_copy_report(spark, sample_dir).collect()
    )


def test_identifies_language_of_held_out_documents(spark, sample_dir):
    docs_df = spark.read.parquet(f"{sample_dir}/documents.parquet")
    rows = (
        queries.document_languages(spark, sample_dir).join(docs_df, "doc_id").collect()
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    is_correct = [row.lang_pred == row.lang for row in rows if row.held_out]
    assert sum(is_correct) >= 0.97 * len(is_correct)
