from __future__ import annotations

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from debutcast.llm.subwords import tokenizer_path
from debutcast.sources.warehouse import Warehouse
from tests.llm.corpus import as_multiset, documents, edge_case_rows, generate_text

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def make_documents_df(spark, rows):
    return documents(
        spark,
        [
            (doc_id, text, None, "web", text and len(text) or None)
            for doc_id, text in rows
        ],
        SCHEMA,
    )


def test_pipeline_chains_stages_and_resumes_on_rerun(spark, tmp_path):
    shared_passage = generate_text(9, 60)
    texts = {
        1: generate_text(1, 300),
        2: generate_text(1, 300).replace(" ", "  "),
        3: generate_text(3, 3000),
        4: generate_text(3, 3000) + " Ka.",
        5: f"{generate_text(5, 200)} ({shared_passage})",
        6: f"[{shared_passage}] {generate_text(6, 200)}",
        7: "Too short.",
        # This text is deliberately corrupted for the test.
        8: generate_text(8, 200).replace(" ", "%%% "),
    }
    make_documents_df(spark, texts.items()).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    pieces_df = corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "out"))

    warehouse = Warehouse(spark, str(tmp_path / "out"))
    ids_by_stage = [
        sorted(row.doc_id for row in warehouse.read(name).collect())
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert ids_by_stage == [
        [1, 2, 3, 4, 5, 6],
        [1, 3, 4, 5, 6],
        [1, 3, 5, 6],
        [1, 3, 5, 6],
    ]
    expected_texts = {
        1: texts[1],
        3: texts[3],
        5: f"{generate_text(5, 200)} ()",
        6: f"[] {generate_text(6, 200)}",
    }
    deduped_df = warehouse.read("suffix_array_dedup").select(
        "doc_id", "text", "n_chars"
    )
    assert as_multiset(deduped_df) == as_multiset(
        (doc_id, text, len(text)) for doc_id, text in expected_texts.items()
    )

    tokenizer = Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json"))
    pieces = sorted(pieces_df.collect())
    for doc_id, text in expected_texts.items():
        token_ids = np.frombuffer(
            b"".join(piece.ids for piece in pieces if piece.doc_id == doc_id), "<u4"
        )
        assert tokenizer.decode(token_ids[:-1].tolist()) == text

    assert as_multiset(
        corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "out"))
    ) == as_multiset(pieces)
    assert all(
        len(warehouse.table(name).versions()) == 1 for name, _ in corpus_pipeline.STAGES
    )


@pytest.mark.parametrize("position, rows_left", [(0, 8), (1, 10), (2, 9), (3, 10)])
def test_cleaning_stage_handles_edge_cases_and_preserves_schema(
    spark, position, rows_left
):
    docs_df = make_documents_df(spark, edge_case_rows())
    result_df = corpus_pipeline.STAGES[position][1](spark, docs_df, "")
    assert result_df.dtypes == docs_df.dtypes and len(result_df.collect()) == rows_left


def test_packing_handles_edge_cases(spark):
    pieces_df = corpus_pipeline.pack_sequences(
        spark, make_documents_df(spark, edge_case_rows()), ""
    )
    assert pieces_df.filter("piece = 0").count() == len(edge_case_rows())


def test_empty_input_returns_no_rows(spark, tmp_path):
    make_documents_df(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
