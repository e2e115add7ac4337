"""Tests for the corpus pipeline. All documents, and the password in one of them, are synthetic."""

import pytest

import corpus_pipeline
from tests.llm.corpus import create_documents_df, generate_text, sha256
from tests.support import assert_same_rows, write_rows
from wardline.llm.bpe import default_tokenizer_path, load_tokenizer
from wardline.llm.tables import BENCHMARK, DOCUMENTS

QUESTION = generate_text(15, seed=0)
CLEAN = generate_text(100, seed=1)
LONG = generate_text(30_000, seed=2)
ROWS = [
    (1, CLEAN, "en", "web", len(CLEAN)),
    (1, CLEAN, "en", "web", len(CLEAN)),
    (2, CLEAN + " again", "en", "web", None),
    (3, f"{generate_text(100, seed=3)} {QUESTION}", "en", None, None),
    (4, "log in with password=made-up-123 today", None, None, None),
    (5, LONG, "en", "web", len(LONG)),
    (6, "12345 !!!", "en", "web", 9),
    (7, "", "en", "web", 0),
    (8, None, None, None, None),
    (None, "no id", "en", "web", 5),
]
DROPPED_IDS_BY_STAGE = {
    "language_id": [6, 7, 8],
    "jaccard_join": [1, 2],
    "decontamination": [3],
    "secret_scan": [],
    "bpe_encoding": [],
}


@pytest.fixture
def corpus_dir(data_dir):
    write_rows(data_dir, BENCHMARK, [("1", QUESTION)])
    return data_dir


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_handles_edge_cases_and_extra_columns(spark, corpus_dir, name, stage):
    result_df = stage(
        spark, create_documents_df(spark, ROWS, DOCUMENTS.schema), corpus_dir
    )
    retained_ids = [row.doc_id for row in result_df.collect()]
    assert sorted(retained_ids + DROPPED_IDS_BY_STAGE[name], key=str) == [
        row[0] for row in ROWS
    ]
    if name != "bpe_encoding":
        assert {
            field.name: field.dataType for field in result_df.schema
        } == DOCUMENTS.types


def test_pipeline_filters_redacts_and_tokenizes_end_to_end(spark, corpus_dir):
    write_rows(corpus_dir, DOCUMENTS, ROWS)
    tokenizer = load_tokenizer(spark, default_tokenizer_path())
    texts = {1: CLEAN, 4: "log in with [REDACTED] today", 5: LONG, None: "no id"}
    encoded = {doc_id: tokenizer.encode(text).ids for doc_id, text in texts.items()}
    expected = [
        (key, ids, len(ids), sha256(tokenizer.decode(ids)))
        for key, ids in encoded.items()
    ]
    assert_same_rows(corpus_pipeline.run(spark, corpus_dir), expected)


def test_empty_input_returns_no_rows(spark, corpus_dir):
    write_rows(corpus_dir, DOCUMENTS, [])
    assert corpus_pipeline.run(spark, corpus_dir).collect() == []
