"""Test each pipeline stage on edge-case rows, and the full pipeline on a synthetic corpus."""

from __future__ import annotations

import pytest

import corpus_pipeline
from loglens.llm import bpe
from loglens.operators import joins
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    documents,
    make_edge_case_documents,
    make_edge_case_rows,
    generate_text,
    split_words,
)
from tests.support import sort_rows, collect_sorted_rows

COLUMNS = [field.split()[0] for field in DOCUMENTS_SCHEMA.split(",")]


def run_stage(stage, spark):
    docs_df = make_edge_case_documents(spark)
    result_df = stage(spark, docs_df, "")
    assert result_df.dtypes == docs_df.dtypes
    rows = collect_sorted_rows(result_df)
    assert {value for row in rows for value in row[len(COLUMNS) :]} == {"extra"}
    return [row[: len(COLUMNS)] for row in rows]


def test_quality_filter_drops_only_short_texts(spark):
    expected = sort_rows(
        row for row in make_edge_case_rows() if len(split_words(row[1])) >= 10
    )
    assert run_stage(corpus_pipeline.drop_low_quality, spark) == expected


@pytest.mark.parametrize("broadcast_bytes", [joins.MAX_BROADCAST_BYTES, 0])
def test_deduplication_keeps_one_row_per_cluster(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", broadcast_bytes)
    duplicates = [
        row
        for row in make_edge_case_rows()
        if row[1] == generate_text(40, 1) and row[0] != 9
    ]
    expected = sort_rows(set(make_edge_case_rows()) - set(duplicates))
    assert run_stage(corpus_pipeline.drop_near_duplicates, spark) == expected


def test_rows_without_secrets_are_unchanged(spark):
    assert run_stage(corpus_pipeline.redact_secrets, spark) == sort_rows(
        make_edge_case_rows()
    )


def test_small_sources_are_upsampled(spark):
    mixed_rows = run_stage(corpus_pipeline.mix_sources, spark)
    assert set(mixed_rows) <= set(make_edge_case_rows())
    assert [mixed_rows.count(row) for row in make_edge_case_rows() if not row[3]] == [
        3,
        3,
        3,
    ]


def test_every_row_is_encoded(spark):
    rows = corpus_pipeline.encode_tokens(
        spark, make_edge_case_documents(spark), ""
    ).collect()
    assert [(r.doc_id, r.n_tokens > 0) for r in rows] == [
        (r[0], bool(r[1])) for r in make_edge_case_rows()
    ]


def test_pipeline_end_to_end(spark, tmp_path):
    # This is a dummy password used only for testing.
    text_with_secret = f"{generate_text(60, 3)} password: correct-horse-battery"
    texts = [
        generate_text(200, 1),
        generate_text(200, 1),
        generate_text(195, 1),
        "buy now " * 50,
        generate_text(80, 2),
        text_with_secret,
    ]
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    decoded_df = bpe.decode(corpus_pipeline.run(spark, str(tmp_path))).select(
        "doc_id", "decoded"
    )
    redacted_text = f"{generate_text(60, 3)} password: [SECRET]"
    assert collect_sorted_rows(decoded_df) == [
        (0, texts[0]),
        (4, texts[4]),
        (5, redacted_text),
    ]


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_empty_input_produces_empty_output(spark, name, stage):
    assert stage(spark, documents(spark, []), "").isEmpty(), name
