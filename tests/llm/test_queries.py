"""Test reports on recorded documents against DuckDB SQL and labels, and on empty tables."""

from __future__ import annotations

import re
import zlib

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from loglens.llm import queries, queries_sql
from tests.support import assert_same_rows, get_physical_plan

TABLES = ("documents", "embeddings")
REFERENCE_SQL = {
    queries.bpe_round_trip: queries_sql.TEXT_DIGESTS,
    queries.embedding_groups: queries_sql.EMBEDDING_GROUPS,
    queries.language_model_scores: queries_sql.UNIGRAM_SCORES,
    queries.license_labels: queries_sql.LICENSE_NAMES,
    queries.quality_verdicts: queries_sql.QUALITY_MEASURES,
    queries.near_duplicate_classes: queries_sql.NEAR_DUPLICATE_CLASSES,
    queries.secret_spans: queries_sql.SECRET_COUNTS,
    queries.balanced_shards: queries_sql.BYTE_SIZES,
    queries.source_mix: queries_sql.WORD_SIZES,
}


def assert_report_matches_sql(spark, data_dir, report):
    connection = duckdb.connect()
    connection.create_function(
        "crc32", lambda text: zlib.crc32(text.encode()), [str], int
    )
    for name in TABLES:
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    reference = connection.sql(REFERENCE_SQL[report])
    result_df = report(spark, data_dir)
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython", get_physical_plan(result_df)
    )
    actual = result_df.select(reference.columns).toArrow()
    expected = reference.to_arrow_table()
    assert actual.schema.types == expected.schema.types
    assert_same_rows(
        *[zip(*table.to_pydict().values()) for table in (actual, expected)]
    )


@pytest.mark.parametrize("report", REFERENCE_SQL)
def test_report_matches_sql_on_recorded_data(spark, recorded, report):
    assert_report_matches_sql(spark, recorded, report)


@pytest.mark.parametrize("report", [*REFERENCE_SQL, queries.language_predictions])
def test_empty_input_returns_no_rows(spark, recorded, tmp_path, report):
    for name in TABLES:
        schema = pq.read_schema(f"{recorded}/{name}.parquet")
        pq.write_table(schema.empty_table(), tmp_path / f"{name}.parquet")
    assert report(spark, str(tmp_path)).collect() == []


def test_predicts_language_of_held_out_documents(spark, recorded):
    held_out_df = queries.language_predictions(spark, recorded).filter("held_out")
    labelled_df = held_out_df.join(queries.read_documents(spark, recorded), "doc_id")
    assert labelled_df.agg(F.expr("avg(int(lang = lang_pred))")).first()[0] > 0.98


def test_additional_quality_rules_match_labels(spark, recorded):
    verdicts_df = queries.quality_verdicts(spark, recorded).filter("NOT base_failed")
    labelled_df = verdicts_df.join(
        spark.read.parquet(f"{recorded}/labels.parquet"), "doc_id"
    )
    pass_rates = dict(
        labelled_df.groupBy("quality").agg(F.expr("avg(int(kept))")).collect()
    )
    assert pass_rates[1] > 0.99 and pass_rates[0] < 0.1
