"""Test that the pre-join Bloom filter has no false negatives and does not shuffle rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from loglens.llm import sieve
from tests.llm.support import make_edge_case_documents, make_edge_case_rows


@pytest.mark.parametrize(("pages", "by_chance"), [(sieve.MAX_PAGES, 0.01), (1, 0.8)])
def test_no_false_negatives_and_bounded_false_positive_rate(
    spark, monkeypatch, pages, by_chance
):
    monkeypatch.setattr(sieve, "MAX_PAGES", pages)
    splits = sieve.split_by_bloom_filter(
        spark.range(100_000), spark.range(20_000), "id"
    )
    candidate_ids, unmatched_ids = (
        [key for [key] in split_df.collect()] for split_df in splits
    )
    assert sorted(candidate_ids + unmatched_ids) == list(range(100_000))
    assert min(unmatched_ids) >= 20_000
    assert len(candidate_ids) - 20_000 < by_chance * 80_000


def test_preserves_partitioning(spark):
    df = spark.range(0, 1000, 1, 5).withColumn("before", F.spark_partition_id())
    for split_df in sieve.split_by_bloom_filter(df, spark.range(0, 1000, 7), "id"):
        partition_deltas = split_df.select(
            F.col("before") - F.spark_partition_id()
        ).collect()
        assert {delta for [delta] in partition_deltas} == {0}


def test_handles_edge_case_rows_and_empty_key_set(spark):
    docs = make_edge_case_documents(spark)
    candidates_df, unmatched_df = sieve.split_by_bloom_filter(
        docs, docs.filter("doc_id IS NULL"), "doc_id"
    )
    assert candidates_df.columns == unmatched_df.columns == docs.columns
    assert [row.doc_id for row in candidates_df.collect()] == [None, None]
    counts = [
        split_df.count()
        for split_df in sieve.split_by_bloom_filter(docs, docs.limit(0), "doc_id")
    ]
    assert counts == [0, len(make_edge_case_rows())]
