"""Tests for jobs that write to storage: quarantine tables, catalog entries and idempotency."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from loglens import maintenance, metrics
from loglens.plans import counts_sql, ingest, storage
from loglens.plans.shared_sql import VALID_WRITES
from loglens.sources.agent_rules import built_in_rules
from loglens.sources.counter_store import CounterStore
from loglens.sources.datasets import SCHEMAS
from loglens.sources.tables import KeyedTable
from loglens.sources.topic import FolderTopic, KafkaTopic, from_kafka_records
from tests.support import (
    assert_matches_sql,
    at,
    count_rows,
    make_df,
    collect_sorted_rows,
)

COUNTERS_SCHEMA = SCHEMAS["stored_counters"]


@pytest.mark.parametrize(
    "job",
    [
        ingest.parse_access_logs,
        ingest.rejected_logs,
        storage.create_counter_tables,
        storage.upsert_counters,
        storage.expire_counters,
        storage.backfill_counters_from_files,
        storage.repair_late_windows,
        storage.counter_rollup,
        storage.ordered_history,
    ],
)
def test_job_is_idempotent(spark, awkward, tmp_path, job):
    def run_job():
        result = collect_sorted_rows(job(spark, awkward, str(tmp_path)))
        return result, sum(
            pq.read_metadata(file).num_rows for file in tmp_path.rglob("*.parquet")
        )

    assert run_job() == run_job()


def test_typed_tables_are_registered_in_catalog_and_reflect_store_updates(
    spark, tmp_path
):
    store = CounterStore(spark, str(tmp_path / "it's"), namespace="typed_tables")
    quarantine = KeyedTable(
        spark, str(tmp_path / "refused"), maintenance.REJECTED_COUNTERS
    )
    keys = [("requests", "200"), ("requests", "0200"), ("os", ""), ("OS", "Linux")]
    counters_df = make_df(spark, [(*key, at(0), 1) for key in keys], COUNTERS_SCHEMA)
    maintenance.load_counters(counters_df, store, quarantine)
    assert spark.table("typed_tables.requests").dtypes == [
        ("response_code", "int"),
        ("timestamp", "timestamp_ntz"),
        ("count", "bigint"),
    ]
    assert collect_sorted_rows(store.view(metrics.REQUESTS)) == [(200, at(0), 1)]
    reasons = [row[-1] for row in collect_sorted_rows(quarantine.read())]
    assert reasons == ["unknown_metric", "missing_key", "bad_integer_key"]

    store.upsert(make_df(spark, [("requests", "404", at(90_000), 2)], COUNTERS_SCHEMA))
    assert collect_sorted_rows(store.view(metrics.REQUESTS)) == [
        (200, at(0), 1),
        (404, at(90_000), 2),
    ]
    assert collect_sorted_rows(store.unexpired(at(3599))) == [
        ("requests", "200", at(0), 1)
    ]
    assert collect_sorted_rows(store.unexpired(at(3600))) == []
    store.expire(at(3600))
    assert collect_sorted_rows(store.view(metrics.REQUESTS)) == [(404, at(90_000), 2)]
    assert store.scan(metrics.OS).isEmpty()


def test_catalog_resolves_relative_store_path(spark, tmp_path):
    store = CounterStore(spark, os.path.relpath(tmp_path / "50% of a name"))
    store.create_tables()
    store.upsert(make_df(spark, [("os", "iOS", at(0), 1)], COUNTERS_SCHEMA))
    assert collect_sorted_rows(store.view(metrics.OS)) == [("iOS", at(0), 1)]


def test_every_invalid_write_is_quarantined_with_a_reason(spark, awkward, tmp_path):
    storage.upsert_counters(spark, awkward, str(tmp_path))
    rejected_df = KeyedTable(
        spark, f"{tmp_path}/quarantine", maintenance.REJECTED_WRITES
    ).read()
    expected_sql = f"SELECT write_id FROM counter_writes EXCEPT SELECT write_id FROM {VALID_WRITES}"
    assert assert_matches_sql(
        rejected_df.dropna(subset="reason").select("write_id"), awkward, expected_sql
    )


def test_late_window_repair_counts_every_request(spark, awkward, tmp_path):
    storage.repair_late_windows(spark, awkward, str(tmp_path))
    repaired_df = CounterStore(spark, f"{tmp_path}/counters").scan()
    assert_matches_sql(repaired_df, awkward, counts_sql.ALL_COUNTS)


def test_backfill_reads_log_directory(spark, tmp_path):
    # Both the valid line and the malformed line are synthetic.
    line = 'se h - - [01/Jan/2024:13:00:59 +0100] "POST /store/checkout HTTP/1.1" 500 - "curl/8"'
    (tmp_path / "logs").mkdir()
    (tmp_path / "logs" / "web.log").write_text(f"{line}\n{line}\r\njunk\njunk\n")
    store = CounterStore(spark, str(tmp_path / "counters"))
    store.upsert(
        make_df(
            spark,
            [("orders", "0", at(60), 9), ("orders", "0", at(60.5), 8)],
            COUNTERS_SCHEMA,
        )
    )
    quarantine = KeyedTable(
        spark, str(tmp_path / "refused"), maintenance.MALFORMED_LINES
    )
    maintenance.backfill(str(tmp_path / "logs"), built_in_rules(), store, quarantine)
    assert collect_sorted_rows(store.scan()) == [
        ("browsers", "curl", at(60), 2),
        ("countries", "se", at(60), 2),
        ("orders", "0", at(60), 2),
        ("orders", "0", at(60.5), 8),
        ("os", "Other", at(60), 2),
        ("requests", "500", at(60), 2),
    ]
    assert collect_sorted_rows(quarantine.read()) == [
        ("web.log", "junk", "no_match", 2)
    ]


def test_daily_rollup_equals_sum_of_hourly_rollups_across_runs(spark, tmp_path):
    archive = KeyedTable(spark, str(tmp_path), maintenance.ROLLUPS)
    first_batch = [
        ("os", "iOS", at(60), 1),
        ("os", "iOS", at(3660), 2),
        ("os", "Gone", at(3660), 5),
    ]
    second_batch = [("os", "iOS", at(3660), 20), ("os", "iOS", at(7200), 300)]
    for rows in (first_batch, second_batch):
        maintenance.archive_rollups(make_df(spark, rows, COUNTERS_SCHEMA), archive)
    assert collect_sorted_rows(archive.read().drop("metric")) == [
        ("day", at(-12 * 3600), "iOS", 321, 3, 300),
        ("hour", at(0), "iOS", 1, 1, 1),
        ("hour", at(3600), "iOS", 320, 2, 300),
    ]


def test_history_files_are_sorted_by_key_and_position(spark, recorded, tmp_path):
    storage.ordered_history(spark, recorded, str(tmp_path))
    sort_keys = [
        (row["metric"], row["counter_key"], row["position"])
        for file in sorted(tmp_path.rglob("*.parquet"))
        for row in pq.read_table(file).to_pylist()
    ]
    assert sort_keys == sorted(sort_keys)
    assert len(sort_keys) == count_rows(recorded, "stored_counters")


@pytest.mark.parametrize("name", [None, "", " ", "../up"])
def test_topic_rejects_invalid_name(name):
    for topic_class in (FolderTopic, KafkaTopic):
        with pytest.raises(ValueError, match="topic name"):
            topic_class(name, "somewhere")


def test_published_messages_have_null_keys_and_unique_offsets_per_partition(
    spark, tmp_path
):
    topic = FolderTopic("log", str(tmp_path))
    lines_df = make_df(spark, [("é",)] * 10, "line string").repartition(3)
    topic.publish(lines_df)
    topic.publish(lines_df)
    messages = topic.read(spark).collect()
    assert (
        len({(message.topic_partition, message.msg_offset) for message in messages})
        == 20
    )
    assert {(message.msg_key, bytes(message.payload)) for message in messages} == {
        (None, "é".encode())
    }


def test_kafka_records_are_converted_to_message_schema(spark, tmp_path):
    kafka_df = make_df(
        spark,
        [(None, b"x", 3, 9)],
        "key binary, value binary, partition int, offset bigint",
    ).withColumn("timestamp", F.to_timestamp(F.lit("2024-01-01T13:00:00+01:00")))
    messages_df = from_kafka_records(kafka_df)
    assert messages_df.dtypes == FolderTopic("log", str(tmp_path)).read(spark).dtypes
    assert collect_sorted_rows(messages_df) == [(9, 3, None, b"x", at(0))]
