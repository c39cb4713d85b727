"""Tests for streaming jobs with restarts, replayed batches and out-of-order input."""

from __future__ import annotations

import json
import time
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from loglens.plans import streams, streams_sql
from loglens.plans.shared_sql import (
    IS_LATE,
    MESSAGE_LINES,
    VALID_MESSAGES,
    parse_lines_sql,
)
from loglens.sources.agent_rules import built_in_rules
from loglens.sources.counter_store import CounterStore
from loglens.sources.datasets import SCHEMAS
from loglens.sources.tables import KeyedTable
from loglens.sources.topic import FolderTopic, KafkaTopic, TextTopic
from loglens.streaming import consumer, monitors
from loglens.streaming.replay import ReplaySource
from loglens.streaming.runtime import AVAILABLE_NOW, await_streams, start_stream
from tests import awkward_data
from tests.support import (
    make_arrow_table,
    assert_matches_sql,
    at,
    count_rows,
    make_df,
    run_duckdb_query,
    collect_sorted_rows,
)

# Synthetic log line.
CHECKOUT_LINE = 'se h - - [01/Jan/2024:12:00:00 +0000] "POST /store/checkout HTTP/1.1" 200 1 "curl/8"'

STREAMED_DATASETS = ("web_requests", "log_messages", "counter_writes")
EXACT_STREAMS = [
    "consume_access_log",
    "consume_by_event_time",
    "stream_dashboard_feed",
    "stream_land_records",
    "stream_latest_counters",
    "stream_top_keywords",
    "stream_error_alerts",
    "stream_silent_countries",
    "stream_visitor_sessions",
    "stream_checkout_views",
    "stream_new_visitors",
]


def delete_last_commit(output_dir: Path) -> None:
    """Delete each checkpoint's latest commit to simulate a crash between batch write and commit."""
    for commits_dir in output_dir.rglob("commits"):
        last_batch_id = max(
            (file.name for file in commits_dir.iterdir() if file.name.isdigit()),
            key=int,
        )
        for file in commits_dir.glob(f"*{last_batch_id}*"):
            file.unlink()


def run_incrementally(
    spark, job, base_dir: Path, by_arrival: bool, streamed_names=STREAMED_DATASETS
):
    """Restart ``job`` for each third of the input, replaying its last batch every time."""
    datasets = awkward_data.build_datasets(seed=2)
    if by_arrival:
        for name in streamed_names:
            datasets[name].sort(key=lambda row: row[-1])
    static_datasets = {
        name: rows for name, rows in datasets.items() if name not in streamed_names
    }
    data_dir = awkward_data.write_datasets(base_dir / "data", static_datasets)
    output_dir = base_dir / "output"
    for chunk_index in range(3):
        for name in streamed_names:
            rows = datasets[name]
            chunk = rows[
                chunk_index * len(rows) // 3 : (chunk_index + 1) * len(rows) // 3
            ]
            path = Path(data_dir, f"{name}.parquet", f"third-{chunk_index}.parquet")
            pq.write_table(make_arrow_table(chunk, SCHEMAS[name]), path)
        delete_last_commit(output_dir)
        job(spark, data_dir, str(output_dir))
    output_files = sorted(output_dir.rglob("*.parquet"))
    result_df = job(spark, data_dir, str(output_dir))
    assert sorted(output_dir.rglob("*.parquet")) == output_files
    return result_df, data_dir


@pytest.mark.parametrize("by_arrival", [False, True], ids=["shuffled", "by_arrival"])
@pytest.mark.parametrize("name", EXACT_STREAMS)
def test_output_is_exactly_once_across_restarts_and_replays(
    spark, tmp_path, name, by_arrival
):
    result_df, data_dir = run_incrementally(
        spark, getattr(streams, name), tmp_path, by_arrival
    )
    assert (
        assert_matches_sql(result_df, data_dir, getattr(streams_sql, name.upper())) > 0
    )


def test_polls_are_served_exactly_once_across_restarts_and_replays(spark, tmp_path):
    job = streams.serve_live_panels
    streamed_names = ["dashboard_polls"]
    result_df, data_dir = run_incrementally(spark, job, tmp_path, False, streamed_names)
    assert assert_matches_sql(result_df, data_dir, streams_sql.SERVE_LIVE_PANELS) > 0


def test_active_visitor_counts_are_consistent_across_restarts(spark, tmp_path):
    job = streams.stream_approx_active_visitors
    result_df, data_dir = run_incrementally(spark, job, tmp_path, by_arrival=True)
    assert collect_sorted_rows(result_df) == collect_sorted_rows(job(spark, data_dir))


def test_counted_late_and_invalid_messages_sum_to_input_count(spark, tmp_path):
    counters_df, data_dir = run_incrementally(
        spark, streams.consume_by_event_time, tmp_path, False
    )
    late_df = spark.read.parquet(f"{tmp_path}/output/late").select(
        "msg_offset", "raw_line"
    )
    invalid_df = spark.read.parquet(f"{tmp_path}/output/quarantine").select(
        "raw_line", "parse_error"
    )
    excluded_count = assert_matches_sql(
        late_df,
        data_dir,
        f"SELECT msg_offset, raw_line FROM {VALID_MESSAGES} WHERE {IS_LATE}",
    ) + assert_matches_sql(
        invalid_df,
        data_dir,
        f"SELECT raw_line, parse_error FROM {parse_lines_sql(MESSAGE_LINES)} WHERE parse_error IS NOT NULL",
    )
    request_count = sum(
        row.hits for row in counters_df.collect() if row.metric == "requests"
    )
    assert request_count + excluded_count == count_rows(data_dir, "log_messages")


def test_landing_quarantines_each_invalid_message_once(spark, awkward, tmp_path):
    streams.stream_land_records(spark, awkward, str(tmp_path))
    quarantine_df = KeyedTable(
        spark, f"{tmp_path}/quarantine", consumer.INVALID_MESSAGES
    ).read()
    expected_sql = f"""
        SELECT DISTINCT topic_partition, msg_offset, arrived_at, payload, parse_error
        FROM {parse_lines_sql(MESSAGE_LINES)} WHERE parse_error IS NOT NULL
    """
    assert assert_matches_sql(quarantine_df, awkward, expected_sql) > 0


def test_watermark_evicts_expired_windows_and_drops_late_rows(spark, tmp_path):
    def make_requests_df(*seconds):
        rows = [(at(second), 200) for second in seconds]
        return make_df(spark, rows, "event_time timestamp_ntz, response_code int")

    source = ReplaySource(spark, str(tmp_path / "inbox"), make_requests_df().schema)
    counts = KeyedTable(spark, str(tmp_path / "counts"), monitors.RESPONSE_COUNTS)
    for batch_seconds in [(10, 59, 60), (30, 300), (310,), (40, 41, 320)]:
        source.deliver(make_requests_df(*batch_seconds))
        checkpoint = str(tmp_path / "checkpoint")
        query = monitors.start_response_counts(
            source.stream(), counts, checkpoint, AVAILABLE_NOW
        )
        await_streams(query)
    assert collect_sorted_rows(counts.read()) == [
        (at(0), 200, 3),
        (at(60), 200, 1),
        (at(300), 200, 3),
    ]
    assert query.lastProgress.stateOperators[0].numRowsTotal == 1
    assert (
        monitors.dropped_as_late(spark.read.parquet(f"{tmp_path}/inbox"), counts) == 2
    )


@pytest.mark.parametrize(("datasets", "deliveries"), [("recorded", 3), ("awkward", 8)])
def test_watermarked_counts_include_all_on_time_requests(
    spark, request, tmp_path, datasets, deliveries
):
    data_dir = request.getfixturevalue(datasets)
    result_df = streams.stream_watermarked_counts(
        spark, data_dir, str(tmp_path), deliveries
    )
    hits = {row[:2]: row.hits for row in result_df.collect()}
    bounds = run_duckdb_query(
        data_dir,
        """
        SELECT begun, response_code, count(*) FILTER (seen < begun + INTERVAL 3 MINUTE), count(*)
        FROM (
            SELECT *, date_trunc('minute', event_time) AS begun,
                max(event_time) OVER (ORDER BY arrived_at) AS seen
            FROM web_requests
        )
        WHERE response_code IS NOT NULL GROUP BY ALL
        """,
    ).fetchall()
    assert set(hits) <= {row[:2] for row in bounds}
    for minute, code, on_time_count, total_count in bounds:
        assert on_time_count <= hits.get((minute, code), 0) <= total_count
    report = json.loads((tmp_path / "report.json").read_text())
    assert report == {
        "dropped_as_late": sum(row[3] for row in bounds) - sum(hits.values())
    }


def test_state_store_retains_only_open_windows(spark, recorded, tmp_path, monkeypatch):
    monkeypatch.setattr(streams, "new_work_dir", lambda *_: str(tmp_path))
    counts = streams.stream_watermarked_counts(spark, recorded).collect()
    max_event_time = run_duckdb_query(
        recorded, "SELECT max(event_time) FROM web_requests"
    ).fetchall()[0][0]
    open_windows = [
        row
        for row in counts
        if row.window_start + timedelta(minutes=3) > max_event_time
    ]
    state_df = spark.read.format("statestore").load(f"{tmp_path}/checkpoint")
    assert 0 < state_df.count() == len(open_windows) < 20


def test_landing_fails_on_missing_offsets_instead_of_deduplicating(spark, tmp_path):
    topic = TextTopic("log", str(tmp_path))
    topic.publish(make_df(spark, [(CHECKOUT_LINE,)] * 2, "line string"))
    records = KeyedTable(spark, f"{tmp_path}/records", consumer.LANDED_RECORDS)
    quarantine = KeyedTable(spark, f"{tmp_path}/quarantine", consumer.INVALID_MESSAGES)
    stream_args = f"{tmp_path}/state", AVAILABLE_NOW
    with pytest.raises(StreamingQueryException, match="a partition and an offset"):
        await_streams(
            consumer.start_landing(
                topic.stream(spark), records, quarantine, *stream_args
            )
        )
    assert records.is_new()


def test_kafka_max_offsets_per_trigger_has_overridable_default(spark):
    assert (
        int(KafkaTopic("log", "broker").stream_settings(spark)["maxOffsetsPerTrigger"])
        > 0
    )
    configured_topic = KafkaTopic("log", "broker", {"maxOffsetsPerTrigger": "7"})
    assert configured_topic.stream_settings(spark)["maxOffsetsPerTrigger"] == "7"


@pytest.mark.parametrize("kind", [FolderTopic, TextTopic])
def test_file_backlog_is_split_into_micro_batches(spark, tmp_path, monkeypatch, kind):
    monkeypatch.setattr("loglens.sources.datasets._BATCH_BYTES_PER_CORE", 1)
    topic = kind("log", str(tmp_path))
    batch_sizes = []
    for _ in range(3):
        topic.publish(make_df(spark, [(CHECKOUT_LINE * 10,)], "line string"))
    stream_args = f"{tmp_path}/state", AVAILABLE_NOW
    await_streams(
        start_stream(
            topic.stream(spark),
            lambda df, _: batch_sizes.append(df.count()),
            *stream_args,
        )
    )
    assert batch_sizes == [1, 1, 1]


@pytest.mark.parametrize("kind", [FolderTopic, TextTopic])
def test_running_consumer_processes_new_messages(spark, tmp_path, kind):
    topic = kind("log", str(tmp_path))
    store = CounterStore(spark, f"{tmp_path}/counters")
    query = consumer.start_consumer(
        topic.stream(spark),
        built_in_rules(),
        store,
        f"{tmp_path}/state",
        "1 second",
        horizon=600,
    )
    try:
        for expected_count in (2, 4):
            topic.publish(
                make_df(
                    spark,
                    [(CHECKOUT_LINE,), ("junk",), (CHECKOUT_LINE,)],
                    "line string",
                )
            )
            time.sleep(1)
            query.processAllAvailable()
            orders_df = spark.sql(f"SELECT sum(count) FROM {store.namespace}.orders")
            assert orders_df.first()[0] == expected_count
    finally:
        query.stop()
