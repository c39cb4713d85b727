"""End-to-end CLI tests, from publishing to serving."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

import pytest

from loglens.cli import main
from loglens.plans import counts_sql, ingest_sql, streams_sql
from loglens.plans.shared_sql import parse_lines_sql
from loglens.serving import read_feeds
from loglens.sources.counter_store import CounterStore
from tests.support import assert_matches_sql, count_rows


def test_publish_consume_serve_and_expire(spark, awkward, tmp_path):
    topic_args = ["--topic", "shop", "--topic-root", f"{tmp_path}/topics"]
    counter_args = ["--counters", f"{tmp_path}/counters"]
    main(["publish", "--data", awkward, *topic_args])
    stream_args = [
        "--checkpoint",
        f"{tmp_path}/checkpoint",
        "--trigger",
        "available-now",
    ]
    main(["consume", *topic_args, *counter_args, *stream_args])

    store = CounterStore(spark, f"{tmp_path}/counters")
    parsed_sql = parse_lines_sql(
        f"(SELECT line AS raw_line FROM ({ingest_sql.PUBLISH_ACCESS_LOG}))"
    )
    total_hits = sum(
        row.hits for row in store.scan().collect() if row.metric == "browsers"
    )
    assert total_hits == count_rows(awkward, f"{parsed_sql} WHERE parse_error IS NULL")

    as_of = datetime.now(timezone.utc) + timedelta(minutes=2)
    main(
        [
            "serve",
            *counter_args,
            "--as-of",
            as_of.isoformat(),
            "--output",
            str(tmp_path),
        ]
    )
    assert spark.read.json(f"{tmp_path}/feeds").select("feed").distinct().count() == 6

    main(["expire", *counter_args, "--as-of", as_of.isoformat(), "--lifetime", "30"])
    assert store.scan().isEmpty()


def test_log_files_are_counted_by_event_time(spark, awkward, tmp_path):
    topic_args = ["--topic", "shop", "--log-root", f"{tmp_path}/logs"]
    main(["publish", "--data", awkward, *topic_args])
    stream_args = [
        "--checkpoint",
        f"{tmp_path}/checkpoint",
        "--trigger",
        "available-now",
    ]
    counter_args = ["--counters", f"{tmp_path}/counters", "--period", "hour"]
    main(
        [
            "consume",
            *topic_args,
            *counter_args,
            *stream_args,
            "--by-event-time",
            f"{tmp_path}/aside",
        ]
    )

    # The files are new but their event times are years old, so every valid line is late.
    late_df, invalid_df = (
        spark.read.parquet(f"{tmp_path}/aside/{n}") for n in ("late", "quarantine")
    )
    lines_written = sum(
        file.read_bytes().count(b"\n") for file in tmp_path.glob("logs/shop/part-*")
    )
    assert late_df.count() + invalid_df.count() == lines_written
    assert CounterStore(spark, f"{tmp_path}/counters").scan().isEmpty()


def test_dashboard_serves_recorded_topic(spark, awkward, tmp_path):
    topic_args = ["--topic", "log_messages.parquet", "--topic-root", awkward]
    stream_args = [
        "--checkpoint",
        f"{tmp_path}/checkpoint",
        "--trigger",
        "available-now",
    ]
    dashboard_args = [
        "--counters",
        f"{tmp_path}/counters",
        "--output",
        str(tmp_path),
        "--replay",
    ]
    main(
        [
            "dashboard",
            *topic_args,
            *stream_args,
            *dashboard_args,
            "--rules",
            f"{awkward}/agent_rules.parquet",
        ]
    )
    feeds_df = read_feeds(spark, f"{tmp_path}/feeds")
    assert assert_matches_sql(feeds_df, awkward, streams_sql.STREAM_DASHBOARD_FEED) > 0


def test_publish_requires_topic(awkward, tmp_path, capsys):
    with pytest.raises(SystemExit):
        main(["publish", "--data", awkward, "--topic-root", str(tmp_path)])
    assert "--topic" in capsys.readouterr().err
    assert list(tmp_path.iterdir()) == []


def test_run_writes_job_output(spark, awkward, tmp_path):
    main(["run", "request_counts", "--data", awkward, "--output", str(tmp_path)])
    output_df = spark.read.parquet(f"{tmp_path}/dataset=request_counts")
    assert assert_matches_sql(output_df, awkward, counts_sql.REQUEST_COUNTS) > 0


def test_jobs_lists_each_job_with_description(capsys):
    main(["jobs"])
    lines = capsys.readouterr().out.splitlines()
    assert "request_counts: Count requests per minute and response code." in lines
    assert all(line.endswith(".") for line in lines)
