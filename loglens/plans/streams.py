"""Streaming jobs that process all available data in the recorded datasets, then stop.

When rerun with the same ``output_dir``, a job resumes from its checkpoint and reads only new
files. To run a job continuously, call its ``start_*`` function in :mod:`loglens.streaming`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loglens import maintenance, serving
from loglens.operators import counter_upkeep
from loglens.session import materialize, new_work_dir
from loglens.sources import filesystem
from loglens.sources.agent_rules import read_rules
from loglens.sources.counter_store import COUNTERS, CounterStore
from loglens.sources.datasets import (
    read_counters,
    read_requests,
    read_table,
    stream_table,
)
from loglens.sources.exports import write_report
from loglens.sources.tables import KeyedTable
from loglens.streaming import consumer, dashboard, latest, monitors, replay, visitors
from loglens.streaming.runtime import AVAILABLE_NOW, await_streams


def _messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "log_messages", spread=True)


def _stream_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "web_requests")


def _available_now_options(folder: str) -> dict[str, str]:
    return {"checkpoint": f"{folder}/checkpoint", "trigger": AVAILABLE_NOW}


def consume_access_log(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the log topic into the six counter tables, by minute of arrival."""
    folder = output_dir or new_work_dir(spark, "consumer")
    store = CounterStore(spark, f"{folder}/counters")
    rules = read_rules(spark, data_dir)
    await_streams(
        consumer.start_consumer(
            _messages(spark, data_dir), rules, store, **_available_now_options(folder)
        )
    )
    return store.scan()


def consume_by_event_time(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the log topic into counters by event time, routing late records to a side output."""
    folder = output_dir or new_work_dir(spark, "event-time")
    store = CounterStore(spark, f"{folder}/counters")
    rules = read_rules(spark, data_dir)
    source = _messages(spark, data_dir)
    await_streams(
        consumer.start_event_time_consumer(
            source, rules, store, folder, **_available_now_options(folder)
        )
    )
    return store.scan()


def resume_consumer_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a restart: stop the consumer mid-topic and resume it from its checkpoint.

    Returns the final counters with ``hits_at_stop``, each counter's value before the restart.
    """
    folder = new_work_dir(spark, "restart")
    store = CounterStore(spark, f"{folder}/counters")
    rules = read_rules(spark, data_dir)
    messages = read_table(spark, data_dir, "log_messages", spread=True)
    replay_source = replay.ReplaySource(spark, f"{folder}/inbox", messages.schema)

    def consume_batch(batch: DataFrame) -> DataFrame:
        replay_source.deliver(batch)
        await_streams(
            consumer.start_consumer(
                replay_source.stream(), rules, store, **_available_now_options(folder)
            )
        )
        return store.scan()

    before_stop, after_stop = replay.split_by_offset_midpoint(messages)
    counters_at_stop = materialize(
        consume_batch(before_stop).withColumnRenamed("hits", "hits_at_stop")
    )
    return (
        consume_batch(after_stop)
        .join(counters_at_stop, list(COUNTERS.key), "left")
        .fillna(0, "hits_at_stop")
    )


def log_to_dashboard(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the end-to-end pipeline from topic messages through counter tables to the six panels."""
    folder = output_dir or new_work_dir(spark, "dashboard")
    counters = consume_access_log(spark, data_dir, folder)
    regions = read_table(spark, data_dir, "map_regions")
    panel_rows = serving.write_panels(counters, regions, f"{folder}/panels")
    return panel_rows.select("as_of", "metric", "counter_key", "hits", "pct")


def stream_dashboard_feed(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the live dashboard: aggregate the topic, retain an hour of counters and refresh feeds."""
    folder = output_dir or new_work_dir(spark, "live")
    store = CounterStore(spark, f"{folder}/counters")
    rules = read_rules(spark, data_dir)
    source = _messages(spark, data_dir)
    regions = read_table(spark, data_dir, "map_regions")
    options = {"regions": regions, "replay": True, **_available_now_options(folder)}
    await_streams(dashboard.start_dashboard(source, rules, store, folder, **options))
    return serving.read_feeds(spark, f"{folder}/feeds")


def serve_live_panels(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Answer each incoming poll with its full panel, using the counters as of the poll time."""

    def read_counter_versions() -> DataFrame:
        writes = read_table(spark, data_dir, "counter_writes")
        return counter_upkeep.counter_versions(read_counters(spark, data_dir), writes)

    folder = output_dir or new_work_dir(spark, "polls")
    polls = stream_table(spark, data_dir, "dashboard_polls")
    answers_dir = f"{folder}/panels"
    regions = read_table(spark, data_dir, "map_regions")
    await_streams(
        dashboard.start_poll_answers(
            polls,
            read_counter_versions,
            regions,
            answers_dir,
            **_available_now_options(folder),
        )
    )
    return serving.read_poll_answers(spark, answers_dir)


def stream_land_records(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the log topic into a table of typed records, exactly once per message."""
    folder = output_dir or new_work_dir(spark, "landing")
    records = KeyedTable(spark, f"{folder}/records", consumer.LANDED_RECORDS)
    quarantine = KeyedTable(spark, f"{folder}/quarantine", consumer.INVALID_MESSAGES)
    source = stream_table(spark, data_dir, "log_messages")
    await_streams(
        consumer.start_landing(
            source, records, quarantine, **_available_now_options(folder)
        )
    )
    return records.read()


def stream_latest_counters(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain the latest count per key from the stream of counter writes."""
    folder = output_dir or new_work_dir(spark, "latest")
    table = KeyedTable(spark, f"{folder}/latest", latest.LATEST_COUNTERS)
    quarantine = KeyedTable(spark, f"{folder}/quarantine", maintenance.REJECTED_WRITES)
    if "checkpoint" not in filesystem.list_folder(spark, folder):
        latest.seed_latest_counters(read_counters(spark, data_dir), table)
    writes = stream_table(spark, data_dir, "counter_writes")
    await_streams(
        latest.start_latest_counters(
            writes, table, quarantine, **_available_now_options(folder)
        )
    )
    return table.read().drop("written_at")


def stream_watermarked_counts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    deliveries: int = 3,
) -> DataFrame:
    """Replay the requests in arrival order and count them with a two-minute watermark.

    Every run replays from the start, in at least ``deliveries`` batches. The number of requests
    dropped as late is written to ``report.json``.
    """
    scratch_dir = new_work_dir(spark, "watermark")
    folder = output_dir or scratch_dir
    counts = KeyedTable(spark, f"{folder}/counts", monitors.RESPONSE_COUNTS)
    requests = read_requests(spark, data_dir).select(
        "arrived_at", "event_time", "response_code"
    )
    replay_source = replay.ReplaySource(spark, f"{scratch_dir}/inbox", requests.schema)
    for _ in replay_source.deliver_in_order(requests, "arrived_at", deliveries):
        source = replay_source.stream(whole_deliveries=True)
        await_streams(
            monitors.start_response_counts(
                source, counts, **_available_now_options(scratch_dir)
            )
        )
    write_report(
        spark, folder, {"dropped_as_late": monitors.dropped_as_late(requests, counts)}
    )
    return counts.read()


def stream_top_keywords(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain the top eight search keywords per ten-minute tumbling window."""
    folder = output_dir or new_work_dir(spark, "top-keywords")
    top_keywords = KeyedTable(spark, f"{folder}/lists", monitors.TOP_KEYWORDS)
    await_streams(
        monitors.start_top_keywords(
            _stream_requests(spark, data_dir),
            top_keywords,
            **_available_now_options(folder),
        )
    )
    return top_keywords.read()


def stream_error_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Alert when a map area's server error rate reaches 20% in a five-minute sliding window."""
    folder = output_dir or new_work_dir(spark, "alerts")
    alerts = KeyedTable(spark, f"{folder}/alerts", monitors.ERROR_ALERTS)
    requests = _stream_requests(spark, data_dir)
    regions = read_table(spark, data_dir, "map_regions")
    await_streams(
        monitors.start_error_alerts(
            requests, regions, alerts, **_available_now_options(folder)
        )
    )
    return alerts.read()


def stream_silent_countries(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Detect gaps of over fifteen minutes in a country's traffic and report when it resumes."""
    folder = output_dir or new_work_dir(spark, "silences")
    activity = KeyedTable(spark, f"{folder}/activity", monitors.ACTIVITY)
    await_streams(
        monitors.start_inactivity_monitor(
            _stream_requests(spark, data_dir),
            activity,
            **_available_now_options(folder),
        )
    )
    return monitors.silences(activity.read())


def stream_visitor_sessions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Sessionize the request stream, merging two sessions when a late request bridges them."""
    folder = output_dir or new_work_dir(spark, "sessions")
    session_requests = KeyedTable(spark, f"{folder}/seen", visitors.SESSION_REQUESTS)
    sessions = KeyedTable(spark, f"{folder}/sessions", visitors.SESSIONS)
    await_streams(
        visitors.start_sessions(
            _stream_requests(spark, data_dir),
            session_requests,
            sessions,
            **_available_now_options(folder),
        )
    )
    return sessions.read().drop("batch")


def stream_checkout_views(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join each checkout to the visitor's views of that item in the preceding ten minutes."""
    folder = output_dir or new_work_dir(spark, "checkout-views")
    item_requests = KeyedTable(spark, f"{folder}/seen", visitors.ITEM_REQUESTS)
    matches = KeyedTable(spark, f"{folder}/matches", visitors.CHECKOUT_VIEWS)
    requests = _stream_requests(spark, data_dir)
    await_streams(
        visitors.start_checkout_views(
            requests, item_requests, matches, **_available_now_options(folder)
        )
    )
    return matches.read()


def stream_new_visitors(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count first-time visitors per minute on the log topic, with a running total."""
    folder = output_dir or new_work_dir(spark, "newcomers")
    first_arrivals = KeyedTable(spark, f"{folder}/arrivals", visitors.FIRST_ARRIVALS)
    await_streams(
        visitors.start_first_arrivals(
            _messages(spark, data_dir), first_arrivals, **_available_now_options(folder)
        )
    )
    return visitors.count_new_visitors_per_minute(first_arrivals.read())


def stream_approx_active_visitors(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate distinct active hosts over a one-hour window that slides every five minutes."""
    folder = output_dir or new_work_dir(spark, "active")
    panes = KeyedTable(spark, f"{folder}/panes", visitors.VISITOR_PANES)
    estimates = KeyedTable(spark, f"{folder}/estimates", visitors.ACTIVE_VISITORS)
    requests = _stream_requests(spark, data_dir)
    await_streams(
        visitors.start_active_visitors(
            requests, panes, estimates, **_available_now_options(folder)
        )
    )
    return estimates.read()
