"""Publish, count, store, serve and analyse a web shop's access log."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from loglens import maintenance, serving
from loglens.functions.agents import AgentRule
from loglens.metrics import TTL
from loglens.operators.parsing import render_log_lines
from loglens.plans.catalog import all_jobs
from loglens.session import build_session
from loglens.sources.agent_rules import built_in_rules, read_rule_file, rules_from_table
from loglens.sources.counter_store import CounterStore
from loglens.sources.datasets import SCHEMAS, read_requests
from loglens.sources.exports import export_dataset
from loglens.sources.tables import PERIODS, KeyedTable
from loglens.sources.topic import (
    DEFAULT_TOPIC,
    FolderTopic,
    KafkaTopic,
    TextTopic,
    Topic,
)
from loglens.streaming.consumer import start_consumer, start_event_time_consumer
from loglens.streaming.dashboard import start_dashboard
from loglens.streaming.runtime import AVAILABLE_NOW, DEFAULT_TRIGGER, await_streams


def publish(options: argparse.Namespace) -> None:
    """Publish recorded requests as log lines."""
    topic = _build_topic(options)
    topic.publish(render_log_lines(read_requests(build_session(), options.data)))


def dashboard(options: argparse.Namespace) -> None:
    """Count the topic's lines, purge old counters and keep the feeds and panels current."""
    spark = build_session()
    source = _build_topic(options).stream(spark)
    rules = _load_rules(spark, options)
    store = _build_store(options, "minute")
    progress = (options.checkpoint, options.trigger)
    settings = {"lifetime": options.lifetime, "replay": options.replay}
    settings["regions"] = _load_regions(options)
    await_streams(
        start_dashboard(source, rules, store, options.output, *progress, **settings)
    )


def consume(options: argparse.Namespace) -> None:
    """Count the topic's lines into the counter tables, and keep all counters."""
    spark = build_session()
    source = _build_topic(options).stream(spark)
    rules = _load_rules(spark, options)
    store = _build_store(options, "hour")
    progress = options.checkpoint, options.trigger
    if options.by_event_time:
        await_streams(
            start_event_time_consumer(
                source, rules, store, options.by_event_time, *progress
            )
        )
    else:
        await_streams(start_consumer(source, rules, store, *progress, options.horizon))


def backfill(options: argparse.Namespace) -> None:
    """Recount a folder of log files into the counter tables."""
    spark = build_session()
    quarantine = KeyedTable(spark, options.quarantine, maintenance.MALFORMED_LINES)
    maintenance.backfill(
        options.logs, _load_rules(spark, options), _build_store(options), quarantine
    )


def expire(options: argparse.Namespace) -> None:
    """Purge old rows from the counter tables."""
    _build_store(options).expire(options.as_of, options.lifetime)


def serve(options: argparse.Namespace) -> None:
    """Write the six feeds and the six panels from the counter tables."""
    counters = _build_store(options).unexpired(options.as_of, options.lifetime)
    feeds = f"{options.output}/feeds"
    panels = f"{options.output}/panels"
    serving.write_feeds(counters, options.as_of, feeds, options.lifetime)
    regions = _load_regions(options)
    serving.write_current_panels(
        counters, regions, options.as_of, panels, options.lifetime
    )


def run(options: argparse.Namespace) -> None:
    """Run a job over a folder of datasets, and show or write its result."""
    job = all_jobs()[options.job]
    writes_tables = "output_dir" in inspect.signature(job).parameters
    settings = {"output_dir": options.output} if writes_tables else {}
    result = job(build_session(), options.data, **settings)
    if options.output:
        export_dataset(result, options.output, options.job)
    else:
        result.show(truncate=60)


def jobs(_: argparse.Namespace) -> None:
    """List the jobs that `run` knows."""
    for name, job in all_jobs().items():
        print(f"{name}: {inspect.getdoc(job).splitlines()[0]}")


def _build_topic(options: argparse.Namespace) -> Topic:
    if options.brokers:
        return KafkaTopic(options.topic, options.brokers)
    if options.log_root:
        return TextTopic(options.topic, options.log_root)
    return FolderTopic(options.topic, options.topic_root)


def _build_store(
    options: argparse.Namespace, live_period: str | None = None
) -> CounterStore:
    endless = live_period and options.trigger != AVAILABLE_NOW
    period = options.period or (live_period if endless else None)
    return CounterStore(build_session(), options.counters, options.namespace, period)


def _load_rules(spark: SparkSession, options: argparse.Namespace) -> list[AgentRule]:
    if options.rules is None:
        return built_in_rules()
    if options.rules.endswith((".yaml", ".yml")):
        return read_rule_file(spark, options.rules)
    return rules_from_table(
        spark.read.schema(SCHEMAS["agent_rules"]).parquet(options.rules)
    )


def _load_regions(options: argparse.Namespace) -> DataFrame | None:
    reader = build_session().read.schema(SCHEMAS["map_regions"])
    return reader.parquet(options.regions) if options.regions else None


def _build_parser() -> argparse.ArgumentParser:
    data, transport, stream, store, rules, clock, expiry, feeds = (
        argparse.ArgumentParser(add_help=False) for _ in range(8)
    )
    data.add_argument("--data", required=True, help="folder of recorded datasets")
    where = transport.add_mutually_exclusive_group(required=True)
    where.add_argument("--brokers", help="Kafka bootstrap servers")
    where.add_argument("--topic-root", help="folder of topics kept as Parquet files")
    where.add_argument("--log-root", help="folder of topics kept as text files")
    stream.add_argument("--topic", default=DEFAULT_TOPIC)
    stream.add_argument("--checkpoint", required=True, help="folder to resume from")
    stream.add_argument(
        "--trigger", default=DEFAULT_TRIGGER, help=f"interval or {AVAILABLE_NOW}"
    )
    store.add_argument("--counters", required=True, help="folder of the counter tables")
    store.add_argument("--namespace", help="their database in the catalog")
    store.add_argument(
        "--period",
        choices=PERIODS,
        help="partition width of new tables (default: day, but narrower for an endless stream)",
    )
    expiry.add_argument(
        "--lifetime", type=int, default=TTL, help="seconds a counter lasts"
    )
    feeds.add_argument(
        "--output", required=True, help="folder for the feeds and panels"
    )
    feeds.add_argument(
        "--regions", help="Parquet table of the map's regions (default: all codes)"
    )
    rules.add_argument(
        "--rules", help="agent rules as Parquet or regexes.yaml (default: built in)"
    )
    clock.add_argument(
        "--as-of",
        type=datetime.fromisoformat,
        default=datetime.now(timezone.utc),
        help="ISO time, UTC unless it has an offset (default: now)",
    )

    parser = argparse.ArgumentParser(prog="loglens", description=__doc__)
    commands = parser.add_subparsers(required=True)

    def command(
        action: Callable[[argparse.Namespace], None], *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        added = commands.add_parser(
            action.__name__, help=action.__doc__, parents=parents
        )
        added.set_defaults(action=action)
        return added

    command(publish, data, transport).add_argument("--topic", required=True)
    command(dashboard, transport, stream, store, rules, expiry, feeds).add_argument(
        "--replay",
        action="store_true",
        help="follow a recorded topic's time instead of the clock",
    )
    consumer = command(
        consume, transport, stream, store, rules
    ).add_mutually_exclusive_group()
    consumer.add_argument(
        "--horizon", type=int, help="seconds for which a minute stays open"
    )
    consumer.add_argument(
        "--by-event-time",
        metavar="FOLDER",
        help="count by the time that lines print, and keep late and invalid ones in this folder",
    )
    rebuilder = command(backfill, store, rules)
    rebuilder.add_argument("--logs", required=True, help="folder of log files")
    rebuilder.add_argument(
        "--quarantine", required=True, help="folder for invalid lines"
    )
    command(expire, store, clock, expiry)
    command(serve, store, clock, expiry, feeds)
    runner = command(run, data)
    runner.add_argument("job", choices=all_jobs(), metavar="job")
    runner.add_argument("--output", help="folder for the job's tables and result")
    command(jobs)
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one command."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("loglens").setLevel(logging.INFO)
    options.action(options)
