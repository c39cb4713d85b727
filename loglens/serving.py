"""Serving layer for dashboard clients: the six feeds and the six panel datasets."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from loglens.metrics import TTL, METRIC_NAMES, METRICS
from loglens.operators import panels, snapshots
from loglens.sources.exports import export_datasets, read_datasets

_FEEDS = [metric.feed for metric in METRICS]

# The client-facing feed schema and the corresponding counter column names, in the same order.
_FEED_SCHEMA = "feed string, key string, timestamp timestamp_ntz, count bigint"
_COUNTER_COLUMNS = ["feed", "counter_key", "stamped_at", "hits"]

_POLL_ANSWER_SCHEMA = """
    poll_id bigint, metric string, counter_key string, stamped_at timestamp_ntz, hits bigint,
    stack_top bigint, pct double
"""


def write_feeds(
    counters: DataFrame, as_of: datetime | None, folder: str, ttl_seconds: int = TTL
) -> None:
    """Write each feed to its own folder, as JSON records of key, timestamp and count."""
    feed_rows = panels.feeds(counters, as_of, ttl_seconds).select(_COUNTER_COLUMNS)
    records = feed_rows.toDF(*StructType.fromDDL(_FEED_SCHEMA).fieldNames())
    export_datasets(records, folder, "feed", _FEEDS, "json")


def read_feeds(spark: SparkSession, folder: str) -> DataFrame:
    """Read the feeds that :func:`write_feeds` last wrote to ``folder``."""
    records = read_datasets(
        spark, StructType.fromDDL(_FEED_SCHEMA), folder, "feed", _FEEDS, "json"
    )
    return records.toDF(*_COUNTER_COLUMNS)


def write_current_panels(
    counters: DataFrame,
    regions: DataFrame | None,
    as_of: datetime,
    folder: str,
    ttl_seconds: int = TTL,
) -> None:
    """Write each panel's snapshot at ``as_of`` to its own folder, as JSON records."""
    panel_rows = panels.current_panels(
        snapshots.latest_per_key(counters, as_of, ttl_seconds), regions
    )
    export_datasets(panel_rows, folder, "metric", METRIC_NAMES, "json")


def read_poll_answers(spark: SparkSession, folder: str) -> DataFrame:
    """Read the poll answers that the streaming query has written so far."""
    schema = StructType.fromDDL(f"{_POLL_ANSWER_SCHEMA}, batch_id bigint")
    return read_datasets(spark, schema, folder, "metric", METRIC_NAMES).drop("batch_id")


def write_panels(counters: DataFrame, regions: DataFrame, folder: str) -> DataFrame:
    """Write one dataset per panel with a snapshot for every poll, and return the written rows."""
    return export_datasets(
        panels.all_panels(counters, regions), folder, "metric", METRIC_NAMES
    )
