"""Counter table maintenance jobs: create, upsert, backfill, repair, expire and archive."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens import maintenance
from loglens.functions import responses
from loglens.functions.times import seconds
from loglens.metrics import TTL
from loglens.operators import counting, snapshots
from loglens.session import materialize, new_work_dir
from loglens.sources.agent_rules import read_rules
from loglens.sources.counter_store import CounterStore
from loglens.sources.datasets import read_counters, read_requests, read_table
from loglens.sources.exports import export_dataset
from loglens.sources.tables import KeyedTable


def _create_seeded_store(
    spark: SparkSession, data_dir: str, folder: str
) -> CounterStore:
    store = CounterStore(spark, f"{folder}/counters")
    store.merge(read_counters(spark, data_dir))
    return store


def create_counter_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Create the six typed tables if missing, load the stored counters and return table stats."""
    folder = output_dir or new_work_dir(spark, "tables")
    store = CounterStore(spark, f"{folder}/counters")
    quarantine = KeyedTable(
        spark, f"{folder}/quarantine", maintenance.REJECTED_COUNTERS
    )
    maintenance.load_counters(read_counters(spark, data_dir), store, quarantine)
    return maintenance.describe_tables(store)


def upsert_counters(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert pending writes into the stored counters with last-write-wins semantics."""
    folder = output_dir or new_work_dir(spark, "upsert")
    store = _create_seeded_store(spark, data_dir, folder)
    quarantine = KeyedTable(spark, f"{folder}/quarantine", maintenance.REJECTED_WRITES)
    maintenance.apply_writes(
        read_table(spark, data_dir, "counter_writes"), store, quarantine
    )
    return store.scan()


def expire_counters(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime | None = None,
    lifetime: int = TTL,
) -> DataFrame:
    """Purge counters past their TTL (``lifetime`` seconds); return the rest with ``expires_at``."""
    store = _create_seeded_store(
        spark, data_dir, output_dir or new_work_dir(spark, "expiry")
    )
    as_of = as_of or snapshots.default_as_of(store.scan())
    if as_of is not None:
        store.expire(as_of, lifetime)
    return store.scan().withColumn(
        "expires_at", F.col("stamped_at") + seconds(lifetime)
    )


def backfill_counters_from_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    log_folder: str | None = None,
) -> DataFrame:
    """Backfill the stored counters from archived log lines, or from ``log_folder`` if given."""
    folder = output_dir or new_work_dir(spark, "backfill")
    store = _create_seeded_store(spark, data_dir, folder)
    quarantine = KeyedTable(spark, f"{folder}/quarantine", maintenance.MALFORMED_LINES)
    source = log_folder or read_table(spark, data_dir, "archive_lines", spread=True)
    maintenance.backfill(source, read_rules(spark, data_dir), store, quarantine)
    return store.scan()


def repair_late_windows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store on-time request counts, merge in late-arriving requests and return the corrections."""
    store = CounterStore(
        spark, f"{output_dir or new_work_dir(spark, 'repair')}/counters"
    )
    requests = read_requests(spark, data_dir)
    rules = read_rules(spark, data_dir)
    recounts = materialize(counting.count_with_and_without_late(requests, rules))
    on_time_counts = recounts.withColumnRenamed("hits_before", "hits").filter(
        F.col("hits") > 0
    )
    store.merge(on_time_counts)
    return maintenance.repair(recounts, store)


def counter_rollup(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime | None = None,
) -> DataFrame:
    """Archive hourly and daily counter rollups, deduplicating retries of the same minute."""
    folder = output_dir or new_work_dir(spark, "rollup")
    archive = KeyedTable(spark, f"{folder}/rollups", maintenance.ROLLUPS)
    maintenance.archive_rollups(read_counters(spark, data_dir), archive, as_of)
    return archive.read()


def compact_request_log(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compact hourly request partitions into a daily archive and return a summary per day.

    Compacts completed days first, then completed hours, to simulate a nightly and an hourly run.
    """
    folder = output_dir or new_work_dir(spark, "compaction")
    landing = KeyedTable(
        spark, f"{folder}/landing", maintenance.LANDED_REQUESTS, "hour"
    )
    archive = KeyedTable(
        spark, f"{folder}/archive", maintenance.ARCHIVED_REQUESTS, "day"
    )
    requests = read_requests(spark, data_dir)
    if landing.is_new():
        landing.append(requests)
    if latest_arrival := requests.agg(F.max("arrived_at")).first()[0]:
        hour_start = latest_arrival.replace(minute=0, second=0, microsecond=0)
        for cutoff in (hour_start.replace(hour=0), hour_start):
            maintenance.compact_requests(landing, archive, cutoff)
    return _summarize_days(archive.read(), landing.read())


def _summarize_days(archived: DataFrame, pending: DataFrame) -> DataFrame:
    """Summarize archived and pending requests per day.

    Files and distinct hosts are counted separately to avoid sorting every request together with
    its file path.
    """
    day = F.to_date("event_time").alias("day")
    with_file_path = archived.withColumn("file", F.input_file_name())
    file_stats = with_file_path.groupBy(day, "file").agg(
        F.count("*").alias("archived"),
        F.sum(responses.bytes_sent()).alias("total_bytes"),
        F.lit(1).alias("files"),
    )
    visitor_counts = archived.groupBy(day).agg(
        F.count_distinct("host").alias("visitors")
    )
    pending_counts = pending.groupBy(day).agg(F.count("*").alias("pending"))
    partial_stats = file_stats.unionByName(visitor_counts, allowMissingColumns=True)
    partial_stats = partial_stats.unionByName(pending_counts, allowMissingColumns=True)
    stat_columns = ("archived", "visitors", "total_bytes", "pending", "files")
    totals = [F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in stat_columns]
    return partial_stats.groupBy("day").agg(*totals)


def ordered_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export each counter key's history with row numbers, newest first (oldest for orders)."""
    numbered = snapshots.with_history_position(read_counters(spark, data_dir))
    history = numbered.orderBy(*counting.COUNTER_KEY, "position")
    return export_dataset(
        history, output_dir or new_work_dir(spark, "history"), "history"
    )
