"""Batch table maintenance jobs. Each is safe to rerun, including after a failure."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.functions.agents import AgentRule
from loglens.functions.times import DAY, HOUR, floor_time, moment, seconds
from loglens.metrics import TTL, METRICS, WINDOW
from loglens.operators import counter_upkeep, parsing, profiles
from loglens.operators.counting import count_metrics
from loglens.session import cached, scratch_tables
from loglens.sources.counter_store import COUNTERS, CounterStore
from loglens.sources.datasets import SCHEMAS
from loglens.sources.log_files import read_log_files
from loglens.sources.tables import FILE_BYTES, KeyedTable, Layout

REJECTED_COUNTERS = Layout(
    f"{COUNTERS.schema}, reason string", COUNTERS.key, COUNTERS.time
)
REJECTED_WRITES = Layout(
    f"{SCHEMAS['counter_writes']}, reason string", key=("write_id",), time="written_at"
)
MALFORMED_LINES = Layout(
    "file_name string, raw_line string, parse_error string, copies bigint",
    key=("file_name", "raw_line"),
)
ROLLUPS = Layout(
    """
    grain string, period_start timestamp_ntz, metric string, counter_key string, hits bigint,
    minutes bigint, peak_hits bigint
    """,
    key=("grain", "period_start", "metric", "counter_key"),
    time="period_start",
)
LANDED_REQUESTS = Layout(
    SCHEMAS["web_requests"], ("request_id",), "arrived_at", period="hour"
)
ARCHIVED_REQUESTS = Layout(
    SCHEMAS["web_requests"], key=("request_id",), time="event_time"
)

_PROFILE_SCHEMA = "country_code string, browser string, os string"
PROFILED_CHECKOUTS = Layout(
    f"request_id bigint, user_id string, event_time timestamp_ntz, {_PROFILE_SCHEMA}",
    key=("user_id", "request_id"),
    time="event_time",
)
PROFILE_HISTORY = Layout(
    f"""
    user_id string, version int, {_PROFILE_SCHEMA}, valid_from timestamp_ntz, valid_to timestamp_ntz,
    checkouts bigint
    """,
    key=("user_id", "version"),
)


def load_counters(
    counters: DataFrame, store: CounterStore, quarantine: KeyedTable
) -> None:
    """Create the typed tables and load valid counters; the rest go to :data:`REJECTED_COUNTERS`."""
    valid, rejected = counter_upkeep.split_valid_invalid(
        counters, counter_upkeep.typed_table_error()
    )
    store.create_tables()
    quarantine.insert_missing(rejected)
    store.merge(valid)


def describe_tables(store: CounterStore) -> DataFrame:
    """Return summary statistics for each of the six counter tables, read through the catalog."""
    summaries = [
        store.view(metric).agg(
            F.lit(metric.name).alias("table_name"),
            F.lit(metric.key_column).alias("key_column"),
            F.count("*").alias("row_count"),
            F.count_distinct(metric.key_column).alias("key_count"),
            F.coalesce(F.sum("count"), F.lit(0)).alias("total_hits"),
            F.max("timestamp").alias("newest_stamp"),
        )
        for metric in METRICS
    ]
    return reduce(DataFrame.unionByName, summaries)


def apply_writes(
    writes: DataFrame, store: CounterStore, quarantine: KeyedTable
) -> None:
    """Merge valid counter writes into the store; quarantine the rest in :data:`REJECTED_WRITES`."""
    valid, rejected = counter_upkeep.split_valid_invalid(
        writes, counter_upkeep.write_error()
    )
    quarantine.insert_missing(rejected.distinct())
    store.merge(counter_upkeep.get_latest_writes(valid))


def backfill(
    source: str | DataFrame,
    rules: Sequence[AgentRule],
    store: CounterStore,
    quarantine: KeyedTable,
) -> None:
    """Rebuild counters from a log directory or a DataFrame of ``file_name`` and ``raw_line``.

    Rebuilt counts overwrite stored ones, so ``source`` must contain every line for the minutes it
    covers. Invalid lines are quarantined in :data:`MALFORMED_LINES`.
    """
    lines = read_log_files(store.spark, source) if isinstance(source, str) else source
    parsed = parsing.parse_lines(lines.select("file_name", "raw_line"))
    is_invalid = F.col("parse_error").isNotNull()
    quarantine_cols = [
        F.when(is_invalid, F.col(name)).alias(name) for name in MALFORMED_LINES.key
    ]
    metric_cols = [
        "event_time",
        "country_code",
        "endpoint",
        "response_code",
        "user_agent",
    ]
    with scratch_tables(store.spark) as persist:
        staged = persist(parsed.select(*quarantine_cols, "parse_error", *metric_cols))
        invalid = staged.filter(is_invalid).groupBy(*MALFORMED_LINES.key, "parse_error")
        quarantine.insert_missing(invalid.agg(F.count("*").alias("copies")))
        store.merge(count_metrics(staged.filter(~is_invalid), rules))


def repair(recounts: DataFrame, store: CounterStore) -> DataFrame:
    """Upsert and return recounts where late requests raised ``hits_after`` above ``hits_before``."""
    corrections = recounts.filter(F.col("hits_after") > F.col("hits_before"))
    store.merge(corrections.withColumnRenamed("hits_after", "hits"))
    return corrections


def archive_rollups(
    counters: DataFrame,
    archive: KeyedTable,
    as_of: datetime | None = None,
    ttl: int = TTL,
) -> None:
    """Replace the hourly and daily rollups covered by ``counters`` in a :data:`ROLLUPS` table.

    Daily rollups are aggregated from all of the day's archived hours, so they stay complete after
    earlier counters expire. Scheduled runs pass ``as_of``: archived hours that have started to
    expire by then are left unchanged, because ``counters`` has only partial data for them.
    """
    with cached(counter_upkeep.hourly_rollup(counters)) as incoming_hours:
        day = floor_time("period_start", DAY)
        first_day, last_day = incoming_hours.agg(F.min(day), F.max(day)).first()
        if first_day is None:
            return
        archive.recover()
        archived = archive.read(first_day, last_day + timedelta(seconds=DAY - HOUR))
        archived_hours = archived.filter(F.col("grain") == "hour")
        is_expiring = F.col("period_start") + seconds(WINDOW + ttl) <= moment(as_of)
        finalized_periods = (
            archived_hours.filter(is_expiring).select("period_start").distinct()
        )
        updated_hours = incoming_hours.join(
            finalized_periods, "period_start", "left_anti"
        )
        updated_periods = updated_hours.select("period_start").distinct()
        all_hours = updated_hours.unionByName(
            archived_hours.join(updated_periods, "period_start", "left_anti")
        )
        rollups = updated_hours.unionByName(counter_upkeep.daily_rollup(all_hours))
        periods = rollups.select("grain", "period_start").distinct()
        archive.replace(archived.join(periods, periods.columns, "left_semi"), rollups)
    archive.fold()


def compact_requests(
    landing: KeyedTable,
    archive: KeyedTable,
    cutoff: datetime,
    file_bytes: int = FILE_BYTES,
) -> None:
    """Move the :data:`LANDED_REQUESTS` that arrived before ``cutoff`` to :data:`ARCHIVED_REQUESTS`.

    Each daily partition that receives rows is compacted into files of about ``file_bytes``. The
    landing table is purged last and archive inserts are idempotent, so a failure in between is safe.
    """
    inclusive_cutoff = cutoff - timedelta.resolution
    to_archive = landing.read(until=inclusive_cutoff).filter(
        F.col("arrived_at").isNotNull()
    )
    archive.insert_missing(to_archive, file_bytes)
    landing.purge_through(inclusive_cutoff)


def load_profiles(
    batch: DataFrame,
    rules: Sequence[AgentRule],
    checkouts: KeyedTable,
    history: KeyedTable,
) -> None:
    """Merge a batch of requests into a :data:`PROFILE_HISTORY` table (SCD Type 2).

    A late-arriving checkout can split any earlier version, so ``checkouts``
    (:data:`PROFILED_CHECKOUTS`) retains every checkout and history is recomputed for each user in
    the batch. Adding checkouts never reduces the version count, so the upsert overwrites all of a
    user's existing rows.
    """
    with scratch_tables(history.spark) as persist:
        batch_checkouts = persist(profiles.checkouts_with_profile(batch, rules))
        checkouts.insert_missing(batch_checkouts)
        users = persist(batch_checkouts.select("user_id").distinct())
        affected_checkouts = persist(
            checkouts.read().join(users, "user_id", "left_semi")
        )
        history.upsert(profiles.profile_versions(affected_checkouts))
