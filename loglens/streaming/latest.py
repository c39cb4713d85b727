"""Maintain the latest counter per key so that polls do not need to scan the full history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from loglens.functions.times import moment
from loglens.operators.counter_upkeep import split_valid_invalid, write_error
from loglens.sources.tables import KeyedTable, Layout
from loglens.streaming.runtime import DEFAULT_TRIGGER, start_stream

# Column order matters: rows with the same key are compared by their non-key columns in this order.
LATEST_COUNTERS = Layout(
    """
    metric string, counter_key string, stamped_at timestamp_ntz, written_at timestamp_ntz,
    hits bigint
    """,
    key=("metric", "counter_key"),
    time="stamped_at",
    wins="greatest",
)


def seed_latest_counters(counters: DataFrame, latest: KeyedTable) -> None:
    """Seed ``latest`` from stored counters.

    Seeded rows have a null ``written_at``, so any write with the same ``stamped_at`` replaces them.
    """
    latest.upsert(counters.withColumn("written_at", moment(None)))


def start_latest_counters(
    writes: DataFrame,
    latest: KeyedTable,
    quarantine: KeyedTable,
    checkpoint: str,
    trigger: str = DEFAULT_TRIGGER,
) -> StreamingQuery:
    """Upsert a stream of possibly out-of-order counter writes into :data:`LATEST_COUNTERS`."""

    def upsert_batch(batch: DataFrame, _: int) -> None:
        valid, invalid = split_valid_invalid(batch, write_error())
        quarantine.insert_missing(invalid.distinct())
        latest.upsert(valid)

    return start_stream(writes, upsert_batch, checkpoint, trigger)
