"""Running totals for sinks that need a batch's rows as well as its counts.

A streaming aggregation passes only the counts to its sink, so capturing rejected rows would
require a second query and a second parse. These sinks aggregate each batch themselves instead.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.operators.spans import ActiveTimeRanges
from loglens.session import scratch_tables
from loglens.sources.counter_store import COUNTERS, CounterStore
from loglens.sources.tables import KeyedTable, Layout

OPEN_COUNTS = Layout(
    f"{COUNTERS.schema}, batch string",
    key=("stamped_at", "metric", "counter_key"),
    time="stamped_at",
)


class RunningTotals:
    """A query's totals, stored under its ``checkpoint`` and upserted into ``target`` on change."""

    def __init__(self, target: CounterStore, checkpoint: str) -> None:
        self._target = target
        state_dir = f"{checkpoint}/open_counts"
        self._open = KeyedTable(target.spark, state_dir, OPEN_COUNTS, target.period)
        target.create_tables()

    def add(self, counters: DataFrame, token: str) -> None:
        """Add a batch's counters. Each total stores its last batch ``token`` to detect retries."""
        key_cols = list(OPEN_COUNTS.key)
        with scratch_tables(counters.sparkSession) as materialize:
            totals = materialize(counters)
            if not (ranges := ActiveTimeRanges(totals, "stamped_at")):
                return
            if not self._open.is_new():
                stored = self._open.read_spans(ranges.spans()).withColumnRenamed(
                    "hits", "held"
                )
                increment = F.when(F.col("batch") == token, 0).otherwise(F.col("hits"))
                hits = (F.coalesce("held", F.lit(0)) + increment).alias("hits")
                totals = materialize(
                    totals.join(stored, key_cols, "left").select(*key_cols, hits)
                )
            self._open.upsert(totals.withColumn("batch", F.lit(token)))
            self._target.upsert(totals)

    def expire(self, as_of: datetime, lifetime: int) -> None:
        """Delete totals at least ``lifetime`` seconds old from the state table and the target."""
        self._open.purge_through(as_of - timedelta(seconds=lifetime))
        self._target.expire(as_of, lifetime)
