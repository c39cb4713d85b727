"""Shared helpers for starting and awaiting streaming queries.

Every query checkpoints its progress and writes to an idempotent sink, so it is safe to reprocess
a batch that was written but not yet committed when the job stopped.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loglens.functions.times import to_instant
from loglens.session import configured

DEFAULT_TRIGGER = "10 seconds"
# Trigger that processes all available data and then stops the query.
AVAILABLE_NOW = "available-now"

# Keep state on disk in RocksDB rather than on the heap, unless the session overrides this.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def start_stream(
    df: DataFrame, sink: Callable[[DataFrame, int], None], checkpoint: str, trigger: str
) -> StreamingQuery:
    """Start a query that passes new or updated rows of ``df`` to ``sink`` on each ``trigger``."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        # Stateful queries disable adaptive query execution, but sinks need it to handle skew.
        with configured(batch.sparkSession, {"spark.sql.adaptive.enabled": "true"}):
            sink(batch, batch_id)

    spark = df.sparkSession
    trigger_args = (
        {"availableNow": True}
        if trigger == AVAILABLE_NOW
        else {"processingTime": trigger}
    )
    writer = (
        df.writeStream.outputMode("update")
        .foreachBatch(write_batch)
        .trigger(**trigger_args)
    )
    settings = {
        name: spark.conf.get(name, default) for name, default in _STATE_DEFAULTS.items()
    }
    with configured(spark, settings):
        return writer.option("checkpointLocation", checkpoint).start()


def await_streams(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    running = list(queries)
    try:
        while running:
            running = [query for query in running if not query.awaitTermination(1)]
    finally:
        for query in running:
            query.stop()


def with_heartbeat(df: DataFrame) -> DataFrame:
    """Force a batch on every trigger, even when there is no new data, without adding rows."""
    heartbeat = df.sparkSession.readStream.load(
        format="rate-micro-batch", rowsPerBatch=1
    )
    return df.unionByName(
        heartbeat.filter("value < 0").select(), allowMissingColumns=True
    )


def with_window_time(df: DataFrame, time_col: str, horizon: int | None) -> DataFrame:
    """Add ``clock``, the timestamp used for windowing, with a watermark if ``horizon`` is set.

    ``horizon`` is the watermark delay in seconds. Once the watermark passes the end of a window,
    its state is evicted and late rows are dropped. Without it, no rows are dropped and state is
    kept indefinitely.
    """
    result = df.withColumn("clock", to_instant(time_col))
    return (
        result
        if horizon is None
        else result.withWatermark("clock", f"{horizon} seconds")
    )


def get_time_bounds(
    batch: DataFrame, time_col: str
) -> tuple[datetime, datetime] | None:
    """Return a batch's min and max timestamps, used to limit a sink's reads, or None if empty."""
    earliest, latest = batch.agg(F.min(time_col), F.max(time_col)).first()
    return None if earliest is None else (earliest, latest)


def get_batch_token(batch: DataFrame, batch_id: int) -> str:
    """Return a batch's idempotency token, stable across retries and unique across queries."""
    query_id = batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")
    return f"{query_id}/{batch_id}"
