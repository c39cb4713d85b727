"""Log topic consumers that aggregate messages into counters or land them as parsed records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loglens.functions.agents import AgentRule
from loglens.functions.times import from_instant
from loglens.metrics import ALLOWED_LATENESS
from loglens.operators.counting import count_metrics, is_late
from loglens.operators.parsing import invalid_logs, parse_messages, valid_logs
from loglens.session import cached
from loglens.sources.counter_store import CounterStore
from loglens.sources.tables import KeyedTable, Layout, write_batch_partition
from loglens.streaming.runtime import (
    DEFAULT_TRIGGER,
    get_batch_token,
    start_stream,
    with_window_time,
)
from loglens.streaming.tallies import RunningTotals

_MESSAGE_KEY = ("topic_partition", "msg_offset")
_MESSAGE = "topic_partition bigint, msg_offset bigint, arrived_at timestamp_ntz"

LANDED_RECORDS = Layout(
    f"""
    {_MESSAGE}, event_time timestamp_ntz, country_code string, host string, http_method string,
    endpoint string, response_code int, content_size bigint, user_agent string
    """,
    key=_MESSAGE_KEY,
    time="arrived_at",
)
INVALID_MESSAGES = Layout(
    f"{_MESSAGE}, payload binary, parse_error string",
    key=_MESSAGE_KEY,
    time="arrived_at",
)


def start_consumer(
    source: DataFrame,
    rules: Sequence[AgentRule],
    target: CounterStore,
    checkpoint: str,
    trigger: str = DEFAULT_TRIGGER,
    horizon: int | None = None,
) -> StreamingQuery:
    """Aggregate the valid log lines in ``source`` into per-minute counters by arrival time.

    Aggregation state is checkpointed and holds one value per counter; see
    :func:`with_window_time` for how ``horizon`` bounds it.
    """
    logs = with_window_time(valid_logs(parse_messages(source)), "arrived_at", horizon)
    counters = count_metrics(logs, rules, time_col="clock")
    updates = counters.withColumn("stamped_at", from_instant("stamped_at"))
    target.create_tables()
    return start_stream(
        updates, lambda batch, _: target.upsert(batch), checkpoint, trigger
    )


def start_event_time_consumer(
    source: DataFrame,
    rules: Sequence[AgentRule],
    target: CounterStore,
    side_output_dir: str,
    checkpoint: str,
    trigger: str = DEFAULT_TRIGGER,
    lateness: int = ALLOWED_LATENESS,
) -> StreamingQuery:
    """Aggregate log lines into per-minute counters by event time, and save the rejected lines.

    Each line is parsed once. Invalid lines go to ``side_output_dir/quarantine`` and late lines to
    ``side_output_dir/late``, without deduplication.
    """
    totals = RunningTotals(target, checkpoint)
    late = is_late(lateness=lateness)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(parse_messages(batch).drop("payload")) as parsed:
            logs = valid_logs(parsed)
            write_batch_partition(
                invalid_logs(parsed), f"{side_output_dir}/quarantine", batch_id
            )
            write_batch_partition(
                logs.filter(late), f"{side_output_dir}/late", batch_id
            )
            totals.add(
                count_metrics(logs.filter(~late), rules),
                get_batch_token(batch, batch_id),
            )

    return start_stream(source, process_batch, checkpoint, trigger)


def start_landing(
    source: DataFrame,
    records_table: KeyedTable,
    quarantine: KeyedTable,
    checkpoint: str,
    trigger: str = DEFAULT_TRIGGER,
) -> StreamingQuery:
    """Write deduplicated messages to :data:`LANDED_RECORDS` or :data:`INVALID_MESSAGES`.

    A redelivered message keeps its original arrival time, so it is checked against the stored rows
    for that time. This detects duplicates after any delay without unbounded state.
    Messages with no partition or offset, such as those from a text topic, fail the query because
    redeliveries cannot be distinguished from identical log lines.
    """

    def write_batch(batch: DataFrame, _: int) -> None:
        with cached(parse_messages(batch.distinct()).drop("raw_line")) as parsed:
            records_table.insert_missing(valid_logs(parsed))
            quarantine.insert_missing(invalid_logs(parsed))

    key_error = F.raise_error(
        "only messages with a partition and an offset can be landed"
    )
    validated = source.withColumns(
        {name: F.coalesce(name, key_error) for name in _MESSAGE_KEY}
    )
    return start_stream(validated.drop("msg_key"), write_batch, checkpoint, trigger)
