"""Live dashboard streams: one updates, expires and serves counters; the other answers polls."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loglens import serving
from loglens.functions.agents import AgentRule
from loglens.functions.times import floor_time, to_naive_utc, moment, seconds
from loglens.metrics import ALLOWED_LATENESS, TTL, WINDOW
from loglens.operators import panels
from loglens.operators.counting import count_metrics
from loglens.operators.parsing import parse_messages
from loglens.operators.snapshots import default_as_of
from loglens.operators.spans import ActiveTimeRanges, overlaps
from loglens.session import cached
from loglens.sources.counter_store import CounterStore
from loglens.sources.tables import write_batch_partition
from loglens.streaming.runtime import (
    DEFAULT_TRIGGER,
    get_batch_token,
    start_stream,
    with_heartbeat,
)
from loglens.streaming.tallies import RunningTotals


def wall_time() -> datetime:
    """Return the current UTC time."""
    return datetime.now(timezone.utc)


def start_dashboard(
    source: DataFrame,
    rules: Sequence[AgentRule],
    target: CounterStore,
    folder: str,
    checkpoint: str,
    trigger: str = DEFAULT_TRIGGER,
    lifetime: int = TTL,
    regions: DataFrame | None = None,
    clock: Callable[[], datetime] = wall_time,
    replay: bool = False,
) -> StreamingQuery:
    """Count messages by arrival time; on each trigger, purge expired counters and serve the rest.

    The ``feeds`` and ``panels`` under ``folder`` are computed as of ``clock()``, so without traffic
    they become stale and then empty. With ``replay``, the as-of time is capped at the latest
    counter timestamp.

    Every message is either counted or written to ``folder/uncounted`` with a ``reason``: its parse
    error, ``ahead_of_clock``, or ``expired`` if its window is past the TTL. Tables support a single
    writer, so the same stream must both write and purge the counters.
    """
    totals = RunningTotals(target, checkpoint)

    def resolve_as_of(now: datetime) -> datetime | None:
        latest_time = default_as_of(target.scan()) if replay else now
        return latest_time and min(latest_time, now)

    def refresh_dashboard(batch: DataFrame, batch_id: int) -> None:
        now = to_naive_utc(clock())
        expiry = floor_time("arrived_at", WINDOW) + seconds(WINDOW + lifetime)
        reason = F.coalesce(
            "parse_error",
            F.when(
                F.col("arrived_at") > moment(now) + seconds(ALLOWED_LATENESS),
                "ahead_of_clock",
            ),
            F.when(
                F.col("arrived_at").isNull() | (expiry <= moment(resolve_as_of(now))),
                "expired",
            ),
        )
        with cached(
            parse_messages(batch).drop("payload").withColumn("reason", reason)
        ) as parsed:
            uncounted = parsed.filter("reason IS NOT NULL")
            write_batch_partition(uncounted, f"{folder}/uncounted", batch_id)
            counters = count_metrics(
                parsed.filter("reason IS NULL"), rules, time_col="arrived_at"
            )
            totals.add(counters, get_batch_token(batch, batch_id))
        if as_of := resolve_as_of(now):
            totals.expire(as_of, lifetime)
            snapshot = target.scan()
            serving.write_feeds(snapshot, as_of, f"{folder}/feeds", lifetime)
            serving.write_current_panels(
                snapshot, regions, as_of, f"{folder}/panels", lifetime
            )

    return start_stream(with_heartbeat(source), refresh_dashboard, checkpoint, trigger)


def start_poll_answers(
    polls: DataFrame,
    load_versions: Callable[[], DataFrame],
    regions: DataFrame,
    folder: str,
    checkpoint: str,
    trigger: str = DEFAULT_TRIGGER,
) -> StreamingQuery:
    """Write each poll's panel as of its poll time, partitioned by metric.

    ``load_versions`` is called for every batch and returns the counters with their ``written_at``.
    """

    def answer_polls(batch: DataFrame, batch_id: int) -> None:
        stamped_at = F.col("stamped_at")
        spans = ActiveTimeRanges(batch, "polled_at").spans(before=TTL)
        unexpired = load_versions().filter(overlaps(stamped_at, stamped_at, spans))
        poll_panels = panels.build_poll_panels(batch, unexpired, regions)
        write_batch_partition(poll_panels, folder, batch_id, "metric")

    return start_stream(polls, answer_polls, checkpoint, trigger)
