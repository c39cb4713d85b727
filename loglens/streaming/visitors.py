"""Streaming visitor analytics: sessions, views before checkout, and new and active visitors.

These jobs accept out-of-order rows and do not drop late data. Per-request and per-host state is
therefore stored in time-partitioned tables rather than in executor state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loglens.functions import endpoints
from loglens.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    from_instant,
    seconds,
    period_index,
    time_window,
)
from loglens.operators import sketches
from loglens.operators.counting import window_bounds, windowed_counts
from loglens.operators.ordered import with_global_running_sum, with_trailing_sums
from loglens.operators.parsing import parse_messages, valid_logs
from loglens.operators.sessions import (
    REQUEST_ORDER,
    SESSION_GAP,
    as_partial_sessions,
    merge_sessions,
)
from loglens.operators.spans import ActiveTimeRanges, overlaps
from loglens.session import cached
from loglens.sources.tables import KeyedTable, Layout
from loglens.streaming.runtime import (
    DEFAULT_TRIGGER,
    get_batch_token,
    start_stream,
    with_window_time,
)

_REQUEST_SCHEMA = "request_id bigint, host string, event_time timestamp_ntz"
# Files are sorted by key, so putting event_time first enables data skipping in time-range scans.
_EVENT_KEY = ("event_time", "request_id")
_HOST_ITEM_KEY = ("host", "item_id")

SESSION_REQUESTS = Layout(
    f"{_REQUEST_SCHEMA}, checkouts bigint, batch string",
    key=_EVENT_KEY,
    time="event_time",
)
SESSIONS = Layout(
    """
    host string, session_start timestamp_ntz, session_end timestamp_ntz, requests bigint,
    checkouts bigint, batch string
    """,
    key=("session_start", "host"),
    time="session_end",
    start="session_start",
)
ITEM_REQUESTS = Layout(
    f"{_REQUEST_SCHEMA}, item_id string, is_view boolean, is_checkout boolean",
    key=_EVENT_KEY,
    time="event_time",
)
CHECKOUT_VIEWS = Layout(
    f"{_REQUEST_SCHEMA}, item_id string, views bigint, first_view_at timestamp_ntz",
    key=("request_id",),
    time="event_time",
)
FIRST_ARRIVALS = Layout(
    "host string, arrived_at timestamp_ntz",
    key=("host",),
    time="arrived_at",
    wins="least",
)
VISITOR_PANES = Layout(
    "pane_start timestamp_ntz, sketch binary", key=("pane_start",), time="pane_start"
)
ACTIVE_VISITORS = Layout(
    "window_start timestamp_ntz, window_end timestamp_ntz, visitors bigint",
    key=("window_start",),
    time="window_start",
)


def start_sessions(
    requests: DataFrame,
    state_table: KeyedTable,
    sessions: KeyedTable,
    checkpoint: str,
    trigger: str = DEFAULT_TRIGGER,
    gap: int = SESSION_GAP,
) -> StreamingQuery:
    """Maintain :data:`SESSIONS`, extending and merging sessions as requests arrive.

    ``state_table`` (:data:`SESSION_REQUESTS`) records the batch in which each request first
    appeared, and each session records the last batch applied to it. This prevents double counting
    of redelivered requests and retried batches.
    """

    def update_sessions(batch: DataFrame, batch_id: int) -> None:
        if not (ranges := ActiveTimeRanges(batch, "event_time")):
            return
        token = get_batch_token(batch, batch_id)
        state_table.insert_missing(batch.distinct().withColumn("batch", F.lit(token)))
        new_events = state_table.read_spans(ranges.spans()).filter(
            F.col("batch") == token
        )
        candidates = sessions.read_spans(ranges.spans(before=gap, after=gap))
        with cached(
            candidates.join(new_events.select("host").distinct(), "host", "left_semi")
        ) as affected:
            sessions.replace(
                affected, _merge_into_sessions(affected, new_events, token, gap)
            )

    sessions.recover()
    checkouts = endpoints.is_checkout().cast("bigint").alias("checkouts")
    events = requests.select("request_id", "host", "event_time", checkouts)
    return start_stream(events, update_sessions, checkpoint, trigger)


def _merge_into_sessions(
    stored: DataFrame, new_events: DataFrame, token: str, gap: int
) -> DataFrame:
    counts = F.struct("requests", "checkouts")
    partial_sessions = stored.withColumn(
        "settled", F.when(F.col("batch") == token, counts)
    ).unionByName(
        as_partial_sessions(new_events).withColumn("requests", F.lit(1)),
        allowMissingColumns=True,
    )
    merged = merge_sessions(
        partial_sessions, gap, requests=F.sum, checkouts=F.sum, settled=F.max
    )
    return merged.withColumn("sizes", F.coalesce("settled", counts)).select(
        "host", "session_start", "session_end", "sizes.*", F.lit(token).alias("batch")
    )


def start_checkout_views(
    requests: DataFrame,
    state_table: KeyedTable,
    views_table: KeyedTable,
    checkpoint: str,
    trigger: str = DEFAULT_TRIGGER,
    lookback: int = 10 * MINUTE,
) -> StreamingQuery:
    """Maintain :data:`CHECKOUT_VIEWS`: each checkout with its host's recent views of the same item.

    Views and checkouts are stored in ``state_table`` (:data:`ITEM_REQUESTS`). Each batch recomputes
    the checkouts it could affect, so a view still counts if it arrives long after its checkout.
    """
    event_time = F.col("event_time")
    join_key = F.struct(*_HOST_ITEM_KEY)

    def update_view_counts(batch: DataFrame, _: int) -> None:
        is_initial_load = state_table.is_new()
        state_table.insert_missing(batch.distinct())
        if is_initial_load:
            views_table.upsert(
                _count_views_before_checkouts(state_table.read(), lookback)
            )
        elif ranges := ActiveTimeRanges(batch, "event_time"):
            batch_keys = batch.select(join_key.alias("touched")).distinct()
            candidates = state_table.read_spans(
                ranges.spans(before=lookback, after=lookback)
            )
            with cached(
                candidates.join(batch_keys, join_key == batch_keys.touched, "left_semi")
            ) as affected:
                counts = _count_views_before_checkouts(affected, lookback)
                views_table.upsert(
                    counts.filter(
                        overlaps(event_time, event_time, ranges.spans(after=lookback))
                    )
                )

    events = requests.select(
        "request_id",
        "host",
        "event_time",
        endpoints.item_id().alias("item_id"),
        (endpoints.is_view() & endpoints.item_id().isNotNull()).alias("is_view"),
        endpoints.is_checkout().alias("is_checkout"),
    )
    return start_stream(
        events.filter("is_view OR is_checkout"), update_view_counts, checkpoint, trigger
    )


def _count_views_before_checkouts(events: DataFrame, lookback: int) -> DataFrame:
    checkouts = events.filter("is_checkout")
    views = events.filter("is_view")
    counts = with_trailing_sums(
        checkouts, views, _HOST_ITEM_KEY, REQUEST_ORDER, lookback, views=F.lit(1)
    )
    return counts.withColumnRenamed("earliest", "first_view_at")


def start_first_arrivals(
    source: DataFrame,
    arrivals_table: KeyedTable,
    checkpoint: str,
    trigger: str = DEFAULT_TRIGGER,
) -> StreamingQuery:
    """Maintain :data:`FIRST_ARRIVALS`: the arrival time of each host's first valid log line."""
    hosts = valid_logs(parse_messages(source)).select("host", "arrived_at")
    return start_stream(
        hosts, lambda batch, _: arrivals_table.upsert(batch), checkpoint, trigger
    )


def count_new_visitors_per_minute(arrivals: DataFrame) -> DataFrame:
    """Count ``new_visitors`` per minute from :data:`FIRST_ARRIVALS`, with a running total."""
    counts = windowed_counts(arrivals, [], time_col="arrived_at").select(
        "window_start", F.col("hits").alias("new_visitors")
    )
    day = period_index("window_start", DAY)
    return with_global_running_sum(
        counts, day, ["window_start"], F.col("new_visitors"), "total_visitors"
    )


def start_active_visitors(
    requests: DataFrame,
    panes_table: KeyedTable,
    estimates_table: KeyedTable,
    checkpoint: str,
    trigger: str = DEFAULT_TRIGGER,
    horizon: int | None = None,
    window: int = HOUR,
    slide: int = 5 * MINUTE,
) -> StreamingQuery:
    """Maintain :data:`ACTIVE_VISITORS`: approximate distinct host counts per sliding window.

    The state is one fixed-size sketch per slide interval, so a request updates a single sketch
    rather than one per overlapping window. Each window is computed by merging sketches from
    ``panes_table`` (:data:`VISITOR_PANES`).
    """
    if window % slide:
        raise ValueError("the window must be a whole number of slides")
    first_pane = F.col("window_start")
    last_pane = F.col("window_end") - seconds(slide)

    def update_estimates(batch: DataFrame, _: int) -> None:
        with cached(batch):
            if not (ranges := ActiveTimeRanges(batch, "pane_start")):
                return
            panes_table.upsert(batch)
        estimates_table.upsert(
            panes_table.read_spans(ranges.spans(before=window, after=window))
            .groupBy(time_window("pane_start", window, slide))
            .agg(sketches.estimated_visitors())
            .select(*window_bounds(), "visitors")
            .filter(overlaps(first_pane, last_pane, ranges.spans()))
        )

    updates = (
        with_window_time(requests, "event_time", horizon)
        .groupBy(time_window("clock", slide))
        .agg(sketches.visitor_sketch())
        .select(from_instant("window.start").alias("pane_start"), "sketch")
    )
    return start_stream(updates, update_estimates, checkpoint, trigger)
