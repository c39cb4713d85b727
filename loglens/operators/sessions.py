"""Sessionization: split each host's ordered requests into sessions at inactivity gaps.

A gateway's session can span the entire log, so no step collects a session's requests.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.functions import endpoints, responses
from loglens.functions.agents import AgentRule
from loglens.functions.times import (
    DAY,
    MICROS_PER_SECOND,
    MINUTE,
    floor_time,
    micros_between,
    seconds,
    period_index,
)
from loglens.operators import ordered, runs
from loglens.operators.enrich import (
    deduplicate_requests,
    filter_page_requests,
    with_browser,
)
from loglens.operators.joins import with_group_totals
from loglens.operators.ranges import time_grid
from loglens.session import materialize

SESSION_GAP = 30 * MINUTE
SESSION_KEY = ["host", "session_start"]
REQUEST_ORDER = ["event_time", "request_id"]
_SESSION_BOUNDS = {"run_start": "session_start", "run_end": "session_end"}


def request_sort_key(*extra_cols: Column | str) -> Column:
    """Return a struct that sorts requests chronologically, with ``extra_cols`` appended."""
    return F.struct(*REQUEST_ORDER, *extra_cols)


def merge_sessions(
    partial_sessions: DataFrame,
    gap: int = SESSION_GAP,
    **measures: ordered.MergeableAggregate,
) -> DataFrame:
    """Merge each host's partial sessions (``session_start`` to ``session_end``) into full ones."""
    spans = partial_sessions.withColumnsRenamed(
        {new: old for old, new in _SESSION_BOUNDS.items()}
    )
    return runs.merge_runs(spans, ["host"], gap, **measures).withColumnsRenamed(
        _SESSION_BOUNDS
    )


def as_partial_sessions(requests: DataFrame) -> DataFrame:
    """Convert each request to a single-request session for :func:`merge_sessions`."""
    return requests.withColumns(
        {name: F.col("event_time") for name in _SESSION_BOUNDS.values()}
    )


def with_session(
    requests: DataFrame, gap: int = SESSION_GAP, **measures: ordered.MergeableAggregate
) -> DataFrame:
    """Add ``session_start`` to each request and replace ``measures`` with session aggregates."""
    sessionized = runs.with_run_start(requests, ["host"], "event_time", gap, **measures)
    return sessionized.withColumnsRenamed(_SESSION_BOUNDS)


def with_previous_request(
    requests: DataFrame, lag_col: str, gap: int = SESSION_GAP
) -> DataFrame:
    """Add ``previous``: the event time and ``lag_col`` of the session's preceding request."""
    lagged = ordered.with_previous_row(
        requests, ["host"], REQUEST_ORDER, ["event_time", lag_col]
    )
    is_same_session = F.col("event_time") <= F.col("previous.event_time") + seconds(gap)
    return lagged.withColumn("previous", F.when(is_same_session, F.col("previous")))


def summarize_sessions(logs: DataFrame, gap: int = SESSION_GAP) -> DataFrame:
    """Return one row per session with its time bounds, totals, and entry and exit paths."""
    sort_key = request_sort_key("path")
    requests = deduplicate_requests(
        logs,
        "host",
        "event_time",
        endpoints.path().alias("path"),
        endpoints.is_search().cast("int").alias("searches"),
        endpoints.is_checkout().cast("int").alias("checkouts"),
        responses.bytes_sent().alias("total_bytes"),
    ).withColumns({"requests": F.lit(1), "entry": sort_key, "exit": sort_key})
    sums = dict.fromkeys(("requests", "searches", "checkouts", "total_bytes"), F.sum)
    return merge_sessions(
        as_partial_sessions(requests), gap, entry=F.min, exit=F.max, **sums
    ).select(
        *SESSION_KEY,
        "session_end",
        "requests",
        "searches",
        "checkouts",
        F.col("entry.path").alias("entry_path"),
        F.col("exit.path").alias("exit_path"),
        "total_bytes",
    )


def concurrent_sessions(logs: DataFrame, gap: int = SESSION_GAP) -> DataFrame:
    """Count the sessions that ``started``, ``ended`` and were ``online`` in each minute.

    Each session contributes only a start and an end event, regardless of its duration.
    """
    bounds = F.array(
        floor_time("session_start", MINUTE), floor_time("session_end", MINUTE)
    )
    counts = materialize(
        merge_sessions(as_partial_sessions(logs), gap)
        .select(F.posexplode(bounds).alias("is_end", "window_start"))
        .groupBy("window_start")
        .agg(
            F.sum(1 - F.col("is_end")).alias("started"), F.sum("is_end").alias("ended")
        )
    )
    span = counts.agg(
        F.min("window_start").alias("first"), F.max("window_start").alias("last")
    )
    grid = time_grid(span, MINUTE, "window_start")
    minutes = materialize(grid.join(counts, "window_start", "left").fillna(0))
    day = period_index("window_start", DAY)
    delta = F.col("started") - F.col("ended")
    cumulative = ordered.with_global_running_sum(
        minutes, day, ["window_start"], delta, "staying"
    )
    return cumulative.select(
        *minutes.columns, (F.col("staying") + F.col("ended")).alias("online")
    )


def purchase_funnel(
    logs: DataFrame, rules: Sequence[AgentRule], gap: int = SESSION_GAP
) -> DataFrame:
    """Count sessions reaching each funnel stage (search, view, checkout) per day and browser.

    A session converts if its first view after its first search precedes its last checkout.
    This depends only on minima and maxima, so the input does not need deduplication.
    """
    sort_key = request_sort_key()
    is_checkout = endpoints.is_checkout()
    events = logs.select(
        "host",
        "event_time",
        request_sort_key("user_agent").alias("entry"),
        F.when(endpoints.is_search(), sort_key).alias("search"),
        F.when(is_checkout, sort_key).alias("checkout"),
        F.when(is_checkout & responses.is_success(), sort_key).alias("order"),
    )
    aggregates = {"entry": F.min, "search": F.min, "checkout": F.max, "order": F.max}
    sessions = materialize(
        merge_sessions(as_partial_sessions(events), gap, **aggregates)
        .withColumn("user_agent", F.col("entry.user_agent"))
        .transform(with_browser, rules)
        .drop("entry", "user_agent")
    )
    flags = sessions.withColumns(
        {"sessions": F.lit(True), "searched": F.col("search").isNotNull()}
    )
    stages = ("sessions", "searched", "viewed", "checked_out", "completed")
    return (
        flags.unionByName(
            _post_search_funnel_stages(sessions, logs, gap), allowMissingColumns=True
        )
        .groupBy(F.to_date("session_start").alias("day"), "browser")
        .agg(*[F.count_if(stage).alias(stage) for stage in stages])
    )


def _post_search_funnel_stages(
    sessions: DataFrame, logs: DataFrame, gap: int
) -> DataFrame:
    # A `gap`-second bucket holds at most one session per host, so the join cannot duplicate views.
    buckets = F.sequence(
        period_index("search.event_time", gap), period_index("session_end", gap)
    )
    view = F.col("view")
    views = logs.filter(endpoints.is_view()).select(
        "host",
        period_index("event_time", gap).alias("slot"),
        request_sort_key().alias("view"),
    )
    return (
        views.join(sessions.withColumn("slot", F.explode(buckets)), ["host", "slot"])
        .filter(view > F.col("search"))
        .groupBy(*SESSION_KEY, "browser")
        .agg(
            F.lit(True).alias("viewed"),
            F.bool_or(view < F.col("checkout")).alias("checked_out"),
            F.bool_or(view < F.col("order")).alias("completed"),
        )
    )


def find_broken_links(logs: DataFrame, gap: int = SESSION_GAP) -> DataFrame:
    """Count ``requests`` and ``visitors`` for each transition to a path that returned 404.

    The log has no referer, so the previous request is used as a proxy. ``from_path`` is null
    when the visitor arrived from outside the site.
    """
    is_not_found = (F.col("response_code") == 404).alias("missing")
    requests = deduplicate_requests(
        filter_page_requests(logs),
        "host",
        "event_time",
        endpoints.path().alias("path"),
        is_not_found,
    )
    return (
        with_previous_request(requests, "path", gap)
        .filter("missing")
        .groupBy(
            F.col("previous.path").alias("from_path"),
            F.col("path").alias("missing_path"),
        )
        .agg(
            F.count("*").alias("requests"),
            F.count_distinct("host").alias("visitors"),
            F.max("event_time").alias("last_seen"),
        )
    )


def transition_matrix(logs: DataFrame, gap: int = SESSION_GAP) -> DataFrame:
    """Compute the count, probability and mean duration of each path-to-path transition."""
    requests = deduplicate_requests(
        filter_page_requests(logs), "host", "event_time", endpoints.path().alias("path")
    )
    elapsed_micros = micros_between("previous.event_time", "event_time")
    counts = (
        with_previous_request(requests, "path", gap)
        .filter(F.col("previous").isNotNull())
        .groupBy(
            F.col("previous.path").alias("from_path"), F.col("path").alias("to_path")
        )
        .agg(
            F.count("*").alias("transitions"),
            (F.avg(elapsed_micros) / MICROS_PER_SECOND).alias("mean_seconds"),
        )
    )
    totals = with_group_totals(
        materialize(counts), ["from_path"], leaving=F.sum("transitions")
    )
    probability = F.col("transitions") / F.col("leaving")
    return totals.select(
        "from_path",
        "to_path",
        "transitions",
        probability.alias("probability"),
        "mean_seconds",
    )
