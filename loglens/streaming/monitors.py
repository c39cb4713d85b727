"""Streaming request monitors: response counts, top keywords, error alerts and inactivity."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loglens.functions import responses
from loglens.functions.times import MINUTE, from_instant, moment, seconds, time_window
from loglens.metrics import ALLOWED_LATENESS
from loglens.operators.counting import windowed_counts
from loglens.operators.enrich import extract_keyword_searches
from loglens.operators.ordered import top_per_group
from loglens.operators.runs import as_spans, merge_runs
from loglens.operators.spans import ActiveTimeRanges
from loglens.session import cached
from loglens.sources.tables import KeyedTable, Layout
from loglens.streaming.runtime import (
    DEFAULT_TRIGGER,
    start_stream,
    get_time_bounds,
    with_window_time,
)

RESPONSE_COUNTS = Layout(
    "window_start timestamp_ntz, response_code int, hits bigint",
    key=("window_start", "response_code"),
    time="window_start",
)
TOP_KEYWORDS = Layout(
    "window_start timestamp_ntz, position int, keyword string, hits bigint",
    key=("window_start", "position"),
    time="window_start",
)
ERROR_ALERTS = Layout(
    """
    window_start timestamp_ntz, area_name string, requests bigint, errors bigint, error_rate double
    """,
    key=("window_start", "area_name"),
    time="window_start",
)
# One row per country and activity period. resumed_at is null until traffic resumes, so each
# country's latest period is in the null partition, which every batch reads.
ACTIVITY = Layout(
    """
    country_code string, first_seen timestamp_ntz, last_seen timestamp_ntz,
    resumed_at timestamp_ntz, fell_silent boolean
    """,
    key=("country_code", "first_seen"),
    time="resumed_at",
)


def _convert_window_start_to_utc(counts: DataFrame) -> DataFrame:
    return counts.withColumn("window_start", from_instant("window_start")).drop(
        "window_end"
    )


def start_response_counts(
    requests: DataFrame,
    counts_table: KeyedTable,
    checkpoint: str,
    trigger: str = DEFAULT_TRIGGER,
    horizon: int = ALLOWED_LATENESS,
) -> StreamingQuery:
    """Maintain per-minute :data:`RESPONSE_COUNTS`, keeping state only for open windows."""
    events = with_window_time(requests, "event_time", horizon)
    updates = _convert_window_start_to_utc(
        windowed_counts(events, ["response_code"], time_col="clock")
    )
    return start_stream(
        updates, lambda batch, _: counts_table.upsert(batch), checkpoint, trigger
    )


def dropped_as_late(requests: DataFrame, counts_table: KeyedTable) -> int:
    """Return the number of ``requests`` that :func:`start_response_counts` dropped as late.

    Spark's own ``numRowsDroppedByWatermark`` is lower: it counts partial aggregates, not requests.
    """
    input_count = requests.filter(F.col("response_code").isNotNull()).count()
    return input_count - (counts_table.read().agg(F.sum("hits")).first()[0] or 0)


def start_top_keywords(
    requests: DataFrame,
    rankings_table: KeyedTable,
    checkpoint: str,
    trigger: str = DEFAULT_TRIGGER,
    horizon: int | None = None,
    window: int = 10 * MINUTE,
    count: int = 8,
) -> StreamingQuery:
    """Maintain the ``count`` most searched keywords per window in :data:`TOP_KEYWORDS`.

    Counts only increase, so reranking needs just the stored ranking and the updated counts.
    """

    def update_rankings(batch: DataFrame, _: int) -> None:
        with cached(batch):
            if not (ranges := ActiveTimeRanges(batch, "window_start")):
                return
            windows = batch.select("window_start").distinct()
            stored = (
                rankings_table.read_spans(ranges.spans())
                .join(windows, "window_start")
                .drop("position")
            )
            candidates = (
                batch.unionByName(stored)
                .groupBy("window_start", "keyword")
                .agg(F.max("hits").alias("hits"))
            )
            order_by = [F.desc("hits"), "keyword"]
            rankings_table.upsert(
                top_per_group(candidates, ["window_start"], order_by, count)
            )

    rankings_table.recover()
    searches = with_window_time(
        extract_keyword_searches(requests), "event_time", horizon
    )
    updates = _convert_window_start_to_utc(
        windowed_counts(searches, ["keyword"], window, time_col="clock")
    )
    return start_stream(updates, update_rankings, checkpoint, trigger)


def start_error_alerts(
    requests: DataFrame,
    regions: DataFrame,
    alerts_table: KeyedTable,
    checkpoint: str,
    trigger: str = DEFAULT_TRIGGER,
    horizon: int | None = None,
    window: int = 5 * MINUTE,
    min_requests: int = 10,
    min_error_pct: int = 20,
) -> StreamingQuery:
    """Maintain :data:`ERROR_ALERTS` for map areas with a high server error rate per sliding window.

    Every window that a batch updates is re-evaluated, so later requests can retract an alert.
    """
    total, errors = F.col("requests"), F.col("errors")
    is_alert = (total >= min_requests) & (errors * 100 >= total * min_error_pct)

    def update_alerts(batch: DataFrame, _: int) -> None:
        with cached(batch):
            alerts_table.replace(
                batch, batch.filter(is_alert).withColumn("error_rate", errors / total)
            )

    enriched = requests.join(
        regions.select("country_code", "area_name"), "country_code", "left"
    )
    updates = (
        with_window_time(enriched.fillna("unknown", "area_name"), "event_time", horizon)
        .groupBy(time_window("clock", window, MINUTE), "area_name")
        .agg(
            F.count("*").alias("requests"),
            F.count_if(responses.is_server_error()).alias("errors"),
        )
        .select(
            from_instant("window.start").alias("window_start"),
            "area_name",
            total,
            errors,
        )
    )
    return start_stream(updates, update_alerts, checkpoint, trigger)


def start_inactivity_monitor(
    requests: DataFrame,
    activity_table: KeyedTable,
    checkpoint: str,
    trigger: str = DEFAULT_TRIGGER,
    inactivity_gap: int = 15 * MINUTE,
) -> StreamingQuery:
    """Maintain each country's activity periods, and the gaps that follow, in :data:`ACTIVITY`.

    A batch can only affect periods whose following gap is still open or ended at or after the
    batch's earliest arrival. These are merged with the batch, which splits or removes any gaps
    that its requests fall into.
    """
    column_mapping = {"first_seen": "run_start", "last_seen": "run_end"}

    def update_activity(batch: DataFrame, _: int) -> None:
        if not (bounds := get_time_bounds(batch, "arrived_at")):
            return
        affected = activity_table.read(since=bounds[0])
        max_last_seen = affected.agg(F.max("last_seen")).first()[0]
        spans = as_spans(batch, "arrived_at").unionByName(
            affected.withColumnsRenamed(column_mapping), allowMissingColumns=True
        )
        as_of = F.greatest(moment(bounds[1]), moment(max_last_seen))
        activity_table.replace(
            affected, _build_activity_periods(spans, as_of, inactivity_gap)
        )

    activity_table.recover()
    return start_stream(
        requests.select("country_code", "arrived_at"),
        update_activity,
        checkpoint,
        trigger,
    )


def _build_activity_periods(spans: DataFrame, as_of: Column, gap: int) -> DataFrame:
    # Periods with a null country are kept too, since their requests advance the stream time.
    resumed_at = F.lead("run_start").over(
        Window.partitionBy("country_code").orderBy("run_start")
    )
    is_inactive = F.col("country_code").isNotNull() & (
        F.col("run_end") + seconds(gap) < as_of
    )
    return merge_runs(spans, ["country_code"], gap).select(
        "country_code",
        F.col("run_start").alias("first_seen"),
        F.col("run_end").alias("last_seen"),
        resumed_at.alias("resumed_at"),
        is_inactive.alias("fell_silent"),
    )


def silences(activity: DataFrame) -> DataFrame:
    """Return the inactivity gaps in :data:`ACTIVITY`; ``resumed_at`` is null for ongoing gaps."""
    return activity.filter("fell_silent").select(
        "country_code", "last_seen", "resumed_at"
    )
