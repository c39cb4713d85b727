"""Traffic reports on visitors and response status.

Distinct visitors are counted with a two-stage aggregation, first by group and host and then by
group, so a skewed group or host is not processed by a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.functions import endpoints, responses
from loglens.functions.agents import AgentRule
from loglens.functions.times import HOUR, MINUTE, floor_time, seconds
from loglens.operators.enrich import (
    deduplicate_requests,
    filter_page_requests,
    with_families,
)
from loglens.operators.ordered import with_trailing_sums
from loglens.operators.runs import as_spans, merge_runs
from loglens.session import materialize


def daily_cube(logs: DataFrame, rules: Sequence[AgentRule]) -> DataFrame:
    """Build a daily traffic cube over country, browser and OS; null means all values."""
    dimensions = ["country_code", "browser", "os"]
    requests = deduplicate_requests(
        with_families(logs, rules),
        F.to_date("event_time").alias("day"),
        "host",
        F.coalesce("country_code", F.lit("-")).alias("country_code"),
        "browser",
        "os",
        F.lit(1).alias("requests"),
        endpoints.is_checkout().cast("int").alias("checkouts"),
        responses.bytes_sent().alias("total_bytes"),
    )
    sums = [
        F.sum(name).alias(name) for name in ("requests", "checkouts", "total_bytes")
    ]
    grouping_cols = [
        F.when(F.getbit("subset", F.lit(bit)) == 1, F.col(name)).alias(name)
        for bit, name in enumerate(dimensions)
    ]
    # Grouping sets multiply the row count by eight, so pre-aggregate per visitor first. After
    # that, even a gateway has only one row per country, browser and OS.
    return (
        requests.groupBy("day", "host", *dimensions)
        .agg(*sums)
        .repartition("day", "host")
        .withColumn("subset", F.explode(F.lit(list(range(1 << len(dimensions))))))
        .groupBy("day", "host", *grouping_cols)
        .agg(*sums)
        .groupBy("day", *dimensions)
        .agg(F.count("*").alias("visitors"), *sums)
        .select("day", *dimensions, "requests", "visitors", "checkouts", "total_bytes")
    )


def hourly_visitors(logs: DataFrame) -> DataFrame:
    """Return ``requests``, distinct ``visitors`` and the top host per hour and country."""
    group_keys = ["hour_start", "country_code"]
    requests = deduplicate_requests(
        logs.filter(F.col("country_code").isNotNull()),
        floor_time("event_time", HOUR).alias("hour_start"),
        "country_code",
        "host",
    )
    top_host = F.min(F.struct(-F.col("count"), "host"))
    return (
        requests.groupBy(*group_keys, "host")
        .count()
        .groupBy(group_keys)
        .agg(
            F.sum("count").alias("requests"),
            F.count("*").alias("visitors"),
            top_host["host"].alias("top_host"),
            F.max("count").alias("top_host_requests"),
        )
    )


def hourly_path_health(logs: DataFrame) -> DataFrame:
    """Compute request counts, error counts, error rate and bytes per hour and path.

    The error rate excludes requests without a response code.
    """
    requests = deduplicate_requests(
        filter_page_requests(logs),
        floor_time("event_time", HOUR).alias("hour_start"),
        endpoints.path().alias("path"),
        "response_code",
        "content_size",
    )
    client_errors = F.count_if(responses.is_client_error())
    server_errors = F.count_if(responses.is_server_error())
    return requests.groupBy("hour_start", "path").agg(
        F.count("*").alias("requests"),
        client_errors.alias("client_errors"),
        server_errors.alias("server_errors"),
        F.try_divide(client_errors + server_errors, F.count("response_code")).alias(
            "error_rate"
        ),
        F.sum(responses.bytes_sent()).alias("total_bytes"),
    )


def incidents(
    logs: DataFrame,
    window: int = 5 * MINUTE,
    min_requests: int = 5,
    min_error_pct: int = 20,
) -> DataFrame:
    """Merge consecutive windows with a high server error rate and count the affected hosts."""
    is_error = responses.is_server_error()
    window_start = floor_time("event_time", window).alias("window_start")
    requests = deduplicate_requests(
        logs,
        window_start,
        is_error.alias("failed"),
        endpoints.is_checkout().alias("is_checkout"),
    )
    high_error_windows = (
        requests.groupBy("window_start")
        .agg(
            F.count("*").alias("requests"),
            F.count_if("failed").alias("errors"),
            F.count_if(F.col("failed") & F.col("is_checkout")).alias(
                "failed_checkouts"
            ),
        )
        .filter(F.col("requests") >= min_requests)
        .filter(F.col("errors") * 100 >= F.col("requests") * min_error_pct)
    )
    runs = merge_runs(
        as_spans(high_error_windows, "window_start"),
        keys=[],
        gap=window,
        requests=F.sum,
        errors=F.sum,
        failed_checkouts=F.sum,
    )
    affected_hosts = logs.filter(is_error).select(window_start, "host").distinct()
    windows = F.sequence("run_start", "run_end", seconds(window))
    return (
        runs.withColumn("window_start", F.explode(windows))
        .join(affected_hosts, "window_start")
        .groupBy(runs.columns)
        .agg(F.count_distinct("host").alias("hosts_hit"))
        .select(
            F.col("run_start").alias("started_at"),
            (F.col("run_end") + seconds(window)).alias("ended_at"),
            "requests",
            "errors",
            "hosts_hit",
            "failed_checkouts",
        )
    )


def login_bursts(
    logs: DataFrame, window: int = 10 * MINUTE, min_burst: int = 5
) -> DataFrame:
    """Find hosts with ``min_burst`` or more failed logins in ``window`` seconds, and their peak."""
    failed_logins = logs.filter(endpoints.is_login() & responses.is_auth_failure())
    unique_failures = deduplicate_requests(failed_logins, "host", "event_time")
    counts = materialize(unique_failures.groupBy("host", "event_time").count())
    return (
        with_trailing_sums(
            counts, counts, ["host"], ["event_time"], window, burst=F.col("count")
        )
        .groupBy("host")
        .agg(
            F.sum("count").alias("failures"),
            F.max("burst").alias("peak_burst"),
            F.min(F.struct(-F.col("burst"), "event_time"))["event_time"].alias(
                "peak_at"
            ),
        )
        .filter(F.col("peak_burst") >= min_burst)
    )


def cohort_retention(logs: DataFrame) -> DataFrame:
    """Group hosts into cohorts by first-seen day and count those ``active`` on each day since."""
    cohorts = (
        logs.select("host", F.to_date("event_time").alias("day"))
        .groupBy("host")
        .agg(F.collect_set("day").alias("days"))
        .select(F.array_min("days").alias("cohort_day"), F.explode("days").alias("day"))
        .groupBy("cohort_day", F.datediff("day", "cohort_day").alias("days_later"))
        .count()
        .groupBy("cohort_day")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("days_later", "count"))).alias(
                "by_day"
            )
        )
    )
    last_day = logs.select(F.to_date(F.max("event_time"))).scalar()
    cohort_size = F.col("by_day")[0]
    active_count = F.coalesce(F.try_element_at("by_day", "days_later"), F.lit(0))
    return (
        cohorts.withColumn("age", F.datediff(last_day, "cohort_day"))
        .withColumn("days_later", F.explode(F.sequence(F.lit(0), "age")))
        .select(
            "cohort_day",
            "days_later",
            cohort_size.alias("cohort_size"),
            active_count.alias("active"),
            (active_count / cohort_size).alias("retention"),
        )
    )


def heavy_hitters(
    logs: DataFrame, key: str = "host", inverse_support: int = 1000
) -> DataFrame:
    """Return ``key`` values found in over ``1 / inverse_support`` of rows, with their ``hits``."""
    counts = logs.groupBy(key).agg(F.count("*").alias("hits"))
    return counts.filter(
        F.col("hits") * inverse_support > logs.select(F.count("*")).scalar()
    )
