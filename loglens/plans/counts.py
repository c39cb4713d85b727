"""Dashboard counts computed from recorded requests. Input rows are not deduplicated."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loglens.functions import agents
from loglens.functions.times import MINUTE
from loglens.operators import counting, enrich
from loglens.operators.counting import windowed_counts
from loglens.sources.agent_rules import read_rules
from loglens.sources.datasets import read_requests


def request_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests per minute and response code."""
    return windowed_counts(read_requests(spark, data_dir), ["response_code"])


def country_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests per minute and country code."""
    return windowed_counts(read_requests(spark, data_dir), ["country_code"])


def search_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count searches per minute and keyword."""
    return windowed_counts(
        enrich.extract_keyword_searches(read_requests(spark, data_dir)), ["keyword"]
    )


def order_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count checkouts per minute, zero-filling empty minutes after the first checkout."""
    return counting.order_series(read_requests(spark, data_dir))


def browser_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests per minute and browser family."""
    requests = read_requests(spark, data_dir)
    rules = read_rules(spark, data_dir)
    return counting.count_by_family(requests, rules, agents.BROWSER)


def os_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests per minute and operating system family."""
    requests = read_requests(spark, data_dir)
    rules = read_rules(spark, data_dir)
    return counting.count_by_family(requests, rules, agents.OS)


def all_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all six metrics per minute of event time, in a single pass."""
    return counting.count_metrics(
        read_requests(spark, data_dir), read_rules(spark, data_dir)
    )


def arrival_time_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all six metrics per minute of arrival time, matching the live dashboard."""
    requests = read_requests(spark, data_dir)
    rules = read_rules(spark, data_dir)
    return counting.count_metrics(requests, rules, time_col="arrived_at")


def sliding_request_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests by country and response code in five-minute windows sliding every minute."""
    keys = ["country_code", "response_code"]
    return windowed_counts(
        read_requests(spark, data_dir), keys, window=5 * MINUTE, slide=MINUTE
    )


def arrival_vs_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the drift between arrival-time and event-time counts."""
    return counting.clock_drift(read_requests(spark, data_dir), "response_code")
