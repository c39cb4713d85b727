"""Site-wide traffic reports: breakdowns, visitors and errors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loglens.operators import traffic
from loglens.sources.agent_rules import read_rules
from loglens.sources.datasets import read_requests, read_table


def traffic_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily traffic by country, browser and OS, with all subtotals."""
    return traffic.daily_cube(
        read_requests(spark, data_dir), read_rules(spark, data_dir)
    )


def unique_visitors_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count unique visitors and requests (which the map labels visitors) per hour and country."""
    hourly = traffic.hourly_visitors(read_requests(spark, data_dir))
    labelled = hourly.join(
        read_table(spark, data_dir, "map_regions"), "country_code", "left"
    )
    return labelled.select(*hourly.columns[:2], "map_label", *hourly.columns[2:])


def returning_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily retention for each day's cohort of new visitors."""
    return traffic.cohort_retention(read_requests(spark, data_dir))


def heavy_hitter_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the hosts that send more than 0.1% of all requests."""
    return traffic.heavy_hitters(read_requests(spark, data_dir))


def path_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report errors and bytes served per hour and URL path."""
    return traffic.hourly_path_health(read_requests(spark, data_dir))


def error_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge consecutive five-minute windows with high 5xx rates into incidents; report impact."""
    return traffic.incidents(read_requests(spark, data_dir))


def login_failure_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the hosts with at least five failed logins within ten minutes."""
    return traffic.login_bursts(read_requests(spark, data_dir))
