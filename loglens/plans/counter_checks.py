"""Data quality checks on stored counters: gaps, inconsistencies, coverage and anomalies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loglens.operators import counter_health
from loglens.sources.datasets import read_counters, read_table


def counter_consistency_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile, per minute, the four metrics that should each sum to the total request count."""
    return counter_health.consistency_by_minute(read_counters(spark, data_dir))


def counter_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of more than 90 seconds between writes to a metric."""
    return counter_health.find_write_gaps(read_counters(spark, data_dir))


def counters_missed_by_polls(spark: SparkSession, data_dir: str) -> DataFrame:
    """List counts that were never displayed because they were superseded before the next poll."""
    return counter_health.find_superseded_before_poll(read_counters(spark, data_dir))


def uncharted_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report traffic for keys missing from the dashboard's fixed key lists and map regions."""
    regions = read_table(spark, data_dir, "map_regions")
    return counter_health.find_unlisted_keys(read_counters(spark, data_dir), regions)


def counter_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag counts that are at least three times their key's mean over the preceding hour."""
    return counter_health.detect_spikes(read_counters(spark, data_dir))


def smoothed_counter_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply exponential smoothing per series, adding a level and expected value to each count."""
    return counter_health.with_smoothed_level(read_counters(spark, data_dir))
