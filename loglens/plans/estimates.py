"""Approximate aggregations using sketches whose size does not grow with traffic volume."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loglens.metrics import SEARCHES
from loglens.operators import panels, sketches, snapshots
from loglens.session import new_work_dir
from loglens.sources.datasets import read_requests, read_table
from loglens.sources.tables import KeyedTable, Layout

VISITOR_SKETCHES = Layout(
    "hour_start timestamp_ntz, country_code string, sketch binary",
    key=("hour_start", "country_code"),
    time="hour_start",
)
KEYWORD_SKETCHES = Layout(
    "day timestamp_ntz, layer int, bucket int, hits bigint",
    ("day", "layer", "bucket"),
    time="day",
)


def approx_visitor_rollup(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert hourly sketches per country and estimate hourly, daily and overall unique visitors."""
    target_dir = output_dir or new_work_dir(spark, "visitors")
    sketch_table = KeyedTable(spark, f"{target_dir}/sketches", VISITOR_SKETCHES)
    sketch_table.upsert(
        sketches.hourly_visitor_sketches(read_requests(spark, data_dir))
    )
    return sketches.visitors_by_grain(sketch_table.read())


def approx_keyword_frequencies(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert daily keyword sketches and estimate the frequency of each watch list keyword."""
    target_dir = output_dir or new_work_dir(spark, "keywords")
    sketch_table = KeyedTable(spark, f"{target_dir}/sketches", KEYWORD_SKETCHES)
    sketch_table.upsert(sketches.daily_keyword_sketches(read_requests(spark, data_dir)))
    watched_keywords = snapshots.filter_by_metric(
        read_table(spark, data_dir, "watch_list"), SEARCHES
    )
    return sketches.estimate_keywords(
        sketch_table.read(), panels.with_typed_key(watched_keywords, SEARCHES)
    )


def approx_size_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail percentiles of response size per day and path."""
    return sketches.size_percentiles(read_requests(spark, data_dir))


def approx_lag_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail delivery lag per hour, to help choose the allowed lateness."""
    percentiles = sketches.lag_percentiles(read_requests(spark, data_dir), limit=120)
    return percentiles.withColumnRenamed("over_limit", "over_two_minutes")
