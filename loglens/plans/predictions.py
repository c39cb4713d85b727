"""Machine learning jobs. Those with a holdout set write evaluation metrics to ``report.json``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.models import forecast, propensity, recommendations, robots, segments
from loglens.session import new_work_dir
from loglens.sources.datasets import read_requests, read_table
from loglens.sources.exports import export_dataset, write_report


def forecast_country_traffic(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Forecast hourly requests per country for the last day, training on the preceding days."""
    result = forecast.forecast_last_day(read_requests(spark, data_dir))
    write_report(spark, output_dir or new_work_dir(spark, "forecast"), result.report)
    return result.predictions


def checkout_propensity(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict checkout probability for the last day's sessions from their first requests."""
    result = propensity.score_sessions(read_requests(spark, data_dir))
    write_report(spark, output_dir or new_work_dir(spark, "propensity"), result.report)
    return result.predictions


def robot_host_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score every host as bot or human, holding out hosts that end in 0, 1 or 2."""
    result = robots.score_hosts(
        read_requests(spark, data_dir),
        read_table(spark, data_dir, "host_labels"),
        held_out=F.right("host", F.lit(1)).isin("0", "1", "2"),
    )
    write_report(spark, output_dir or new_work_dir(spark, "robots"), result.report)
    return result.predictions


def visitor_segments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cluster hosts into six segments by request mix and export each segment's profile."""
    host_segments = segments.segment_hosts(read_requests(spark, data_dir))
    target_dir = output_dir or new_work_dir(spark, "segments")
    export_dataset(segments.describe_segments(host_segments), target_dir, "segments")
    return host_segments


def item_recommendations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export ten ranked recommendations per user, excluding items they already purchased."""
    result = recommendations.recommend_for_last_day(read_requests(spark, data_dir))
    target_dir = output_dir or new_work_dir(spark, "recommendations")
    write_report(spark, target_dir, result.report)
    return export_dataset(result.predictions, target_dir, "recommendations")
