"""Bounded-size sketches that can be stored, merged and queried without the raw requests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.functions import endpoints
from loglens.functions.times import (
    DAY,
    HOUR,
    MICROS_PER_SECOND,
    epoch,
    floor_time,
    micros_between,
)
from loglens.metrics import ALLOWED_LATENESS
from loglens.operators.enrich import extract_keyword_searches, filter_page_requests

# HyperLogLog with 2**14 registers: at most 16 KiB, and a standard error of 0.8%.
_REGISTER_BITS = 14

# Count-min: the error exceeds e / width (0.03%) of the total with probability at most e**-depth.
SKETCH_DEPTH = 5
SKETCH_WIDTH = 8192

# Approximate percentiles have a relative rank error of at most 1 / _RANK_ACCURACY.
_RANK_ACCURACY = 5000
_PERCENTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}


def visitor_sketch() -> Column:
    """Aggregate hosts into an HLL sketch. Hosts are hashed first so empty strings are counted."""
    return F.hll_sketch_agg(F.xxhash64("host"), _REGISTER_BITS).alias("sketch")


def estimated_visitors() -> Column:
    """Merge visitor sketches and estimate the distinct count."""
    return F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("visitors")


def hourly_visitor_sketches(logs: DataFrame) -> DataFrame:
    """Build one visitor ``sketch`` per hour and country."""
    geolocated = logs.filter(F.col("country_code").isNotNull())
    hour = floor_time("event_time", HOUR).alias("hour_start")
    return geolocated.groupBy(hour, "country_code").agg(visitor_sketch())


def visitors_by_grain(sketches: DataFrame) -> DataFrame:
    """Roll up hourly sketches into hourly, daily and overall distinct ``visitors`` per country."""
    periods = F.create_map(
        *(F.lit("hour"), F.col("hour_start")),
        *(F.lit("day"), floor_time("hour_start", DAY)),
        *(F.lit("all"), epoch()),
    )
    return (
        sketches.select(
            F.explode(periods).alias("grain", "period_start"), "country_code", "sketch"
        )
        .groupBy("grain", "period_start", "country_code")
        .agg(estimated_visitors())
    )


def _keyword_sketch_cells() -> Column:
    buckets = [
        F.pmod(F.xxhash64(F.lit(layer), "keyword"), F.lit(SKETCH_WIDTH)).cast("int")
        for layer in range(SKETCH_DEPTH)
    ]
    return F.posexplode(F.array(*buckets)).alias("layer", "bucket")


def daily_keyword_sketches(logs: DataFrame) -> DataFrame:
    """Build a daily count-min sketch of keywords, with one row of ``hits`` per nonzero cell."""
    day = floor_time("event_time", DAY).alias("day")
    cells = (
        extract_keyword_searches(logs)
        .select(day, "keyword")
        .select("day", _keyword_sketch_cells())
    )
    return cells.groupBy("day", "layer", "bucket").agg(F.count("*").alias("hits"))


def estimate_keywords(sketches: DataFrame, keywords: DataFrame) -> DataFrame:
    """Estimate daily ``hits`` per ``keyword`` from the sketches. Estimates never undercount."""
    layer_totals = sketches.groupBy("day", "layer").agg(
        F.sum("hits").alias("day_searches")
    )
    return (
        keywords.select("keyword", _keyword_sketch_cells())
        .join(layer_totals, "layer")
        .join(sketches, ["day", "layer", "bucket"], "left")
        .groupBy(F.to_date("day").alias("day"), "keyword", "day_searches")
        .agg(F.min(F.coalesce("hits", F.lit(0))).alias("hits"))
    )


def _percentiles(value: Column) -> list[Column]:
    estimates = F.percentile_approx(value, list(_PERCENTILES.values()), _RANK_ACCURACY)
    return [estimates[index].alias(name) for index, name in enumerate(_PERCENTILES)]


def size_percentiles(logs: DataFrame) -> DataFrame:
    """Compute approximate response size percentiles per day and path."""
    size = F.col("content_size")
    return (
        filter_page_requests(logs)
        .filter(size.isNotNull())
        .groupBy(F.to_date("event_time").alias("day"), endpoints.path().alias("path"))
        .agg(
            F.count("*").alias("responses"),
            F.max(size).alias("max_size"),
            *_percentiles(size),
        )
    )


def lag_percentiles(logs: DataFrame, limit: int = ALLOWED_LATENESS) -> DataFrame:
    """Compute hourly ingestion lag percentiles in microseconds and the ``over_limit`` count."""
    lag = F.col("lag")
    lags = logs.select(
        floor_time("event_time", HOUR).alias("hour_start"),
        micros_between("event_time", "arrived_at").alias("lag"),
    )
    return lags.groupBy("hour_start").agg(
        F.count("*").alias("requests"),
        F.count_if(lag > limit * MICROS_PER_SECOND).alias("over_limit"),
        *_percentiles(lag),
    )
