"""Hourly request forecasts per country, based on daily seasonality."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.functions.times import HOUR, floor_time, seconds
from loglens.models.holdout import last_day_start
from loglens.models.outcome import Outcome
from loglens.operators.enrich import deduplicate_requests
from loglens.session import materialize

_HOURS_PER_DAY = 24


def _fourier_features(harmonics: int) -> dict[str, Column]:
    angle = F.hour("hour_start") * (2 * math.pi / _HOURS_PER_DAY)
    return {
        f"{trig_fn.__name__}_{order}": trig_fn(angle * order)
        for order in range(1, harmonics + 1)
        for trig_fn in (F.cos, F.sin)
    }


def forecast_last_day(logs: DataFrame, harmonics: int = 4) -> Outcome:
    """Forecast the last day from earlier days and return it with the ``actual`` request counts.

    The model is a least-squares Fourier fit of order ``harmonics``, which captures daily
    seasonality without fitting hourly noise. The terms are orthogonal over whole days, so each
    coefficient reduces to a sum and all countries are fitted in one aggregation.
    """
    cutoff = last_day_start(logs)
    request_count = F.col("count")
    hour_start = floor_time("event_time", HOUR).alias("hour_start")
    hourly_counts = materialize(
        deduplicate_requests(logs, hour_start, "country_code")
        .groupBy("hour_start", "country_code")
        .count()
    )
    train = hourly_counts.filter(F.col("hour_start") < cutoff)
    num_hours = _HOURS_PER_DAY * max(
        1, train.select(F.to_date("hour_start")).distinct().count()
    )
    features = _fourier_features(harmonics)
    coefficients = (
        train.dropna(subset="country_code")
        .groupBy("country_code")
        .agg(
            (F.sum(request_count) / num_hours).alias("baseline"),
            *[
                (2 * F.sum(request_count * term) / num_hours).alias(name)
                for name, term in features.items()
            ],
        )
    )
    forecast_hours = F.sequence(
        cutoff, cutoff + seconds((_HOURS_PER_DAY - 1) * HOUR), seconds(HOUR)
    )
    forecast = sum(
        (F.col(name) * term for name, term in features.items()), F.col("baseline")
    )
    predictions = (
        coefficients.withColumn("hour_start", F.explode(forecast_hours))
        .join(hourly_counts, ["hour_start", "country_code"], "left")
        .select(
            "hour_start",
            "country_code",
            F.coalesce(request_count, F.lit(0)).alias("actual"),
            F.greatest(forecast, F.lit(0.0)).alias("forecast"),
            "baseline",
        )
    )
    squared_errors = [
        F.sum((F.col(name) - F.col("actual")) ** 2).alias(f"{name}_squared_error")
        for name in ("forecast", "baseline")
    ]
    return Outcome(
        predictions.drop("baseline"), predictions.agg(*squared_errors).first().asDict()
    )
