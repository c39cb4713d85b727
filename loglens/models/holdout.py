"""Time-based train/test split to prevent data leakage."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.functions.times import DAY, floor_time, moment


def last_day_start(logs: DataFrame) -> Column:
    """Return the start of the latest request's day as a literal: the exclusive training cutoff."""
    return moment(logs.agg(floor_time(F.max("event_time"), DAY)).first()[0])
