"""Common result type for models."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class Outcome:
    """A model's ``predictions`` and a ``report`` of evaluation metrics on held-out data."""

    predictions: DataFrame
    report: dict[str, float | int | None]
