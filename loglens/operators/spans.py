"""Time ranges covered by a batch, used by sinks to prune reads."""

from __future__ import annotations

import operator
from collections.abc import Callable, Sequence
from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.functions.times import (
    HOUR,
    MICROS_PER_SECOND,
    to_naive_utc,
    moment,
    period_index,
    to_micros,
)

# Inclusive bounds. None means unbounded on that side.
Span = tuple[datetime | None, datetime | None]

# Spans become a filter predicate, so only the widest gaps are kept to limit its size.
_MAX_GAPS = 32
_EPOCH = datetime(1970, 1, 1)
_FIRST, _LAST = (
    (end - _EPOCH) // timedelta.resolution for end in (datetime.min, datetime.max)
)


class ActiveTimeRanges:
    """Time ranges covered by ``df``. A late row adds only its timestamp, not the hours since."""

    def __init__(self, df: DataFrame, time: Column | str) -> None:
        bounds = to_micros(F.min(time)), to_micros(F.max(time))
        hourly_bounds = df.groupBy(period_index(time, HOUR)).agg(*bounds)
        ranges = sorted(
            row[1:] for row in hourly_bounds.collect() if row[0] is not None
        )
        gap_indices = sorted(
            range(1, len(ranges)), key=lambda i: ranges[i - 1][1] - ranges[i][0]
        )
        splits = [0, *sorted(gap_indices[:_MAX_GAPS]), len(ranges)] if ranges else []
        self._micros = [
            (ranges[lo][0], ranges[hi - 1][1]) for lo, hi in zip(splits, splits[1:])
        ]

    def __bool__(self) -> bool:
        return bool(self._micros)

    def spans(self, before: int = 0, after: int = 0) -> list[Span]:
        """Return spans covering all row timestamps, padded by ``before`` and ``after`` seconds."""
        return [
            _span(start - before * MICROS_PER_SECOND, end + after * MICROS_PER_SECOND)
            for start, end in self._micros
        ]


def overlaps(
    start: Column,
    end: Column,
    spans: Sequence[Span],
    to_col: Callable[[datetime], Column] = moment,
) -> Column:
    """Return whether ``[start, end]`` overlaps any span. ``to_col`` converts the span bounds."""
    predicates = [
        (F.lit(True) if span_start is None else end >= to_col(span_start))
        & (F.lit(True) if span_end is None else start <= to_col(span_end))
        for span_start, span_end in spans
    ]
    return reduce(operator.or_, predicates, F.lit(False))


def minute_number(time: datetime) -> Column:
    """Return ``time`` as a literal number of whole minutes since the epoch."""
    return F.lit((to_naive_utc(time) - _EPOCH) // timedelta(minutes=1))


def _span(start: int, end: int) -> Span:
    """Build a span, unbounded on any side where the Spark timestamp exceeds Python's range."""

    def to_datetime(micros: int) -> datetime:
        return _EPOCH + timedelta(microseconds=min(max(micros, _FIRST), _LAST))

    return None if start < _FIRST else to_datetime(start), (
        None if end > _LAST else to_datetime(end)
    )
