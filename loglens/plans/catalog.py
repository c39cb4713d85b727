"""Job registry for the command-line interface."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from loglens.plans import (
    counter_checks,
    counts,
    dashboard,
    estimates,
    ingest,
    journeys,
    predictions,
    requests,
    shop,
    storage,
    streams,
    traffic,
)

_JOB_MODULES = (
    ingest,
    requests,
    counts,
    streams,
    storage,
    dashboard,
    counter_checks,
    traffic,
    journeys,
    shop,
    estimates,
    predictions,
)


def all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all public functions defined in the job modules, keyed by name."""
    return {
        name: job
        for module in _JOB_MODULES
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and name[0] != "_"
    }
