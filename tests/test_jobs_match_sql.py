"""Compare every job that produces exact results with its reference SQL query."""

from __future__ import annotations

import importlib
import importlib.util
import re

import pytest

from loglens.plans.catalog import all_jobs
from tests.support import assert_matches_sql, get_physical_plan

JOBS = all_jobs()


def get_reference_sql(job_name: str) -> str | None:
    module_name = f"{JOBS[job_name].__module__}_sql"
    if importlib.util.find_spec(module_name) is None:
        return None
    return getattr(importlib.import_module(module_name), job_name.upper(), None)


EXACT_JOBS = [name for name in JOBS if get_reference_sql(name)]


@pytest.mark.parametrize("name", EXACT_JOBS)
def test_matches_sql_on_recorded_data(spark, recorded, name):
    result_df = JOBS[name](spark, recorded)
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|EvalPython", get_physical_plan(result_df)
    )
    assert_matches_sql(result_df, recorded, get_reference_sql(name))


@pytest.mark.parametrize("name", EXACT_JOBS)
def test_matches_sql_on_edge_case_data(spark, awkward, thin_slices, name):
    assert (
        assert_matches_sql(JOBS[name](spark, awkward), awkward, get_reference_sql(name))
        > 0
    )


@pytest.mark.parametrize("name", JOBS)
def test_handles_empty_input(spark, empty, name):
    expected_count = 6 if name == "create_counter_tables" else 0
    assert len(JOBS[name](spark, empty).collect()) == expected_count
