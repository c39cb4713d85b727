"""Tests for the query plan properties that determine job performance at scale."""

from __future__ import annotations

import re

import pytest

from loglens.plans import counts, dashboard, ingest, journeys, shop
from tests.support import get_physical_plan


def get_scanned_columns(plan: str) -> list[set[str]]:
    scans = re.findall(r"FileScan parquet \[([^\]]*)\]", plan)
    return [set(re.findall(r"(\w+)#", columns)) for columns in scans]


def test_request_counts_prunes_columns_and_preaggregates_before_single_shuffle(
    spark, recorded
):
    plan = get_physical_plan(counts.request_counts(spark, recorded))
    assert get_scanned_columns(plan) == [{"event_time", "response_code"}]
    assert plan.count("Exchange") == 1
    assert plan.index("Exchange") < plan.index("partial_count")


def test_all_counts_scans_once_and_aggregates_before_classifying_user_agents(
    spark, recorded
):
    plan = get_physical_plan(counts.all_counts(spark, recorded))
    required_columns = {
        "event_time",
        "response_code",
        "country_code",
        "endpoint",
        "user_agent",
    }
    assert get_scanned_columns(plan) == [required_columns]
    assert plan.rindex("RLIKE") < plan.rindex("Exchange")


@pytest.mark.parametrize(
    ("job", "pushed"),
    [
        (counts.search_counts, "StringContains(endpoint,/store/search?name=)"),
        (dashboard.requests_panel, "In(counter_key, [200,403,404,500])"),
        (dashboard.os_panel, "EqualTo(metric,os)"),
        (dashboard.latest_searches, "GreaterThan(stamped_at,"),
        (dashboard.latest_orders, "EqualTo(counter_key,0)"),
    ],
)
def test_filters_are_pushed_down(spark, recorded, job, pushed):
    assert (
        pushed in get_physical_plan(job(spark, recorded)).partition("PushedFilters")[2]
    )


@pytest.mark.parametrize("job", [ingest.ingest_quality_report, ingest.round_trip_audit])
def test_parsing_regex_is_evaluated_once_per_line(spark, recorded, job):
    assert get_physical_plan(job(spark, recorded)).count("regexp_replace") == 1


def test_top_n_applies_partial_limit_before_shuffle(spark, recorded):
    assert re.search(
        r"WindowGroupLimit.*Partial",
        get_physical_plan(shop.trending_keywords(spark, recorded)),
    )


def test_sessionization_sorts_time_slots_instead_of_requests(spark, recorded):
    plan = get_physical_plan(journeys.visitor_sessions(spark, recorded))
    sort_columns = re.findall(r"windowspecdefinition\(host#\d+, (\w+)#", plan)
    assert set(sort_columns) == {"_slot"}
