"""Test dashboard panels against manually calculated expected values."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from loglens import metrics, serving
from loglens.functions.times import moment
from loglens.operators import panels, snapshots
from loglens.sources.datasets import SCHEMAS
from tests.support import at, make_df, collect_sorted_rows

AS_OF = at(601)


@pytest.fixture(scope="module")
def counters(spark):
    rows = [
        ("requests", "200", at(540), 50),  # higher count but older timestamp
        ("requests", "200", at(600), 40),
        ("requests", "200", at(660), 99),  # not yet written at AS_OF
        ("requests", "403", at(541), 2),  # exactly a minute old, so fresh
        ("requests", "404", at(540), 3),  # stale by a second
        ("requests", "500", at(601 - 3600), 1),  # exactly an hour old, so expired
        ("requests", "302", at(600), 7),  # not charted
        ("searches", "boots", at(600), 5),
        ("searches", "jacket", at(300), 4),
        ("searches", "socks", at(600), 9),
        ("orders", "0", at(540), 20),
        ("orders", "0", at(600.000001), 12),
        ("countries", "se", at(600), 6),
        ("countries", "us", at(480), 8),
        ("countries", "zz", at(600), 1),
        ("os", "Linux", at(600), 1),
        ("os", "Windows", at(600), 15),
        ("os", "iOS", at(420), 30),
        ("browsers", "Firefox", at(600), 2),
        ("browsers", "Chrome", at(600), 1),
    ]
    return make_df(spark, rows, SCHEMAS["stored_counters"])


def collect_rows_at_poll(history_df, *columns):
    return collect_sorted_rows(
        history_df.filter(F.col("as_of") == moment(AS_OF)).select(*columns)
    )


def test_stacked_charts_zero_stale_counters_and_omit_expired_ones(counters):
    columns = ["counter_key", "hits", "stack_top", "stack_total"]
    codes_df = panels.stacked_chart(counters, metrics.REQUESTS, metrics.CHARTED_CODES)
    assert collect_rows_at_poll(codes_df, *columns) == [
        ("200", 40, 42, 42),
        ("403", 2, 2, 42),
        ("404", 0, 0, 42),
    ]
    keywords_df = panels.stacked_chart(
        counters, metrics.SEARCHES, metrics.CHARTED_KEYWORDS
    )
    assert collect_rows_at_poll(keywords_df, *columns) == [
        ("boots", 5, 5, 5),
        ("jacket", 0, 5, 5),
    ]


def test_orders_line_chart_omits_stale_points(counters):
    chart_df = panels.orders_line_chart(counters).select("as_of", "hits")
    assert collect_sorted_rows(chart_df) == [(at(541), 20), (AS_OF, 12)]


def test_orders_line_chart_can_zero_fill_empty_minutes(counters):
    points = collect_sorted_rows(
        panels.orders_line_chart(counters, fill_empty=True).select("as_of", "hits")
    )
    assert points == [
        (at(541), 20),
        (AS_OF, 12),
        *[(at(601 + 60 * n), 0) for n in range(1, 60)],
    ]


def test_latest_order_counts_are_sorted_newest_first(counters):
    for as_of, limit, expected in [
        (AS_OF, 1, [12]),
        (AS_OF, 5, [12, 20]),
        (at(599), 1, [20]),
    ]:
        latest_rows = panels.latest_order_counts(counters, as_of, limit).collect()
        assert [row.hits for row in latest_rows] == expected


def test_pie_chart_percentages_use_only_fresh_counters(counters):
    def collect_percentages(metric):
        return collect_rows_at_poll(
            panels.pie_chart(counters, metric, AS_OF), "counter_key", "pct"
        )

    assert collect_percentages(metrics.OS) == [("Linux", 6.3), ("Windows", 93.8)]
    assert collect_percentages(metrics.BROWSERS) == [
        ("Chrome", 33.3),
        ("Firefox", 66.7),
    ]


def test_map_has_bubbles_for_fresh_regions_and_status_for_all(spark, counters):
    region_rows = [(code, code.upper(), None) for code in ("se", "us", "fi")]
    regions_df = make_df(spark, region_rows, SCHEMAS["map_regions"])
    assert collect_rows_at_poll(
        panels.map_bubbles(counters, regions_df, AS_OF), "map_label", "hits"
    ) == [("SE", 6)]
    layer_df = panels.map_base_layer(counters, regions_df, AS_OF).select(
        "map_label", "hits", "status"
    )
    assert collect_sorted_rows(layer_df) == [
        ("FI", None, "none"),
        ("SE", 6, "fresh"),
        ("US", 8, "stale"),
    ]


@pytest.mark.parametrize(("every", "max_age"), [(60, 60), (20, 70), (300, 60)])
def test_replay_fresh_polls_matches_full_replay_without_stale_rows(
    counters, every, max_age
):
    expected_df = snapshots.drop_stale(snapshots.replay_polls(counters, every), max_age)
    assert collect_sorted_rows(
        snapshots.replay_fresh_polls(counters, every, max_age)
    ) == collect_sorted_rows(expected_df)


def test_feeds_are_written_as_json_and_cleared_on_expiry(counters, tmp_path):
    def read_feed_records(feed):
        files = (tmp_path / f"feed={feed}").glob("*.json")
        return [
            json.loads(line) for file in files for line in file.read_text().splitlines()
        ]

    (tmp_path / "notes.txt").write_text("not ours")
    serving.write_feeds(counters, AS_OF, str(tmp_path))
    assert read_feed_records("order_data") == [
        {"key": "0", "timestamp": "2024-01-01T12:10:00.000001Z", "count": 12}
    ]
    counts_by_code = {
        record["key"]: record["count"]
        for record in read_feed_records("requests_count_data")
    }
    assert counts_by_code == {"200": 40, "302": 7, "403": 2, "404": 3}

    serving.write_feeds(counters, at(4230), str(tmp_path))
    refreshed_df = serving.read_feeds(counters.sparkSession, str(tmp_path))
    assert collect_sorted_rows(refreshed_df) == [
        ("requests_count_data", "200", at(660), 99)
    ]
    assert read_feed_records("order_data") == []
    assert (tmp_path / "notes.txt").exists()
