"""Compare approximate job results with exact results from DuckDB."""

from __future__ import annotations

from bisect import bisect_left, bisect_right

import pytest

from loglens.plans import estimates, streams
from loglens.plans.shared_sql import KEYWORD, PATH
from tests.support import run_duckdb_query


@pytest.fixture(params=["large", "awkward"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_close_counts(result_df, exact_rows):
    estimated = {row[:-1]: row[-1] for row in result_df.collect()}
    exact = {row[:-1]: row[-1] for row in exact_rows}
    assert estimated.keys() == exact.keys()
    for group, count in exact.items():
        assert abs(estimated[group] - count) <= max(2, 0.05 * count)


def assert_percentiles(row, sorted_values):
    assert row.p50 <= row.p95 <= row.p99
    for quantile, estimate in ((0.5, row.p50), (0.95, row.p95), (0.99, row.p99)):
        assert estimate in sorted_values
        assert (
            bisect_left(sorted_values, estimate)
            <= (quantile + 0.002) * len(sorted_values) + 1
        )
        assert (
            bisect_right(sorted_values, estimate)
            >= (quantile - 0.002) * len(sorted_values) - 1
        )


def test_approx_visitor_rollup_is_within_tolerance(spark, data_dir):
    exact_sql = """
        SELECT grain, period_start, country_code, count(DISTINCT host)
        FROM (
            SELECT *, unnest(['hour', 'day', 'all']) AS grain, unnest([
                date_trunc('hour', event_time), date_trunc('day', event_time),
                TIMESTAMP '1970-01-01']) AS period_start
            FROM web_requests WHERE country_code IS NOT NULL
        ) GROUP BY ALL
    """
    result_df = estimates.approx_visitor_rollup(spark, data_dir)
    assert_close_counts(result_df, run_duckdb_query(data_dir, exact_sql).fetchall())


def test_approx_active_visitors_are_within_tolerance(spark, data_dir):
    exact_sql = """
        SELECT begun, begun + INTERVAL 1 HOUR, count(DISTINCT host)
        FROM (
            SELECT host, time_bucket(INTERVAL 5 MINUTE, event_time)
                - to_minutes(5 * unnest(range(12))) AS begun
            FROM web_requests
        ) GROUP BY ALL
    """
    result_df = streams.stream_approx_active_visitors(spark, data_dir)
    assert_close_counts(result_df, run_duckdb_query(data_dir, exact_sql).fetchall())


def test_keyword_estimates_never_undercount_and_stay_within_error_bound(
    spark, data_dir
):
    exact_sql = f"""
        SELECT event_time::DATE, histogram(keyword)
        FROM (SELECT *, {KEYWORD} AS keyword FROM web_requests) WHERE keyword IS NOT NULL GROUP BY 1
    """
    exact = dict(run_duckdb_query(data_dir, exact_sql).fetchall())
    watch_list = run_duckdb_query(
        data_dir, "SELECT counter_key FROM watch_list WHERE metric = 'searches'"
    )
    keywords = [keyword for (keyword,) in watch_list.fetchall()]
    rows = estimates.approx_keyword_frequencies(spark, data_dir).collect()
    assert sorted(row[:2] for row in rows) == sorted(
        (d, k) for d in exact for k in keywords
    )
    for row in rows:
        assert row.day_searches == sum(exact[row.day].values())
        assert (
            0
            <= row.hits - exact[row.day].get(row.keyword, 0)
            <= 0.001 * row.day_searches
        )


def test_size_percentiles(spark, data_dir):
    exact_sql = f"""
        SELECT event_time::DATE, {PATH}, list(content_size ORDER BY content_size) FROM web_requests
        WHERE endpoint IS NOT NULL AND content_size IS NOT NULL GROUP BY ALL
    """
    exact = {
        row[:2]: row[2] for row in run_duckdb_query(data_dir, exact_sql).fetchall()
    }
    rows = estimates.approx_size_percentiles(spark, data_dir).collect()
    assert len(rows) == len(exact)
    for row in rows:
        sizes = exact[row[:2]]
        assert (row.responses, row.max_size) == (len(sizes), sizes[-1])
        assert_percentiles(row, sizes)


def test_lag_percentiles(spark, data_dir):
    exact_sql = """
        SELECT date_trunc('hour', event_time),
            list_sort(list(epoch_us(arrived_at) - epoch_us(event_time)))
        FROM web_requests GROUP BY ALL
    """
    exact = dict(run_duckdb_query(data_dir, exact_sql).fetchall())
    rows = estimates.approx_lag_percentiles(spark, data_dir).collect()
    assert len(rows) == len(exact)
    for row in rows:
        lags = exact[row.hour_start]
        assert (row.requests, row.over_two_minutes) == (
            len(lags),
            sum(n > 120e6 for n in lags),
        )
        assert_percentiles(row, lags)
