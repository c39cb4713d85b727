"""Test models for agreement with reference SQL, holdout accuracy and data leakage."""

from __future__ import annotations

import json
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from loglens.models import forecast, propensity, recommendations, robots, segments
from loglens.models.holdout import last_day_start
from loglens.operators import parsing, templates
from loglens.plans import ingest, ingest_sql, predictions
from loglens.plans.shared_sql import DEDUPLICATED_REQUESTS, sessions
from loglens.sources.datasets import SCHEMAS, read_requests, read_table
from tests import examples
from tests.event_log import logged_work
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    make_df,
    run_duckdb_query,
)

LAST_DAY = "(SELECT max(event_time)::DATE FROM web_requests)"


@pytest.fixture(params=["large", "awkward"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def read_report(output_dir):
    return json.loads((output_dir / "report.json").read_text())


def area_under_roc(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].mean() - (positives + 1) / 2) / negatives


def test_forecast(spark, data_dir, large, tmp_path):
    result_df = predictions.forecast_country_traffic(spark, data_dir, str(tmp_path))
    expected_sql = f"""
        WITH grid AS (
            SELECT DISTINCT {LAST_DAY} + to_hours(unnest(range(24))) AS hour_start, country_code
            FROM web_requests WHERE event_time < {LAST_DAY} AND country_code IS NOT NULL
        )
        SELECT hour_start, country_code, count(DISTINCT request_id) AS actual
        FROM grid LEFT JOIN (
            SELECT *, date_trunc('hour', event_time) AS hour_start FROM web_requests
        ) USING (hour_start, country_code) GROUP BY ALL
    """
    assert assert_matches_sql(result_df.drop("forecast"), data_dir, expected_sql) > 0
    pdf = result_df.toPandas()
    report = read_report(tmp_path)
    assert np.isfinite(pdf.forecast).all() and (pdf.forecast >= 0).all()
    forecast_error = ((pdf.forecast - pdf.actual) ** 2).sum()
    assert report["forecast_squared_error"] == pytest.approx(forecast_error)
    if data_dir == large:
        hourly_mean_sql = f"""
            SELECT country_code, count(*) / 72 FROM {DEDUPLICATED_REQUESTS}
            WHERE event_time < {LAST_DAY} GROUP BY 1
        """
        baseline = pdf.country_code.map(
            dict(run_duckdb_query(large, hourly_mean_sql).fetchall())
        )
        baseline_error = ((baseline - pdf.actual) ** 2).sum()
        assert report["baseline_squared_error"] == pytest.approx(baseline_error)
        assert forecast_error < 0.4 * baseline_error


def test_propensity(spark, data_dir, large, tmp_path):
    result_df = predictions.checkout_propensity(spark, data_dir, str(tmp_path))
    expected_sql = f"""
        SELECT host, min(event_time) AS session_start, bool_or(is_checkout) AS checked_out
        FROM {sessions(DEDUPLICATED_REQUESTS)} GROUP BY host, session
        HAVING session_start >= {LAST_DAY}
            AND list(is_checkout ORDER BY turn)[:3] = [false, false, false]
    """
    assert_matches_sql(result_df.drop("score"), data_dir, expected_sql)
    pdf = result_df.toPandas()
    assert pdf.score.between(0, 1).all()
    if data_dir == large:
        auc = area_under_roc(pdf.score, pdf.checked_out)
        assert auc > 0.68
        assert read_report(tmp_path)["area_under_roc"] == pytest.approx(auc, abs=0.005)


def test_robot_scores(spark, data_dir, large, tmp_path):
    result_df = predictions.robot_host_scores(spark, data_dir, str(tmp_path))
    expected_sql = f"""
        SELECT host, count(*) AS requests, host[-1] IN ('0', '1', '2') AS held_out
        FROM {DEDUPLICATED_REQUESTS} GROUP BY host
    """
    assert assert_matches_sql(result_df.drop("score"), data_dir, expected_sql) > 0
    pdf = result_df.toPandas()
    assert pdf.score.between(0, 1).all()
    if data_dir == large:
        holdout_pdf = pdf[pdf.held_out].merge(
            run_duckdb_query(large, "FROM host_labels").df().dropna()
        )
        auc = area_under_roc(holdout_pdf.score, holdout_pdf.is_robot.astype(bool))
        assert auc > 0.88
        assert read_report(tmp_path)["area_under_roc"] == pytest.approx(auc, abs=0.005)


def test_segments(spark, data_dir, tmp_path):
    result_df = predictions.visitor_segments(spark, data_dir, str(tmp_path))
    expected_sql = f"""
        SELECT host, avg(is_search::INT) AS search_share, avg(is_view::INT) AS view_share,
            avg(is_login::INT) AS login_share, avg(is_checkout::INT) AS checkout_share
        FROM {DEDUPLICATED_REQUESTS} GROUP BY host
    """
    assert assert_matches_sql(result_df.drop("segment"), data_dir, expected_sql) > 0
    pdf = result_df.toPandas()
    share_cols = list(segments.SHARE_COLUMNS)
    points = pdf[share_cols].to_numpy()
    centroids = pdf.groupby("segment")[share_cols].mean()
    assert list(centroids.index) == list(range(6))
    sq_distances = ((points[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assigned_sq_distances = sq_distances[np.arange(len(pdf)), pdf.segment]
    assert (assigned_sq_distances <= sq_distances.min(axis=1)).mean() >= 0.97
    assert (
        assigned_sq_distances.sum() <= 0.4 * ((points - points.mean(axis=0)) ** 2).sum()
    )
    profiles = pd.read_parquet(tmp_path / "dataset=segments").sort_values("segment")
    assert list(profiles.hosts) == list(pdf.groupby("segment").size())
    assert profiles[share_cols].to_numpy() == pytest.approx(centroids.to_numpy())


def test_each_distinct_feature_vector_gets_own_segment_when_fewer_than_k(spark):
    rows = [(1, "a", None), (2, "b", "/index.html"), (3, "c", "/auth/login")]
    logs_df = make_df(spark, rows, "request_id bigint, host string, endpoint string")
    segment_by_host = dict(
        segments.segment_hosts(logs_df).select("host", "segment").collect()
    )
    assert segment_by_host == {"a": 0, "b": 0, "c": 1}


def test_recommendations(spark, data_dir, large, tmp_path):
    purchases_sql = f"""
        SELECT user_id, item_id, min(event_time) < {LAST_DAY} FROM {DEDUPLICATED_REQUESTS}
        WHERE is_checkout AND user_id IS NOT NULL AND item_id IS NOT NULL GROUP BY ALL
    """
    train_items = defaultdict(set)
    test_items = defaultdict(set)
    recs_by_user = defaultdict(dict)
    for user, item, is_train in run_duckdb_query(data_dir, purchases_sql).fetchall():
        (train_items if is_train else test_items)[user].add(item)
    for row in predictions.item_recommendations(
        spark, data_dir, str(tmp_path)
    ).collect():
        recs_by_user[row.user_id][row.position] = row.item_id
    buyer_counts = Counter(item for items in train_items.values() for item in items)
    best_selling = sorted(buyer_counts, key=lambda item: (-buyer_counts[item], item))

    assert recs_by_user.keys() == {
        user for user, items in train_items.items() if len(items) < len(buyer_counts)
    }
    model_hits = baseline_hits = 0
    for user, recs in recs_by_user.items():
        candidates = [item for item in best_selling if item not in train_items[user]]
        assert sorted(recs) == list(range(1, min(10, len(candidates)) + 1))
        assert len(set(recs.values()) & set(candidates)) == len(recs)
        model_hits += not test_items.get(user, set()).isdisjoint(recs.values())
        baseline_hits += not test_items.get(user, set()).isdisjoint(candidates[:10])
    if data_dir == large:
        num_test_users = len(test_items.keys() & train_items.keys())
        assert model_hits > 1.3 * baseline_hits
        assert read_report(tmp_path) == pytest.approx(
            {
                "test_users": num_test_users,
                "model_hit_rate": model_hits / num_test_users,
                "baseline_hit_rate": baseline_hits / num_test_users,
            }
        )


def test_recommendations_use_all_large_account_purchases_without_pairwise_join(
    spark, tmp_path
):
    # The first and last of the 5,000 items co-occur only in the large account's purchases.
    basket = [f"z{i:04}" for i in range(5000)]
    purchases = [("account", item) for item in basket] + [
        ("fan", item) for item in basket[:-1]
    ]
    purchases += [(f"other{i}", item) for i in range(5) for item in ("a", "b")]
    rows = [
        examples.make_request(0, examples.order(item, user)) for user, item in purchases
    ]
    logs_df = make_df(
        spark, [*rows, examples.make_request(86_400)], SCHEMAS["web_requests"]
    )
    with logged_work(spark, tmp_path) as stats:
        result = recommendations.recommend_for_last_day(
            logs_df, count=1, tastes=3, steps=2
        )
    assert result.predictions.where("user_id = 'fan'").first().item_id == basket[-1]
    assert max(stats.metrics.values()) <= 4 * len(purchases)


def test_holdout_day_does_not_leak_into_training(spark, recorded):
    logs_df = read_requests(spark, recorded)
    is_holdout_afternoon = (F.col("event_time") >= last_day_start(logs_df)) & (
        F.hour("event_time") >= 12
    )
    truncated_df = logs_df.where(~is_holdout_afternoon)

    def predict_full_and_truncated(model):
        return [model(df).predictions for df in (logs_df, truncated_df)]

    assert_same_rows(
        *[
            df.drop("actual").collect()
            for df in predict_full_and_truncated(forecast.forecast_last_day)
        ]
    )
    assert_same_rows(
        *[
            df.collect()
            for df in predict_full_and_truncated(recommendations.recommend_for_last_day)
        ]
    )
    full_scores_df, morning_scores_df = [
        df.drop("checked_out")
        for df in predict_full_and_truncated(propensity.score_sessions)
    ]
    matched_scores_df = full_scores_df.join(
        morning_scores_df, ["host", "session_start"], "left_semi"
    )
    assert morning_scores_df.count() > 50
    assert_same_rows(matched_scores_df.collect(), morning_scores_df.collect())


def test_holdout_labels_do_not_affect_robot_scores(spark, recorded):
    logs_df = read_requests(spark, recorded)
    labels_df = read_table(spark, recorded, "host_labels")
    is_holdout = F.col("host").endswith("1")
    flipped_df = labels_df.withColumn("is_robot", F.col("is_robot") != is_holdout)
    results = [
        robots.score_hosts(logs_df, df, is_holdout) for df in (labels_df, flipped_df)
    ]
    assert_same_rows(*[result.predictions.collect() for result in results])


def test_templates_preserve_common_tokens(spark):
    # These malformed lines are synthetic test data.
    request = (
        '[28/Oct/2021:09:15:02 +0200] "GET /p?itemId={0} HTTP/1.1" 200 {0} "Agent {0}"'
    )
    lines = [
        *[f"worker {n}: upstream timed out after {n * 7} ms" for n in range(30)],
        *[f"10.0.0.{n} - - {request.format(n)}" for n in range(20)],
        *["", "", None, "\t?", "2001:db8::1 - - [28/oct/2021:09:15:02 -0500]"],
    ]
    rows = [(line_id, "a.log", text) for line_id, text in enumerate(lines)]
    archive_df = make_df(spark, rows, SCHEMAS["archive_lines"])
    templates_df = templates.learn_templates(
        parsing.invalid_logs(parsing.parse_lines(archive_df))
    )
    assert {
        row.template: (row.lines, row.first_line_id) for row in templates_df.collect()
    } == {
        "worker <*>: upstream timed out after <*> ms": (30, 0),
        '<host> - - [<time>] "GET <url> <protocol>" <status> <*> "<text>"': (20, 30),
        "": (2, 50),
        "<null>": (1, 52),
        "\t?": (1, 53),
        "<host> - - [28/oct/2021:09:15:02 -0500]": (1, 54),
    }


def test_templates_flag_well_formed_fields_with_invalid_values(spark):
    # These invalid lines are synthetic test data.
    lines = [examples.line("31/Nov/2024:12:00:00 +0000"), examples.line(size="9" * 19)]
    archive_df = make_df(
        spark, [(0, "file", line) for line in lines], SCHEMAS["archive_lines"]
    )
    templates_df = templates.learn_templates(
        parsing.invalid_logs(parsing.parse_lines(archive_df))
    )
    template_by_error = dict(templates_df.select("parse_error", "template").collect())
    assert (
        "[<impossible_time>]" in template_by_error["bad_time"]
        and "<oversized>" not in template_by_error["bad_time"]
    )
    assert (
        "[<time>]" in template_by_error["bad_size"]
        and "<oversized>" in template_by_error["bad_size"]
    )


def test_templates_account_for_every_rejected_line(spark, data_dir, large):
    templates_pdf = ingest.rejected_line_templates(spark, data_dir).toPandas()
    rejected_pdf = run_duckdb_query(data_dir, ingest_sql.REJECTED_LOGS).df()
    lines_by_error = templates_pdf.groupby("parse_error").lines.sum()
    assert lines_by_error.to_dict() == rejected_pdf.parse_error.value_counts().to_dict()
    assert not templates_pdf.duplicated(["parse_error", "template"]).any()
    if data_dir == large:
        assert templates_pdf.lines.nlargest(30).sum() > 0.9 * len(rejected_pdf)
