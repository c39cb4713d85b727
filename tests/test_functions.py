"""Test the timestamp, arithmetic and endpoint column expressions."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from loglens.functions import endpoints, times
from loglens.functions.arithmetic import percentage
from loglens.operators.enrich import with_query_param
from tests.support import make_df


def evaluate(spark, schema, cases, expression):
    df = make_df(spark, [(case,) for case in cases], schema)
    return dict(df.select("*", expression).collect())


def test_floor_time_ignores_session_timezone_and_supports_pre_epoch_times(spark):
    cases = {
        datetime(2021, 3, 14, 2, 30): datetime(2021, 3, 14, 2),
        datetime(2021, 11, 7, 1, 59, 59, 999_999): datetime(2021, 11, 7, 1),
        datetime(1969, 12, 31, 23, 59, 59, 999_999): datetime(1969, 12, 31, 23),
        datetime(1582, 10, 10, 5, 5): datetime(1582, 10, 10, 5),
        None: None,
    }
    assert (
        evaluate(spark, "t timestamp_ntz", cases, times.floor_time("t", times.HOUR))
        == cases
    )
    round_trip = times.from_instant(times.to_instant("t"))
    assert evaluate(spark, "t timestamp_ntz", cases, round_trip) == {
        t: t for t in cases
    }


def test_timezone_aware_datetime_is_converted_to_utc(spark):
    berlin_time = datetime(2024, 1, 1, 13, tzinfo=timezone(timedelta(hours=1)))
    assert spark.range(1).select(times.moment(berlin_time)).first()[0] == datetime(
        2024, 1, 1, 12
    )


def test_to_local_time_requires_valid_timezone_name(spark):
    cases = {
        "UTC": datetime(2021, 10, 31, 0, 30),
        "Europe/Berlin": datetime(2021, 10, 31, 2, 30),
        "Asia/Kathmandu": datetime(2021, 10, 31, 6, 15),
        **dict.fromkeys(
            ["europe/berlin", "CET", "+01:00", "A/B", "SystemV/EST5", "/", "", None]
        ),
    }
    local_time = times.to_local_time(
        times.moment(datetime(2021, 10, 31, 0, 30)), F.col("zone")
    )
    assert evaluate(spark, "zone string", cases, local_time) == cases


def test_percentage_rounds_half_up(spark):
    cases = {
        (1, 16): 6.3,
        (15, 16): 93.8,
        (2, 3): 66.7,
        (23, 2000): 1.2,
        (2**59 - 1, 2**63 - 1): 6.2,
        (0, 5): 0.0,
        (0, 0): None,
    }
    df = make_df(spark, cases, "part bigint, total bigint")
    rows = df.select("*", percentage(F.col("part"), F.col("total"))).collect()
    assert {(part, total): pct for part, total, pct in rows} == cases


def test_keyword_is_extracted_between_first_two_equals_signs(spark):
    cases = {
        "/store/search?name=boots": "boots",
        "/store/search?name=boots&page=2": "boots&page",
        "/v2/store/search?name=Red%20Hat": "Red%20Hat",
        "/store/search?name=": None,
        "/store/search?page=2&name=boots": None,
        None: None,
    }
    assert evaluate(spark, "endpoint string", cases, endpoints.keyword()) == cases


def test_query_param_uses_first_value(spark):
    cases = {
        "/p?itemId=7&itemId=8": "7",
        "/p?a=1&itemId=7=8#x": "7=8",
        "/p?xitemId=7": None,
        "/p?itemId=&itemId=8": None,
        "/p?itemid=7": None,
        None: None,
    }
    logs_df = make_df(spark, [(case,) for case in cases], "endpoint string")
    assert dict(with_query_param(logs_df, "itemId").collect()) == cases


def test_search_terms_are_url_decoded_once_unless_malformed(spark):
    cases = {
        "Red%20Cap": "red cap",
        "+red++cap+": "red cap",
        "gr%c3%BCN": "grün",
        "a%2Bb": "a+b",
        "%2541": "%41",
        "50%+A%20b": "50% a%20b",
        "%FF%20": "%ff%20",
        "%EF%BF%BD%21": "�!",
        "%09a": "\ta",
        "ΟΔΟΣ+İ": "ΟΔΟΣ İ".lower(),
    }
    assert (
        evaluate(
            spark, "name string", cases, endpoints.normalize_search_term(F.col("name"))
        )
        == cases
    )
