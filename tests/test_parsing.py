"""Tests for parsing and rendering log lines. All lines, including malformed ones, are synthetic."""

from __future__ import annotations

import gzip
import re
from datetime import datetime, timedelta

from hypothesis import given, settings
from hypothesis import strategies as st

from loglens.operators import parsing
from loglens.sources.datasets import SCHEMAS
from loglens.sources.log_files import read_log_files
from tests.support import make_df, collect_sorted_rows

LINE = (
    "se 10.0.0.1 - - [10/Oct/2020:13:55:36 +0200] "
    '"GET /store/search?name=boots HTTP/1.1" 200 5012 "UA"'
)
REQUEST = "GET /store/search?name=boots HTTP/1.1"
REFERENCE_LOG_PATTERN = re.compile(
    r'(\S+) (\S+) (\S+) (\S+) \[([^\]]*)\] "(\S+)(?: (\S+))?(?: (\S+))?" ([0-9]{3}|-) ([0-9]+|-)'
    r'(?: "?([^"]*)"?(?: "[^"]*")?)?\s?',
    re.ASCII,
)
HYPOTHESIS_SETTINGS = settings(
    max_examples=8, deadline=None, database=None, derandomize=True
)


def parse(spark, lines):
    numbered_df = make_df(spark, enumerate(lines), "number int, raw_line string")
    return sorted(parsing.parse_lines(numbered_df).collect())


def test_parses_line_into_typed_record(spark):
    (record,) = parse(spark, [LINE])
    assert record.asDict() == {
        "number": 0,
        "raw_line": LINE,
        "country_code": "se",
        "host": "10.0.0.1",
        "client_id": "-",
        "auth_user": "-",
        "local_time": datetime(2020, 10, 10, 13, 55, 36),
        "event_time": datetime(2020, 10, 10, 11, 55, 36),
        "http_method": "GET",
        "endpoint": "/store/search?name=boots",
        "protocol": "HTTP/1.1",
        "response_code": 200,
        "content_size": 5012,
        "user_agent": "UA",
        "parse_error": None,
    }


def test_parses_valid_edge_cases(spark):
    cases = [
        (" 5012 ", " - ", {"content_size": 0}),
        (" 5012 ", f" {2**63 - 1} ", {"content_size": 2**63 - 1}),
        (" 200 ", " 007 ", {"response_code": 7}),
        (REQUEST, "-", {"http_method": "-", "endpoint": None, "protocol": None}),
        (REQUEST, "GET /index.html", {"endpoint": "/index.html", "protocol": None}),
        (REQUEST, "GET /$1\\ HTTP/2", {"endpoint": "/$1\\"}),
        (' "UA"', "", {"user_agent": ""}),
        ('"UA"', "U A", {"user_agent": "U A"}),
        ('"UA"', '"UA" "203.0.113.9"', {"user_agent": "UA"}),
        ('"UA"', '"UA"\r', {"user_agent": "UA"}),
        ('"UA"', f'"{"x " * 200_000}"', {"user_agent": "x " * 200_000}),
        ("+0200", "-0030", {"event_time": datetime(2020, 10, 10, 14, 25, 36)}),
        ("+0200", "+1800", {"event_time": datetime(2020, 10, 9, 19, 55, 36)}),
        (
            "10/Oct/2020",
            "29/Feb/2020",
            {"local_time": datetime(2020, 2, 29, 13, 55, 36)},
        ),
        (
            "10/Oct/2020:13",
            "14/Mar/2021:02",
            {"local_time": datetime(2021, 3, 14, 2, 55, 36)},
        ),
    ]
    records = parse(spark, [LINE.replace(old, new) for old, new, _ in cases])
    for record, (_, _, expected) in zip(records, cases, strict=True):
        assert record.parse_error is None
        assert {name: record[name] for name in expected} == expected


def test_invalid_lines_report_first_applicable_error(spark):
    cases = {
        None: "no_match",
        "": "no_match",
        LINE[3:]: "no_match",
        LINE + "\r\n": "no_match",
        LINE + ' "b" "c"': "no_match",
        LINE.replace(REQUEST, "GET /a b HTTP/1.1"): "no_match",
        LINE.replace(" 200 ", " ٢٠٠ "): "no_match",
        LINE.replace("Oct", "Okt"): "bad_time",
        LINE.replace("Oct", "oct").replace(" 200 ", " - "): "bad_time",
        LINE.replace("10/Oct", "31/Nov"): "bad_time",
        LINE.replace("13:55:36", "24:00:00"): "bad_time",
        LINE.replace("13:55:36", "23:59:60"): "bad_time",
        LINE.replace("+0200", "+1801"): "bad_time",
        LINE.replace(" +0200", ""): "bad_time",
        LINE.replace("200 5012", f"- {2**63}"): "bad_status",
        LINE.replace("5012", str(2**63)): "bad_size",
    }
    assert {row.raw_line: row.parse_error for row in parse(spark, cases)} == cases


@st.composite
def damaged_lines(draw):
    line = LINE
    for _ in range(draw(st.integers(1, 2))):
        start = draw(st.integers(0, len(line)))
        replacement = draw(st.text(' "[]-\t\n\x0b\x85$\\a1é', max_size=2))
        line = line[:start] + replacement + line[start + draw(st.integers(0, 3)) :]
    return line


@HYPOTHESIS_SETTINGS
@given(lines=st.lists(damaged_lines(), min_size=80, max_size=120))
def test_parsed_fields_match_reference_regex(spark, lines):
    for line, record in zip(lines, parse(spark, lines), strict=True):
        match = REFERENCE_LOG_PATTERN.fullmatch(line)
        assert (match is None) == (record.parse_error == "no_match")
        if match:
            assert match.group(1, 2, 3, 4) == record[2:6]
            assert match.group(6, 7, 8) == (
                record.http_method,
                record.endpoint,
                record.protocol,
            )
            assert (match.group(11) or "") == record.user_agent


@HYPOTHESIS_SETTINGS
@given(
    moments=st.lists(
        st.tuples(
            st.datetimes(datetime(2, 1, 1), datetime(9998, 1, 1)),
            st.integers(-1080, 1080),
        ),
        min_size=40,
    )
)
def test_render_and_parse_round_trip(spark, moments):
    requests = [
        (
            0,
            "fi",
            "h",
            "c",
            "u",
            time,
            offset,
            "GET",
            "/é",
            "HTTP/2",
            200,
            7,
            "a b",
            time,
        )
        for time, offset in moments
    ]
    lines_df = parsing.render_log_lines(
        make_df(spark, requests, SCHEMAS["web_requests"])
    )
    parsed_df = parsing.valid_logs(parsing.parse_lines(lines_df.toDF("raw_line"))).drop(
        "raw_line"
    )
    assert collect_sorted_rows(parsed_df) == sorted(
        ("fi", "h", "c", "u", utc + timedelta(minutes=offset), utc, *requests[0][7:13])
        for time, offset in moments
        for utc in [time.replace(microsecond=0)]
    )


@HYPOTHESIS_SETTINGS
@given(payloads=st.lists(st.binary(max_size=8), min_size=100))
def test_invalid_utf8_follows_unicode_replacement_rules(spark, payloads):
    messages_df = make_df(
        spark, [(None, data) for data in payloads], "msg_key binary, payload binary"
    )
    for row in parsing.message_values(messages_df).collect():
        assert row.raw_line == bytes(row.payload).decode(errors="replace")


def test_log_files_are_read_line_by_line(spark, tmp_path):
    (tmp_path / "web1").mkdir()
    (tmp_path / "web1" / "a b+%.log").write_bytes(b"one\r\n\ntw\ro\n\xff\n")
    (tmp_path / "b.log.gz").write_bytes(gzip.compress(b"three"))
    assert collect_sorted_rows(read_log_files(spark, str(tmp_path))) == [
        ("a b+%.log", ""),
        ("a b+%.log", "one\r"),
        ("a b+%.log", "tw\ro"),
        ("a b+%.log", "�"),
        ("b.log.gz", "three"),
    ]
