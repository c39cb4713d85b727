"""Test each job's boundary conditions on small datasets against manually calculated results."""

from __future__ import annotations

from datetime import date

import pytest

from loglens.plans.catalog import all_jobs
from tests import awkward_data
from tests.examples import (
    CHECKOUT_ENDPOINT,
    line,
    make_message,
    order,
    make_request,
    search,
    view,
)
from tests.support import assert_same_rows, at

TICK, HOUR, DAY = 1e-6, 3600, 86400
TODAY = date(2024, 1, 1)
TOMORROW = date(2024, 1, 2)
AGENT_RULES = [
    (1, "browser", "A", "Ant"),
    (2, "browser", "B", "Bee"),
    (3, "os", "A", "Arch"),
]
REGIONS = [("se", "Sweden", "North")]


@pytest.fixture
def check(spark, tmp_path):
    def assert_job_output(job_name, expected, **datasets):
        data_dir = awkward_data.write_datasets(tmp_path, datasets)
        assert_same_rows(all_jobs()[job_name](spark, data_dir).collect(), expected)

    return assert_job_output


def test_traffic_cube(check):
    rows = [make_request(0, CHECKOUT_ENDPOINT, size=5)] * 2 + [
        make_request(1, country=None, size=None)
    ]
    totals = {"se": (1, 1, 1, 5), "-": (1, 1, 0, 0), None: (2, 1, 1, 5)}
    expected = [
        (TODAY, country, browser, os_name, *metrics)
        for country, metrics in totals.items()
        for browser in ("Ant", None)
        for os_name in ("Arch", None)
    ]
    check("traffic_cube", expected, web_requests=rows, agent_rules=AGENT_RULES)


def test_unique_visitors_by_country(check):
    rows = [make_request(0, host="a")] * 2 + [
        make_request(HOUR - TICK, host="Z"),
        make_request(HOUR, host="a"),
    ]
    rows += [make_request(0, host="a", country="SE"), make_request(0, country=None)]
    expected = [
        (at(0), "se", "Sweden", 2, 2, "Z", 1),
        (at(0), "SE", None, 1, 1, "a", 1),
        (at(HOUR), "se", "Sweden", 1, 1, "a", 1),
    ]
    check(
        "unique_visitors_by_country", expected, web_requests=rows, map_regions=REGIONS
    )


def test_path_health(check):
    rows = [
        make_request(0, "/a?x", code=code)
        for code in (399, 400, 499, 500, 599, 600, None)
    ]
    rows += [make_request(0, "/b#x", code=None, size=None), make_request(0, None)]
    expected = [(at(0), "/a", 7, 2, 2, 4 / 6, 7), (at(0), "/b", 1, 0, 0, None, 0)]
    check("path_health", expected, web_requests=rows)


def test_error_incidents(check):
    # The windows contain 5, 5, 6, 4 and 5 requests, with exactly one error in each.
    rows = []
    for window, request_count in enumerate([5, 5, 6, 4, 5]):
        rows += [make_request(300 * window, CHECKOUT_ENDPOINT, code=500)]
        rows += [
            make_request(300 * window + 300 - TICK, code=None)
            for _ in range(request_count - 1)
        ]
    expected = [(at(0), at(600), 10, 2, 1, 2), (at(1200), at(1500), 5, 1, 1, 1)]
    check("error_incidents", expected, web_requests=rows)


def test_login_failure_bursts(check):
    failure_times = {"in": [0, 1, 2, 3, 600, 601], "out": [0, 1, 2, 3, 600 + TICK]}
    rows = [
        make_request(time, "/auth/login?x", host, 401)
        for host in failure_times
        for time in failure_times[host]
    ]
    rows += [
        make_request(4, "/auth/login", "out", 404),
        make_request(5000, "/auth/login", "in", 403),
    ]
    check("login_failure_bursts", [("in", 7, 5, at(600))], web_requests=rows)


def test_returning_visitors(check):
    rows = [
        make_request(0, host="a"),
        make_request(2 * DAY, host="a"),
        make_request(DAY / 2 - TICK, host="b"),
    ]
    rows += [make_request(DAY / 2, host="c")]
    expected = [(TODAY, 0, 2, 2, 1.0), (TODAY, 1, 2, 0, 0.0), (TODAY, 2, 2, 1, 0.5)]
    expected += [(TOMORROW, 0, 1, 1, 1.0), (TOMORROW, 1, 1, 0, 0.0)]
    check("returning_visitors", expected, web_requests=rows)


def test_heavy_hitter_hosts(check):
    rows = (
        [make_request(0, host="a")] * 3994
        + [make_request(0, host="b")] * 5
        + [make_request(0, host="c")]
    )
    check("heavy_hitter_hosts", [("a", 3994), ("b", 5)], web_requests=rows)


def test_order_counts(check):
    rows = [make_request(-1), make_request(120, CHECKOUT_ENDPOINT.upper())]
    rows += [make_request(60 - TICK, CHECKOUT_ENDPOINT, code=500)] * 2
    expected = [(at(0), at(60), 2), (at(60), at(120), 0), (at(120), at(180), 0)]
    check("order_counts", expected, web_requests=rows)


def test_arrival_vs_event_counts(check):
    rows = [
        make_request(0, arrived=60 - TICK),
        make_request(0, arrived=60),
        make_request(0, arrived=-TICK),
    ]
    expected = [
        (at(-60), 200, 0, 1, 0, 1),
        (at(0), 200, 3, 1, 1, -2),
        (at(60), 200, 0, 1, 0, 1),
    ]
    check(
        "arrival_vs_event_counts",
        expected,
        web_requests=[*rows, make_request(0, code=None)],
    )


def test_visitor_sessions(check):
    rows = [
        make_request(0, search("x")),
        make_request(0, None),
        *[make_request(1800, order(), size=None)] * 2,
    ]
    expected = [
        ("h", at(0), at(1800), 3, 1, 1, "/store/search", CHECKOUT_ENDPOINT, 2),
        ("h", at(3600 + TICK), at(3600 + TICK), 1, 0, 0, None, None, 1),
    ]
    check(
        "visitor_sessions",
        expected,
        web_requests=[*rows, make_request(3600 + TICK, None)],
    )


def test_visitors_online(check):
    rows = [make_request(60 - TICK), make_request(120), make_request(240, host="b")]
    counts_by_minute = [(1, 0, 1), (0, 0, 1), (0, 1, 1), (0, 0, 0), (1, 1, 1)]
    expected = [
        (at(60 * minute), *counts) for minute, counts in enumerate(counts_by_minute)
    ]
    check("visitors_online", expected, web_requests=rows)


def test_search_to_checkout_funnel(check):
    visits = {
        "completes": [(0, search("x"), 200), (0, view("1"), 200), (1800, order(), 299)],
        "fails": [(0, search("x"), 200), (1, view("1"), 200), (2, order(), 300)],
        "pauses": [
            (0, search("x"), 200),
            (1, view("1"), 200),
            (1801 + TICK, order(), 200),
        ],
        "backwards": [(0, view("1"), 200), (0, search("x"), 200), (1, order(), 200)],
    }
    rows = [
        make_request(time, url, host, code)
        for host in visits
        for time, url, code in visits[host]
    ]
    expected = [(TODAY, "Ant", 5, 4, 3, 2, 1)]
    check(
        "search_to_checkout_funnel",
        expected,
        web_requests=rows,
        agent_rules=AGENT_RULES,
    )


def test_broken_links(check):
    rows = [
        make_request(0, "/a"),
        make_request(1800, "/x?q", code=404),
        make_request(3600 + TICK, "/x", code=404),
    ]
    expected = [("/a", "/x", 1, 1, at(1800)), (None, "/x", 1, 1, at(3600 + TICK))]
    check("broken_links", expected, web_requests=rows)


def test_path_transitions(check):
    events = [
        (0, "/a"),
        (1, None),
        (10, "/a?q"),
        (30, "/a"),
        (1830, "/b"),
        (3630 + TICK, "/c"),
    ]
    expected = [("/a", "/a", 2, 2 / 3, 15.0), ("/a", "/b", 1, 1 / 3, 1800.0)]
    check(
        "path_transitions",
        expected,
        web_requests=[make_request(*event) for event in events],
    )


def test_checkout_reach_probability(check):
    events = [
        (0, "/a"),
        (1, "/a"),
        (1801, CHECKOUT_ENDPOINT),
        (2000, "/b"),
        (3800 + TICK, CHECKOUT_ENDPOINT),
    ]
    expected = [("/a", 2, 1 - 0.5**10), ("/b", 1, 0.0)]
    check(
        "checkout_reach_probability",
        expected,
        web_requests=[make_request(*event) for event in events],
    )


def test_item_browse_rank(check):
    # Items a and b link to each other. Item c is a dangling node whose PageRank converges to 3 / 43.
    events = [(0, "a"), (1, "a"), (2, "b"), (1802, "a"), (3602 + TICK, "c")]
    dangling_rank = 3 / 43 + (1 / 3 - 3 / 43) * (0.85 / 3) ** 20
    expected = [
        ("a", (1 - dangling_rank) / 2),
        ("b", (1 - dangling_rank) / 2),
        ("c", dangling_rank),
    ]
    check(
        "item_browse_rank",
        expected,
        web_requests=[make_request(t, view(item)) for t, item in events],
    )


def test_item_conversion(check):
    rows = [
        make_request(0, order("7"), code=code) for code in (199, 200, 299, 300, None)
    ]
    rows += [make_request(0, view("7"))] * 2 + [make_request(0, order("07", user=""))]
    expected = [("7", 1, 5, 2, 1, 2.0), ("07", 0, 1, 1, 0, None)]
    check("item_conversion", expected, web_requests=rows)


def test_repeated_checkouts(check):
    events = [(0, 200), (0, 299), (60, None), (120 + TICK, 200)]
    rows = [make_request(time, order(), code=code) for time, code in events] + [
        make_request(0, order("2"))
    ]
    first_id, second_id, third_id = (row[0] for row in rows[:3])
    expected = [
        (second_id, "u", "1", first_id, 0.0, True),
        (third_id, "u", "1", second_id, 60.0, False),
    ]
    check("repeated_checkouts", expected, web_requests=rows)


def test_trending_keywords(check):
    terms_by_hour = {0: "ab", 1: "abbcZ", 3: "b"}
    rows = [
        make_request(HOUR * hour, search(term))
        for hour in terms_by_hour
        for term in terms_by_hour[hour]
    ]
    expected = [
        (at(0), 1, "a", 1, 0, 1),
        (at(0), 2, "b", 1, 0, 1),
        (at(3 * HOUR), 1, "b", 1, 0, 1),
    ]
    expected += [(at(HOUR), 1, "b", 2, 1, 1), (at(HOUR), 2, "Z", 1, 0, 1)]
    expected += [(at(HOUR), 3, "c", 1, 0, 1)]
    check("trending_keywords", expected, web_requests=rows)


def test_keyword_attribution(check):
    rows = [
        make_request(0, CHECKOUT_ENDPOINT),
        make_request(0, search("a")),
        make_request(0, search("b")),
    ]
    rows += [
        make_request(time, CHECKOUT_ENDPOINT) for time in (0, 1800, 1800 + TICK)
    ] + [make_request(1, search(""))]
    check(
        "keyword_attribution", [("a", 1, 0, 0), ("b", 1, 2, 1)], web_requests=rows * 2
    )


def test_correct_search_typos(check):
    counts = {
        "boots": 400,
        "obots": 20,
        "obotz": 1,
        "bo😀ts": 20,
        "bootsx": 1,
        "boot": 21,
    }
    counts |= {"cap": 20, "cat": 20, "ca": 1, "pac": 1}
    rows = [
        make_request(0, search(term))
        for term, count in counts.items()
        for _ in range(count)
    ]
    corrections = {"boot": ("boot", 21), "cat": ("cat", 20), "pac": ("pac", 1)}
    corrections |= dict.fromkeys(["cap", "ca"], ("cap", 21))
    expected = [
        (term, count, *corrections.get(term, ("boots", 442)))
        for term, count in counts.items()
    ]
    check("correct_search_typos", expected, web_requests=rows)


def test_shopper_profile_history(check):
    rows = [make_request(time, order()) for time in (0, 10, 20)]
    rows += [make_request(10, order(), country=None, agent="B", arrived=DAY)] * 2
    expected = [
        ("u", 1, "se", "Ant", "Arch", at(0), at(10), 2),
        ("u", 2, None, "Bee", "Other", at(10), at(20), 1),
        ("u", 3, "se", "Ant", "Arch", at(20), None, 1),
    ]
    check(
        "shopper_profile_history", expected, web_requests=rows, agent_rules=AGENT_RULES
    )


def test_counter_consistency_audit(check):
    rows = [
        (metric, "k", at(1), 3)
        for metric in ("requests", "countries", "browsers", "searches")
    ]
    rows += [
        ("os", "k", at(0), 9),
        ("os", "k", at(60 - TICK), 3),
        ("os", "k", at(60), 1),
    ]
    expected = [(at(0), 3, 3, 3, 3, 1, True), (at(60), 0, 0, 0, 1, 0, False)]
    check("counter_consistency_audit", expected, stored_counters=rows)


def test_counter_outages(check):
    timestamps = [
        at(time) for time in (0, 90, 180 + TICK, 3780 + TICK, 7380 + 2 * TICK)
    ]
    expected = [
        ("os", timestamps[1], timestamps[2], 90 + TICK, False),
        ("os", timestamps[2], timestamps[3], 3600.0, False),
        ("os", timestamps[3], timestamps[4], 3600 + TICK, True),
    ]
    check(
        "counter_outages",
        expected,
        stored_counters=[("os", str(t), t, 0) for t in timestamps],
    )


def test_counters_missed_by_polls(check):
    rows = [
        ("os", "k", at(time), hits)
        for hits, time in enumerate([0, 1, 1 + TICK, 61, 62])
    ]
    expected = [
        ("os", "k", at(0), 0, at(1), 1),
        ("os", "k", at(1 + TICK), 2, at(61), 3),
    ]
    check("counters_missed_by_polls", expected, stored_counters=rows)


def test_uncharted_keys(check):
    rows = [
        ("searches", "boots", at(0), 6),
        *[("searches", "Boots", at(n), 1) for n in (0, 5)],
    ]
    rows += [("countries", code, at(0), 0) for code in ("se", "SE")] + [
        ("os", "x", at(0), 1)
    ]
    rows += [("requests", code, at(0), 1) for code in ("200", "201")]
    expected = [
        ("searches", "Boots", 2, at(5), 0.25),
        ("countries", "SE", 0, at(0), None),
    ]
    expected += [("requests", "201", 1, at(0), 0.5)]
    check("uncharted_keys", expected, stored_counters=rows, map_regions=REGIONS)


def test_counter_spikes(check):
    # key -> (baseline start time, baseline hits, candidate hits). Ten baseline rows precede each candidate.
    cases = {"thrice": (TICK, 4, 12), "less": (1, 4, 11), "old": (0, 4, 99)}
    cases |= {"ten": (1, 0, 10), "nine": (1, 0, 9)}
    rows = [
        ("os", key, at(HOUR), candidate_hits)
        for key, (_, _, candidate_hits) in cases.items()
    ]
    rows += [
        ("os", key, at(start + n), hits)
        for key, (start, hits, _) in cases.items()
        for n in range(10)
    ]
    expected = [
        ("os", "thrice", at(HOUR), 12, 10, 4.0),
        ("os", "ten", at(HOUR), 10, 10, 0.0),
    ]
    check("counter_spikes", expected, stored_counters=rows)


def test_serve_live_panels(check):
    counters = [
        ("requests", "200", at(0), 5),
        ("requests", "500", at(0), 2),
        ("os", "a", at(0), 1),
    ]
    writes = [(1, "os", "b", at(0), 15, at(30)), (2, "os", "a", at(0), -1, at(0))]
    queries = [("requests", 60), ("requests", 60 + TICK), ("requests", HOUR)]
    queries += [("os", 30 - TICK), ("os", 30)]
    polls = [
        (poll_id, metric, at(time), None)
        for poll_id, (metric, time) in enumerate(queries)
    ]
    panel_rows = [
        (0, "500", 2, 2, None),
        (0, "200", 5, 7, None),
        (1, "500", 0, 0, None),
    ]
    panel_rows += [
        (1, "200", 0, 0, None),
        (3, "a", 1, None, 100.0),
        (4, "a", 1, None, 6.3),
    ]
    panel_rows += [(4, "b", 15, None, 93.8)]
    expected = [
        (poll_id, queries[poll_id][0], key, at(0), *values)
        for poll_id, key, *values in panel_rows
    ]
    tables = {
        "stored_counters": counters,
        "counter_writes": writes,
        "dashboard_polls": polls,
    }
    check("serve_live_panels", expected, **tables)


def test_round_trip_audit(check):
    rows = [
        make_request(0.9, agent=None),
        make_request(0, size=None),
        make_request(0, code=None),
    ]
    outcomes = [("same", None), ("changed", "content_size"), ("bad_status", None)]
    expected = [(row[0], *outcome) for row, outcome in zip(rows, outcomes)]
    check("round_trip_audit", expected, web_requests=rows)


def test_ingest_quality_report(check):
    # The malformed log lines are synthetic.
    payloads = [
        line(size=str(2**63 - 1)),
        line(size=str(2**63)),
        line(code="-"),
        None,
        b"\xff",
    ]
    payloads += [line("31/Nov/2024:12:00:00 +0000", code="-")]
    rows = [
        make_message(offset, HOUR - TICK, payload)
        for offset, payload in enumerate(payloads)
    ]
    expected = [(at(0), 7, 1, 1, 1, 2, 2, 1, 1, 1)]
    check("ingest_quality_report", expected, log_messages=rows + rows[:1])


def test_sender_retry_audit(check):
    rows = [
        make_message(1, HOUR - 1, "a"),
        make_message(2, HOUR + 1.5, "a"),
        *[make_message(3, 0, "b")] * 2,
    ]
    rows += [make_message(4, 0, None), make_message(5, 0, None)]
    check("sender_retry_audit", [(at(0), 2, 1, 1, 2.5)], log_messages=rows)


def test_topic_offset_audit(check):
    rows = [make_message(offset, offset, None) for offset in (5, 6, 8, 8, 12)]
    expected = [(0, 7, 7, 1, at(6), at(8)), (0, 9, 11, 3, at(8), at(12))]
    check("topic_offset_audit", expected, log_messages=rows)


def test_agent_rule_coverage(check):
    rules = [*AGENT_RULES, (4, "os", "(", "Broken"), (5, "os", "^$", "Blank")]
    rows = [make_request(0, agent="AB")] * 2 + [
        make_request(0, agent=user_agent) for user_agent in ("xA", "a", None)
    ]
    expected = [
        (1, "browser", "Ant", 3, 3, 2, "active"),
        (2, "browser", "Bee", 2, 0, 0, "shadowed"),
        (3, "os", "Arch", 3, 3, 2, "active"),
        (4, "os", "Broken", 0, 0, 0, "unused"),
        (5, "os", "Blank", 1, 1, 1, "active"),
    ]
    check("agent_rule_coverage", expected, web_requests=rows, agent_rules=rules)


def test_apply_agent_rule_file(check):
    rows = [make_request(0, agent="A Xtestbot/1 Windows NT 6.1")] * 2 + [
        make_request(0, agent="pullkit/2")
    ]
    expected = [
        ("browser", "Ant", "test crawler", 2, 1),
        ("browser", "Other", "pullkit", 1, 1),
    ]
    expected += [("os", "Arch", "Windows 6.1", 2, 1), ("os", "Other", "Other", 1, 1)]
    check("apply_agent_rule_file", expected, web_requests=rows, agent_rules=AGENT_RULES)
