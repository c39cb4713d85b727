"""Small edge-case datasets. All data, including the corrupt text, is synthetic test data.

Gaps between requests are sampled from the jobs' thresholds, plus or minus one microsecond.
The date range includes the start of daylight saving time in the test session's time zone.
"""

from __future__ import annotations

import random
from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from loglens.sources.datasets import SCHEMAS
from tests.support import make_arrow_table

START = datetime(2021, 3, 13, 22)
MICROSECOND = 1e-6

HOSTS = [
    "10.0.0.1",
    "10.0.0.2",
    "10.0.0.7",
    "10.0.0.8",
    "::1",
    "",
    "7",
    "Hôst",
    "a b",
    "😀",
    "￮",
]
COUNTRIES = ["se", "se", "se", "us", "us", "de", "US", "zz", "", "-", " se", None]
RESPONSE_CODES = [
    200,
    200,
    200,
    200,
    299,
    300,
    401,
    403,
    404,
    499,
    500,
    500,
    599,
    600,
    99,
    1000,
    None,
]
RESPONSE_SIZES = [0, 1, 731, 5012, 2**33, None]
USER_AGENTS = [
    "Mozilla/5.0 (X11; Linux x86_64; rv:81.0) Gecko/20100101 Firefox/81.0",
    "Mozilla/5.0 (Windows NT 10.0) AppleWebKit/537.36 Chrome/86.0.4240.75 Safari/537.36",
    "Mozilla/5.0 (Linux; Android 10) AppleWebKit/537.36 Chrome/86.0.1.2 Mobile Safari/537.36",
    "firefox/1.0",
    'Peeker/1.0 "beta"',
    'Tool" "10.1.1.1',
    "Läsare/2 画面",
    "line\nbreak Firefox/2",
    "-",
    " ",
    "",
    None,
]
SEARCH_KEYWORDS = [
    *[
        "boots",
        "boots",
        "boots",
        "jacket",
        "Boots",
        "shirts",
        "boots&page=2",
        "",
        "=x",
        "a#b",
    ],
    *[
        "Red%20Cap",
        "red+cap+",
        "red++cap",
        "+",
        "%2B",
        "%2541",
        "50%",
        "%zz+a",
        "%+1",
        "%C3%9Cber",
    ],
    *[
        "%c3%bcber",
        "%FF+x",
        "%C3",
        "%EF%BF%BD",
        "%ED%A0%80",
        "ΟΔΟΣ",
        "İz",
        "😀",
        "￮",
        "%09a",
    ],
]
ITEM_IDS = ["1", "1", "2", "2", "3", "07", "7", "10", "é", ""]
USER_IDS = ["1", "1", "2", "7", "07", "10", "ü", ""]
OTHER_ENDPOINTS = [
    *[
        "/auth/login",
        "/auth/login?next=/",
        "/auth/login/",
        "/index.html",
        "/",
        "",
        "-",
        "?x",
    ],
    *[
        "/a b",
        "/images/product",
        "/images/product#itemId=1",
        "/images/products?itemId=1",
    ],
    "/store/checkout",
    "/images/product?xitemId=1&itemId=2&itemId=3",
    "/images/product?itemId=&itemId=3",
    "/images/product?itemId=1&back=/store/checkout",
    "/store/search?page=2&name=boots",
    "/x?a=b/store/search?name=boots",
    "/store/search?name=/store/checkout&userId=1&itemId=1",
    "/STORE/CHECKOUT?userId=1&itemId=1",
    None,
    None,
]
REQUEST_GAPS = [
    0,
    0,
    0,
    MICROSECOND,
    1,
    1,
    2,
    5,
    7,
    20,
    59,
    60,
    60 + MICROSECOND,
    300,
    600 - MICROSECOND,
    600,
    600 + MICROSECOND,
]
SESSION_GAPS = [
    900,
    900 + MICROSECOND,
    1800 - MICROSECOND,
    1800,
    1800,
    1800 + MICROSECOND,
    3600,
    40_000,
]
ARRIVAL_LAGS = [
    0,
    0,
    0.5,
    1,
    1,
    -5,
    59,
    120,
    120 + MICROSECOND,
    180 - MICROSECOND,
    180,
    7200,
]

AGENT_RULES = [
    (40, "browser", "Chrome/[0-9]", "Chrome"),
    (30, "browser", "Chrome/[0-9.]+ Mobile", "Chrome Mobile"),
    (50, "browser", "Chrome/8", "Shadowed"),
    (10, "browser", "(unclosed", "Broken"),
    (20, "browser", "Firefox/|画面", "Fox $1"),
    (60, "browser", "^$", "Blank"),
    (70, "browser", "Never/", "Never"),
    (80, "os", "Android", "Android"),
    (90, "os", "Linux|Windows", "Desktop"),
    (5, "Browser", "Mozilla", "Wrong kind"),
]
REGIONS = [
    ("se", "SE", "West"),
    ("de", "DE", "West"),
    ("us", "US", None),
    ("fi", "FI", "North"),
]
COUNTER_SERIES = [
    *[
        ("requests", code)
        for code in ("200", "404", "500", "302", "0200", "x", "1234567890")
    ],
    *[("searches", word) for word in ("boots", "Boots", "shirts", "grün", "", 'a"b\\')],
    *[("countries", code) for code in ("se", "us", "de", "SE", "zz")],
    *[("os", "Linux"), ("os", "iOS"), ("browsers", "Chrome"), ("browsers", "IE")],
    *[("orders", "0"), ("orders", "1"), ("Requests", "200"), ("", "x")],
]
TIME_ZONES = [
    *["UTC", "America/New_York", "Asia/Kathmandu"],
    *["europe/berlin", "CET", "+01:00", "A/B", "", None],
]


def _generate_endpoint(rng: random.Random) -> str | None:
    return rng.choice(
        [
            f"/store/search?name={rng.choice(SEARCH_KEYWORDS)}",
            f"/images/product?itemId={rng.choice(ITEM_IDS)}",
            f"/store/checkout?userId={rng.choice(USER_IDS)}&itemId={rng.choice(ITEM_IDS)}",
            rng.choice(OTHER_ENDPOINTS),
        ]
    )


def _generate_visits(
    rng: random.Random,
) -> list[tuple[str, datetime, str | None, int | None]]:
    visits = []
    for host in [*HOSTS, "gateway"]:
        time = START + timedelta(minutes=rng.randrange(300))
        for _ in range(500 if host == "gateway" else 90):
            time += timedelta(
                seconds=rng.choice(
                    SESSION_GAPS if rng.random() < 0.08 else REQUEST_GAPS
                )
            )
            visits.append(
                (host, time, _generate_endpoint(rng), rng.choice(RESPONSE_CODES))
            )
    time = START
    for _ in range(60):
        time += timedelta(seconds=rng.choice([0, 0, 100, 200, 300, 300 + MICROSECOND]))
        visits.append(
            ("guesser", time, "/auth/login", rng.choice([401, 403, 403, 200, None]))
        )
    user_chain = rng.sample(range(100, 140), 40)
    for edge_index, user_pair in enumerate(zip(user_chain, user_chain[1:])):
        for user_id in user_pair if edge_index != 30 else ():
            visits.append(
                (
                    f"cafe-{edge_index}",
                    START,
                    f"/store/checkout?userId={user_id}&itemId=2",
                    200,
                )
            )
    return visits


def _generate_requests(rng: random.Random) -> list[tuple]:
    visits = _generate_visits(rng)
    request_ids = rng.sample(range(len(visits)), len(visits))
    return [
        (
            request_id,
            rng.choice(COUNTRIES),
            host,
            rng.choice([None, None, "", "id"]),
            rng.choice([None, None, "-", "ann"]),
            time,
            rng.choice([0, 0, 120, 120, -210, 345, -30, 1080, -1080, 1081]),
            (
                rng.choice(["GET"] * 8 + ["POST", "", None])
                if endpoint is not None
                else None
            ),
            endpoint,
            rng.choice(["HTTP/1.1"] * 5 + ["", None]) if endpoint is not None else None,
            code,
            rng.choice(RESPONSE_SIZES),
            rng.choice(USER_AGENTS[:3] if rng.random() < 0.6 else USER_AGENTS),
            time + timedelta(seconds=rng.choice(ARRIVAL_LAGS)),
        )
        for request_id, (host, time, endpoint, code) in zip(request_ids, visits)
    ]


def _generate_log_line(request: tuple, rng: random.Random) -> str | None:
    _, country, host, _, _, time, _, _, endpoint, _, code, size, agent, _ = request
    line = (
        f'{country or "-"} {host or "-"} - - [{time - timedelta(minutes=210):%d/Mar/%Y:%H:%M:%S} '
        f'-0330] "GET {endpoint or "/"} HTTP/1.1" {code or "-"} {size or "-"} "{agent or ""}"'
    )
    if rng.random() < 0.8:
        return line
    corruptions = [
        *[
            ("Mar", "mar"),
            ("[14/Mar", "[30/Feb"),
            ("-0330", "-0360"),
            (" -0330", ""),
            (" ", "\t"),
        ],
        *[(" 200 ", " 007 "), (" 731 ", f" {2**63} "), (" 731 ", f" {'0' * 30}1 ")],
        (" HTTP/1.1", ""),
    ]
    return rng.choice(
        [
            *[line.replace(*corruption, 1) for corruption in corruptions],
            *[
                line + suffix
                for suffix in ("\r", "\n", "\r\n", ' "x"', ' "x" "y"', line)
            ],
            *[line[: rng.randrange(len(line))], f" {line}", "", None],
        ]
    )


def _messages(requests: Sequence[tuple], rng: random.Random) -> list[tuple]:
    offsets = {0: -1, 1: 32_700, 2: 2**20 - 90, 9: 2**40}
    messages = []
    for request in requests:
        partition = rng.choice([0, 0, 1, 2, 9])
        offsets[partition] += rng.choice([1] * 20 + [2, 3, 50])
        line = _generate_log_line(request, rng)
        payload = None if line is None else line.encode()
        if payload and rng.random() < 0.05:
            invalid_utf8 = rng.choice(
                [b"\xff", b"\xc3", b"\xed\xa0\x80", b"\xf0\x9f\x98", b"\xc0\x80"]
            )
            payload = payload[:1] + invalid_utf8 + payload[1:]
        messages.append((offsets[partition], partition, None, payload, request[-1]))
    return messages


def _generate_counters(rng: random.Random) -> list[tuple]:
    counters = {}
    for metric, key in COUNTER_SERIES:
        density = rng.choice([0.02, 0.3, 0.95])
        for minute in range(330):
            in_outage = 100 < minute < 170 or (metric == "os" and 200 < minute < 204)
            while not in_outage and rng.random() < (
                0.6 if minute > 327 else density * 0.7
            ):
                delay = rng.choice(
                    [0, 0, MICROSECOND, 0.25, 1, 1]
                    + [1 + MICROSECOND, 30, 31] * (minute < 329)
                )
                timestamp = START + timedelta(minutes=minute, seconds=delay)
                counters[metric, key, timestamp] = rng.choice(
                    [0, 1, 1, 2, 3, 5, 10, 15, 45]
                )
    return [(*counter_key, hits) for counter_key, hits in counters.items()]


def _generate_counter_writes(
    counters: Sequence[tuple], rng: random.Random
) -> list[tuple]:
    targets = rng.sample(counters, 40) + sorted(counters, key=lambda row: row[2])[-20:]
    writes = []
    for write_id in range(300):
        metric, key, timestamp, _ = rng.choice(targets)
        timestamp += timedelta(days=rng.choice([0] * 30 + [1, -1]))
        write = [metric, key, timestamp, rng.choice([0, 1, 2, 3, 99, -1])]
        if rng.random() < 0.1:
            write[rng.randrange(4)] = None
        writes.append((write_id, *write, START + timedelta(seconds=rng.randrange(3))))
    return writes


def _generate_polls(counters: Sequence[tuple], rng: random.Random) -> list[tuple]:
    ages = [-MICROSECOND, 0, 60, 60 + MICROSECOND, 700, 3600 - MICROSECOND, 3600]
    pre_outage_counters = [
        row for row in counters if 95 <= (row[2] - START).seconds // 60 <= 100
    ]
    return [
        (
            poll_id,
            metric,
            timestamp + timedelta(seconds=rng.choice(ages)),
            rng.choice(TIME_ZONES),
        )
        for poll_id, (metric, _, timestamp, _) in enumerate(
            rng.sample(counters, 100) + pre_outage_counters * 3
        )
    ]


def build_datasets(seed: int = 1) -> dict[str, list[tuple]]:
    """Generate shuffled rows for every dataset, with duplicates where the dataset allows them."""
    rng = random.Random(seed)

    def add_duplicates(rows: list[tuple]) -> list[tuple]:
        return rows + rng.choices(rows, k=len(rows) // 10) + [rows[7]] * 20

    requests = _generate_requests(rng)
    counters = _generate_counters(rng)
    lines = [_generate_log_line(request, rng) for request in add_duplicates(requests)]
    datasets = {
        "web_requests": add_duplicates(requests),
        "log_messages": add_duplicates(_messages(requests, rng)),
        "archive_lines": [(n, f"web{n % 3}.log", line) for n, line in enumerate(lines)],
        "stored_counters": counters,
        "counter_writes": add_duplicates(_generate_counter_writes(counters, rng)),
        "dashboard_polls": _generate_polls(counters, rng),
        "host_labels": [
            (host, rng.choice([True, False, None])) for host in [*HOSTS, "unseen"]
        ],
        "agent_rules": list(AGENT_RULES),
        "map_regions": list(REGIONS),
        "watch_list": [
            (series_id, *series)
            for series_id, series in enumerate(
                rng.sample(COUNTER_SERIES, 18) + [("searches", "unseen")]
            )
        ],
    }
    for rows in datasets.values():
        rng.shuffle(rows)
    return datasets


def write_datasets(
    output_dir: Path, datasets: Mapping[str, Sequence[tuple]], files: int = 2
) -> str:
    """Write each dataset as a directory of Parquet files. Omitted datasets are written empty."""
    for name, schema in SCHEMAS.items():
        (output_dir / f"{name}.parquet").mkdir(parents=True)
        for part in range(files):
            table = make_arrow_table(datasets.get(name, [])[part::files], schema)
            pq.write_table(
                table, output_dir / f"{name}.parquet" / f"part-{part}.parquet"
            )
    return str(output_dir)
