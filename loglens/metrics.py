"""Dashboard metric definitions, retention settings and chart series."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Metric:
    """A counter table definition: its name, key column, key type and feed."""

    name: str
    key_column: str
    key_type: str
    feed: str


# The six counter tables. Dashboard clients depend on these names.
REQUESTS = Metric("requests", "response_code", "int", "requests_count_data")
SEARCHES = Metric("searches", "keyword", "string", "search_data")
ORDERS = Metric("orders", "id", "int", "order_data")
COUNTRIES = Metric("countries", "country_code", "string", "country_data")
OS = Metric("os", "os", "string", "os_data")
BROWSERS = Metric("browsers", "browser", "string", "browser_data")
METRICS = (REQUESTS, SEARCHES, ORDERS, COUNTRIES, OS, BROWSERS)
METRIC_NAMES = tuple(metric.name for metric in METRICS)

# Orders are a single series, stored under this key.
ORDERS_KEY = "0"

# The series of the two stacked charts, in stacking order.
CHARTED_CODES = ("500", "404", "403", "200")
CHARTED_KEYWORDS = (
    "boots",
    "jacket",
    "beanie",
    "pants",
    "dresses",
    "suits",
    "hoodies",
    "shirts",
)

# Dashboard timing settings, in seconds.
WINDOW = 60
POLL_INTERVAL = 60
POLL_DELAY = 1
MAX_AGE = 60
TTL = 3600
ALLOWED_LATENESS = 120
