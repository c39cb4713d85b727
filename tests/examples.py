"""Factories for synthetic dataset rows, with defaults for fields a test does not set."""

from __future__ import annotations

from itertools import count

from tests.support import at

CHECKOUT_ENDPOINT = "/store/checkout"

_REQUEST_IDS = count(1)


def make_request(
    seconds: float,
    endpoint: str | None = "/",
    host: str = "h",
    code: int | None = 200,
    country: str | None = "se",
    agent: str | None = "A",
    size: int | None = 1,
    arrived: float | None = None,
) -> tuple:
    """Build a ``web_requests`` row with an auto-incrementing request ID."""
    leading_fields = next(_REQUEST_IDS), country, host, None, None
    arrival_time = at(seconds if arrived is None else arrived)
    return (
        *leading_fields,
        at(seconds),
        0,
        "GET",
        endpoint,
        "HTTP/1.1",
        code,
        size,
        agent,
        arrival_time,
    )


def line(
    timestamp: str = "01/Jan/2024:12:00:00 +0000",
    code: str = "200",
    size: str = "1",
    host: str = "h",
) -> str:
    """Build an access log line for a checkout request."""
    return f'se {host} - - [{timestamp}] "POST {CHECKOUT_ENDPOINT} HTTP/1.1" {code} {size} "curl/8"'


def make_message(
    offset: int, seconds: float, payload: str | bytes | None = line()
) -> tuple:
    """Build a ``log_messages`` row."""
    return (
        offset,
        0,
        None,
        payload.encode() if isinstance(payload, str) else payload,
        at(seconds),
    )


def search(term: str) -> str:
    """Return the search endpoint for a term."""
    return f"/store/search?name={term}"


def view(item_id: str) -> str:
    """Return the product view endpoint for an item."""
    return f"/images/product?itemId={item_id}"


def order(item_id: str = "1", user: str = "u") -> str:
    """Return the checkout endpoint for an item and user."""
    return f"{CHECKOUT_ENDPOINT}?itemId={item_id}&userId={user}"
