"""Extract the path, query parameters and page type from a request's endpoint.

Endpoints are matched exactly as logged. For a null endpoint, predicates return false and
extractors return null.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Shop URLs. The search and checkout markers match anywhere in the endpoint.
SEARCH_MARKER = "/store/search?name="
CHECKOUT_MARKER = "/store/checkout"
VIEW_PATH = "/images/product"
LOGIN_PATH = "/auth/login"

_REPLACEMENT_CHARACTER = "\ufffd"


def _null_if_empty(text: Column) -> Column:
    return F.nullif(text, F.lit(""))


def path(endpoint: str = "endpoint") -> Column:
    """Extract the URL path: the text before the first ``?`` or ``#``."""
    return F.substring_index(F.substring_index(endpoint, "?", 1), "#", 1)


def is_search(endpoint: str = "endpoint") -> Column:
    """Return whether the request is a shop search."""
    return F.col(endpoint).isNotNull() & F.col(endpoint).contains(SEARCH_MARKER)


def is_checkout(endpoint: str = "endpoint") -> Column:
    """Return whether the request is a checkout attempt, successful or not."""
    return F.col(endpoint).isNotNull() & F.col(endpoint).contains(CHECKOUT_MARKER)


def _has_path(endpoint: str, expected_path: str) -> Column:
    # The prefix check is redundant, but unlike the path comparison it supports predicate pushdown.
    return (
        F.col(endpoint).isNotNull()
        & F.col(endpoint).startswith(expected_path)
        & (path(endpoint) == expected_path)
    )


def is_view(endpoint: str = "endpoint") -> Column:
    """Return whether the request is a product view."""
    return _has_path(endpoint, VIEW_PATH)


def is_login(endpoint: str = "endpoint") -> Column:
    """Return whether the request is a login attempt."""
    return _has_path(endpoint, LOGIN_PATH)


def keyword(endpoint: str = "endpoint") -> Column:
    """Extract the search counter key: the text between the first two ``=``.

    Stored counters are keyed this way, so ``?name=cap&page=2`` yields ``cap&page``. Use
    :func:`normalize_search_term` for the actual search term. Returns null if the key is empty or
    the request is not a search.
    """
    raw_keyword = F.substring_index(F.substring_index(endpoint, "=", 2), "=", -1)
    return F.when(is_search(endpoint), _null_if_empty(raw_keyword))


def extract_parameter(name: str, endpoint: str = "endpoint") -> Column:
    """Extract the first value of a URL parameter without decoding it; null if missing or empty."""
    return _null_if_empty(
        F.regexp_extract(endpoint, f"[?&]{re.escape(name)}=([^&#]*)", 1)
    )


def item_id(endpoint: str = "endpoint") -> Column:
    """Extract the product id from a view or checkout request."""
    return extract_parameter("itemId", endpoint)


def user_id(endpoint: str = "endpoint") -> Column:
    """Extract the user id from a checkout request."""
    return extract_parameter("userId", endpoint)


def decode_form_value(value: Column) -> Column:
    """Replace ``+`` with spaces, and percent-decode unless any escape is malformed or not UTF-8."""
    # The decoder replaces invalid bytes with U+FFFD, so mask existing U+FFFD before checking.
    masked = F.regexp_replace(value, f"(?i)%EF%BF%BD|{_REPLACEMENT_CHARACTER}", "?")
    undecoded = F.translate(value, "+", " ")
    return (
        F.when(~value.contains("%") | value.rlike("%(?![0-9A-Fa-f]{2})"), undecoded)
        .when(F.try_url_decode(masked).contains(_REPLACEMENT_CHARACTER), undecoded)
        .otherwise(F.try_url_decode(value))
    )


def normalize_search_term(term: Column) -> Column:
    """Decode, lowercase and trim a search's ``name`` parameter, collapsing repeated spaces."""
    return F.trim(F.regexp_replace(F.lower(decode_form_value(term)), " +", " "))
