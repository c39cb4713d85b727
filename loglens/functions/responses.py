"""Classify HTTP responses by status code. All predicates return false for a null code."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _in_status_class(code_col: str, min_code: int) -> Column:
    return F.col(code_col).isNotNull() & F.col(code_col).between(
        min_code, min_code + 99
    )


def is_success(code_col: str = "response_code") -> Column:
    """Return whether the status code is 2xx."""
    return _in_status_class(code_col, 200)


def is_client_error(code_col: str = "response_code") -> Column:
    """Return whether the status code is 4xx."""
    return _in_status_class(code_col, 400)


def is_server_error(code_col: str = "response_code") -> Column:
    """Return whether the status code is 5xx."""
    return _in_status_class(code_col, 500)


def is_auth_failure(code_col: str = "response_code") -> Column:
    """Return whether the status code is 401 or 403."""
    return F.col(code_col).isNotNull() & F.col(code_col).isin(401, 403)


def bytes_sent(size_col: str = "content_size") -> Column:
    """Return the response size in bytes, or 0 if it is null."""
    return F.coalesce(size_col, F.lit(0))
