"""Parse messages and log lines into typed access records, and render records back to lines.

Works on batch and streaming DataFrames. Malformed text never raises an error: an unparseable line
keeps its row and gets a ``parse_error``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.functions import log_format

# Reasons for rejecting a line, in the order they are checked.
PARSE_ERRORS = ("no_match", "bad_time", "bad_status", "bad_size")

RECORD_COLUMNS = (
    "country_code",
    "host",
    "client_id",
    "auth_user",
    "local_time",
    "event_time",
    "http_method",
    "endpoint",
    "protocol",
    "response_code",
    "content_size",
    "user_agent",
)


def message_values(messages: DataFrame) -> DataFrame:
    """Drop the message key and decode the payload as ``raw_line``; invalid UTF-8 becomes U+FFFD."""
    text = F.make_valid_utf8(F.col("payload").cast("string"))
    return messages.drop("msg_key").withColumn("raw_line", text)


def _evaluate_once(expr: Column) -> Column:
    # Exploding a one-element array leaves the rows unchanged. It prevents the optimizer from
    # inlining the expression into downstream filters, where it would be evaluated on every use.
    return F.explode(F.array(expr))


def extract_log_fields(lines: DataFrame) -> DataFrame:
    """Add the fields of ``raw_line`` as string columns."""
    matched = lines.withColumn(
        "fields", _evaluate_once(log_format.extract_fields(F.col("raw_line")))
    )
    fields = [
        F.col("fields")[index].alias(name)
        for index, name in enumerate(log_format.FIELDS)
    ]
    return matched.select(*lines.columns, *fields)


def with_log_time(df: DataFrame) -> DataFrame:
    """Add the logged ``local_time`` and the UTC ``event_time``, both null for invalid timestamps."""
    local_time_df = df.withColumn(
        "local_time", _evaluate_once(log_format.parse_timestamp(F.col("clock")))
    )
    offset = log_format.parse_offset(F.col("offset"))
    return local_time_df.withColumn("event_time", F.col("local_time") - offset)


def with_request_parts(df: DataFrame) -> DataFrame:
    """Set ``endpoint`` and ``protocol`` to null when the request line omits them."""
    optional_columns = ("endpoint", "protocol")
    return df.withColumns(
        {name: F.nullif(name, F.lit("")) for name in optional_columns}
    )


def with_status_and_size(df: DataFrame) -> DataFrame:
    """Add ``response_code`` and ``content_size``, null if non-numeric; size ``-`` becomes 0."""
    status, size = F.col("status"), F.col("size")
    return df.withColumns(
        {
            "response_code": F.when(~status.isin("", "-"), status.try_cast("int")),
            "content_size": F.when(size == "-", 0).when(
                size != "", size.try_cast("bigint")
            ),
        }
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Add :data:`RECORD_COLUMNS` and ``parse_error``, which is null for a valid ``raw_line``."""
    typed = with_status_and_size(
        with_request_parts(with_log_time(extract_log_fields(lines)))
    )
    error_conditions = (
        F.col("host") == "",
        F.col("local_time").isNull(),
        F.col("response_code").isNull(),
        F.col("content_size").isNull(),
    )
    error = F.coalesce(
        *[
            F.when(condition, name)
            for condition, name in zip(error_conditions, PARSE_ERRORS)
        ]
    )
    return typed.select(*lines.columns, *RECORD_COLUMNS, error.alias("parse_error"))


def parse_messages(messages: DataFrame) -> DataFrame:
    """Decode messages from the log topic and parse them with :func:`parse_lines`."""
    return parse_lines(message_values(messages))


def valid_logs(parsed: DataFrame) -> DataFrame:
    """Return the records that parsed successfully."""
    return parsed.filter(F.col("parse_error").isNull()).drop("parse_error")


def invalid_logs(parsed: DataFrame) -> DataFrame:
    """Return the lines that failed to parse, with their original columns and ``parse_error``."""
    return parsed.filter(F.col("parse_error").isNotNull()).drop(*RECORD_COLUMNS)


def render_log_lines(requests: DataFrame) -> DataFrame:
    """Format each request record as a log ``line``; the inverse of :func:`parse_lines`."""
    return requests.select(log_format.format_line().alias("line"))
