"""Parse and format access logs: Common Log Format with a country prefix and a user agent suffix.

fi 10.4.0.9 - - [28/Oct/2021:09:15:02 +0200] "GET /index.html HTTP/1.1" 200 731 "agent"
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from loglens.functions.times import MINUTE, seconds

# Locale-independent month abbreviations used in log lines.
MONTHS = (
    "Jan",
    "Feb",
    "Mar",
    "Apr",
    "May",
    "Jun",
    "Jul",
    "Aug",
    "Sep",
    "Oct",
    "Nov",
    "Dec",
)

# Log line regex; its capture groups map to FIELDS in order. A malformed timestamp in the brackets
# still matches, with an empty "clock" field, to distinguish a bad timestamp from a malformed line.
_TIMESTAMP_PATTERN = (
    rf"\d\d/(?:{'|'.join(MONTHS)})/\d{{4}}:(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d"
)
_OFFSET_PATTERN = r"[+-](?:(?:0\d|1[0-7])[0-5]\d|1800)"
_LINE_PATTERN = (
    r"(\S+) (\S+) (\S+) (\S+) "
    rf"\[(?:({_TIMESTAMP_PATTERN}) ({_OFFSET_PATTERN})|[^\]]*)\] "
    r'"(\S+)(?: (\S+))?(?: (\S+))?" '
    r"(\d{3}|-) (\d+|-)"
    r'(?: "?([^"]*)"?(?: "[^"]*")?)?\s?'
)
FIELDS = (
    "country_code",
    "host",
    "client_id",
    "auth_user",
    "clock",
    "offset",
    "http_method",
    "endpoint",
    "protocol",
    "status",
    "size",
    "user_agent",
)


def extract_fields(line: Column) -> Column:
    """Extract :data:`FIELDS` as an array of strings; all are empty if the line does not match.

    ``regexp_extract`` would rerun the regex for each field. Rewriting the line as space-delimited
    fields runs it once, and splitting is safe because only the last field can contain spaces.
    """
    replacement = " ".join(f"${group}" for group in range(1, len(FIELDS) + 1))
    delimited = F.regexp_replace(
        F.coalesce(line, F.lit("")), rf"\A(?:{_LINE_PATTERN}\z|(?s:.*))", replacement
    )
    return F.split(delimited, " ", len(FIELDS))


def parse_timestamp(text: Column) -> Column:
    """Parse ``dd/Mon/yyyy:HH:mm:ss`` as a timestamp; null if it is empty or the date is invalid."""
    month = F.array_position(F.lit(list(MONTHS)), text.substr(4, 3))
    date = F.concat_ws("-", text.substr(8, 4), month.cast("string"), text.substr(1, 2))
    iso = F.concat_ws(" ", date, text.substr(13, 8))
    return F.when(text != "", iso.try_cast("timestamp_ntz"))


def parse_offset(offset: Column) -> Column:
    """Parse a ``+hhmm`` or ``-hhmm`` UTC offset as an interval; null if it is empty."""
    hhmm = F.when(offset != "", offset.try_cast("int"))
    return seconds(MINUTE) * (
        F.call_function("div", hhmm, F.lit(100)) * 60 + hhmm % 100
    )


def format_time(timestamp: Column, offset_minutes: Column) -> Column:
    """Format a UTC timestamp as an access log timestamp at the given UTC offset."""
    iso = (timestamp + seconds(MINUTE) * offset_minutes).cast("string")
    month = F.get(F.lit(list(MONTHS)), iso.substr(6, 2).try_cast("int") - 1)
    date = F.concat_ws("/", iso.substr(9, 2), month, iso.substr(1, 4))
    minutes = F.abs(offset_minutes)
    hhmm = F.call_function("div", minutes, F.lit(60)) * 100 + minutes % 60
    return F.concat(
        F.concat_ws(":", date, iso.substr(12, 8)),
        F.when(offset_minutes < 0, " -").otherwise(" +"),
        F.lpad(hhmm.cast("string"), 4, "0"),
    )


def format_line() -> Column:
    """Format a request record as a log line. Missing fields become hyphens; nothing is escaped."""

    def format_field(value: Column) -> Column:
        return F.coalesce(F.nullif(value.cast("string"), F.lit("")), F.lit("-"))

    def quote_field(value: Column) -> Column:
        return F.concat(F.lit('"'), format_field(value), F.lit('"'))

    request_parts = [
        F.nullif(name, F.lit("")) for name in ("http_method", "endpoint", "protocol")
    ]
    timestamp = format_time(F.col("event_time"), F.col("utc_offset_minutes"))
    return F.concat_ws(
        " ",
        *[
            format_field(F.col(name))
            for name in ("country_code", "host", "client_id", "auth_user")
        ],
        F.concat(F.lit("["), timestamp, F.lit("]")),
        quote_field(F.concat_ws(" ", *request_parts)),
        format_field(F.col("response_code")),
        format_field(F.col("content_size")),
        quote_field(F.col("user_agent")),
    )
