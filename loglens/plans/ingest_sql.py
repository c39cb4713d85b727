"""DuckDB SQL reference queries for :mod:`loglens.plans.ingest`."""

from loglens.plans.shared_sql import MESSAGE_LINES, parse_lines_sql


def _log_field_sql(expr: str) -> str:
    return f"coalesce(nullif({expr}::VARCHAR, ''), '-')"


def _field_mismatch_sql(column: str) -> str:
    return f"WHEN {_log_field_sql(column)} <> {_log_field_sql(f'sent.{column}')} THEN '{column}'"


_REQUEST = "concat_ws(' ', nullif(http_method, ''), nullif(endpoint, ''), nullif(protocol, ''))"
_LINE = f"""printf(
    '%s %s %s %s [%s %s%02d%02d] "%s" %s %s "%s"',
    {_log_field_sql("country_code")}, {_log_field_sql("host")}, {_log_field_sql("client_id")},
    {_log_field_sql("auth_user")},
    strftime(event_time + to_minutes(utc_offset_minutes), '%d/%b/%Y:%H:%M:%S'),
    CASE WHEN utc_offset_minutes < 0 THEN '-' ELSE '+' END,
    abs(utc_offset_minutes) // 60, abs(utc_offset_minutes) % 60,
    {_log_field_sql(_REQUEST)}, {_log_field_sql("response_code")}, {_log_field_sql("content_size")},
    {_log_field_sql("user_agent")}
)"""

PUBLISH_ACCESS_LOG = f"SELECT {_LINE} AS line FROM web_requests"

PARSE_ACCESS_LOGS = f"""
SELECT line_id, country_code, host, client_id, auth_user, local_time, event_time, http_method,
    endpoint, protocol, response_code, content_size, user_agent
FROM {parse_lines_sql("archive_lines")} WHERE parse_error IS NULL
"""

REJECTED_LOGS = f"""
SELECT line_id, file_name, raw_line, parse_error
FROM {parse_lines_sql("archive_lines")} WHERE parse_error IS NOT NULL
"""

ROUND_TRIP_AUDIT = f"""
WITH lines AS (SELECT sent, {_LINE} AS raw_line FROM (SELECT DISTINCT * FROM web_requests) sent),
compared AS (
    SELECT sent.request_id AS request_id, parse_error, CASE
        WHEN parse_error IS NOT NULL THEN NULL
        {_field_mismatch_sql("country_code")} {_field_mismatch_sql("host")}
        {_field_mismatch_sql("client_id")} {_field_mismatch_sql("auth_user")}
        WHEN event_time <> date_trunc('second', sent.event_time) THEN 'event_time'
        {_field_mismatch_sql("http_method")} {_field_mismatch_sql("endpoint")} {_field_mismatch_sql("protocol")}
        WHEN response_code IS DISTINCT FROM sent.response_code THEN 'response_code'
        WHEN content_size IS DISTINCT FROM sent.content_size THEN 'content_size'
        {_field_mismatch_sql("user_agent")}
    END AS changed_field
    FROM {parse_lines_sql("lines")}
)
SELECT request_id,
    coalesce(parse_error, CASE WHEN changed_field IS NULL THEN 'same' ELSE 'changed' END)
        AS outcome,
    changed_field
FROM compared
"""

INGEST_QUALITY_REPORT = f"""
SELECT date_trunc('hour', arrived_at) AS hour_start, count(*) AS messages,
    count(*) - count(DISTINCT (topic_partition, msg_offset)) AS redelivered,
    count(*) FILTER (payload IS NULL) AS null_payloads,
    count(*) FILTER (encode(raw_line) <> payload) AS bad_utf8,
    count(*) FILTER (parse_error IS NULL) AS valid_lines,
    count(*) FILTER (parse_error = 'no_match') AS no_match,
    count(*) FILTER (parse_error = 'bad_time') AS bad_time,
    count(*) FILTER (parse_error = 'bad_status') AS bad_status,
    count(*) FILTER (parse_error = 'bad_size') AS bad_size
FROM {parse_lines_sql(MESSAGE_LINES)} GROUP BY 1
"""

SENDER_RETRY_AUDIT = """
SELECT date_trunc('hour', earliest) AS hour_start, count(*) AS lines,
    count(*) FILTER (sendings > 1) AS resent_lines, sum(sendings - 1)::BIGINT AS retries,
    max(epoch_us(latest) - epoch_us(earliest)) / 1e6 AS longest_delay_seconds
FROM (
    SELECT min(arrived_at) AS earliest, max(arrived_at) AS latest,
        count(DISTINCT (topic_partition, msg_offset)) AS sendings
    FROM log_messages WHERE payload IS NOT NULL GROUP BY payload
)
GROUP BY 1
"""

TOPIC_OFFSET_AUDIT = """
SELECT topic_partition, msg_offset + 1 AS first_missing,
    lead(msg_offset) OVER by_offset - 1 AS last_missing,
    lead(msg_offset) OVER by_offset - msg_offset - 1 AS missing,
    arrived_at AS arrived_before, lead(arrived_at) OVER by_offset AS arrived_after
FROM (SELECT DISTINCT * FROM log_messages)
WINDOW by_offset AS (PARTITION BY topic_partition ORDER BY msg_offset)
QUALIFY missing > 0
"""
