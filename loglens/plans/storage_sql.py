"""DuckDB SQL equivalents of the jobs in :mod:`loglens.plans.storage`."""

from loglens.plans.shared_sql import (
    AS_OF,
    IS_LATE,
    VALID_WRITES,
    parse_lines_sql,
    explode_metrics_sql,
)

CREATE_COUNTER_TABLES = """
SELECT table_name, key_column, count(hits) AS row_count, count(DISTINCT counter_key) AS key_count,
    coalesce(sum(hits), 0)::BIGINT AS total_hits, max(stamped_at) AS newest_stamp
FROM (VALUES
    ('searches', 'keyword', false), ('countries', 'country_code', false), ('os', 'os', false),
    ('browsers', 'browser', false), ('requests', 'response_code', true), ('orders', 'id', true)
) typed (table_name, key_column, numbered)
LEFT JOIN stored_counters ON metric = table_name AND counter_key <> ''
    AND (NOT numbered OR regexp_full_match(counter_key, '0|[1-9][0-9]{0,8}'))
GROUP BY ALL
"""

UPSERT_COUNTERS = f"""
SELECT metric, counter_key, stamped_at, hits
FROM (SELECT * FROM stored_counters UNION ALL BY NAME SELECT * FROM {VALID_WRITES})
QUALIFY 1 = row_number() OVER (
    PARTITION BY metric, counter_key, stamped_at ORDER BY written_at DESC NULLS LAST, hits DESC)
"""

EXPIRE_COUNTERS = f"""
SELECT *, stamped_at + INTERVAL 3600 SECOND AS expires_at
FROM stored_counters WHERE expires_at > {AS_OF}
"""

BACKFILL_COUNTERS_FROM_FILES = f"""
WITH records AS (SELECT * FROM {parse_lines_sql("archive_lines")} WHERE parse_error IS NULL),
rebuilt AS (
    SELECT metric, counter_key, stamped_at, count(*) AS hits
    FROM {explode_metrics_sql("records", "event_time")} GROUP BY ALL
)
SELECT * FROM rebuilt
UNION ALL SELECT * FROM stored_counters ANTI JOIN rebuilt USING (metric, counter_key, stamped_at)
"""

REPAIR_LATE_WINDOWS = f"""
SELECT metric, counter_key, stamped_at, count(*) FILTER (NOT {IS_LATE}) AS hits_before,
    count(*) AS hits_after
FROM {explode_metrics_sql("web_requests", "event_time")}
GROUP BY ALL HAVING bool_or({IS_LATE})
"""

COUNTER_ROLLUP = """
WITH counted AS (
    SELECT *, date_trunc('minute', stamped_at) - INTERVAL 1 MINUTE AS minute_start
    FROM stored_counters
    QUALIFY stamped_at = max(stamped_at) OVER (PARTITION BY metric, counter_key, minute_start)
)
SELECT grain, date_trunc(grain, minute_start)::TIMESTAMP AS period_start, metric, counter_key,
    sum(hits)::BIGINT AS hits, count(*) AS "minutes", max(hits) AS peak_hits
FROM (SELECT *, unnest(['hour', 'day']) AS grain FROM counted) GROUP BY ALL
"""

ORDERED_HISTORY = """
SELECT *, row_number() OVER (
    PARTITION BY metric, counter_key
    ORDER BY CASE WHEN metric = 'orders' THEN stamped_at END, stamped_at DESC) AS "position"
FROM stored_counters
"""

# Daily summary after compaction. Omits the file count, which depends on data size.
COMPACTED_DAYS = """
SELECT event_time::DATE AS day, count(*) FILTER (due) AS archived,
    count(DISTINCT host) FILTER (due) AS visitors,
    coalesce(sum(content_size) FILTER (due), 0)::BIGINT AS total_bytes,
    coalesce(sum(copies) FILTER (NOT due), 0)::BIGINT AS pending
FROM (
    SELECT *, arrived_at < date_trunc('hour', max(arrived_at) OVER ()) AS due
    FROM (SELECT *, count(*) AS copies FROM web_requests GROUP BY ALL)
)
GROUP BY 1
"""
