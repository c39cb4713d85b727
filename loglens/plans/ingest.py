"""Log ingestion jobs: publishing, parsing, quarantining and audits of each stage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.operators import ingest_audits, parsing, templates
from loglens.session import materialize, new_work_dir
from loglens.sources.datasets import SCHEMAS, read_table
from loglens.sources.tables import KeyedTable, Layout
from loglens.sources.topic import DEFAULT_TOPIC, FolderTopic

ACCESS_RECORDS = Layout(
    """
    line_id bigint, country_code string, host string, client_id string, auth_user string,
    local_time timestamp_ntz, event_time timestamp_ntz, http_method string, endpoint string,
    protocol string, response_code int, content_size bigint, user_agent string
    """,
    key=("line_id",),
    time="event_time",
)
REJECTED_LINES = Layout(
    f"{SCHEMAS['archive_lines']}, parse_error string", key=("line_id",)
)


def _parse_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    return parsing.parse_lines(
        read_table(spark, data_dir, "archive_lines", spread=True)
    )


def publish_access_log(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    topic: str = DEFAULT_TOPIC,
) -> DataFrame:
    """Publish every request to ``topic`` as a log line and read the lines back."""
    target_topic = FolderTopic(topic, output_dir or new_work_dir(spark, "topics"))
    target_topic.publish(
        parsing.render_log_lines(read_table(spark, data_dir, "web_requests"))
    )
    return parsing.message_values(target_topic.read(spark)).select(
        F.col("raw_line").alias("line")
    )


def parse_access_logs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse valid archive lines into a table of typed records, deduplicated by ``line_id``."""
    target_dir = output_dir or new_work_dir(spark, "records")
    records_table = KeyedTable(spark, f"{target_dir}/records", ACCESS_RECORDS)
    records_table.insert_missing(parsing.valid_logs(_parse_archive(spark, data_dir)))
    return records_table.read()


def rejected_logs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine invalid archive lines unchanged, along with their parse errors."""
    target_dir = output_dir or new_work_dir(spark, "rejects")
    quarantine_table = KeyedTable(spark, f"{target_dir}/quarantine", REJECTED_LINES)
    quarantine_table.insert_missing(
        parsing.invalid_logs(_parse_archive(spark, data_dir))
    )
    return quarantine_table.read()


def rejected_line_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group invalid archive lines into log templates to show which kinds of errors occur."""
    rejected_lines = materialize(parsing.invalid_logs(_parse_archive(spark, data_dir)))
    return templates.learn_templates(rejected_lines)


def round_trip_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag requests that are altered or lost when formatted as log lines and parsed back."""
    requests = read_table(spark, data_dir, "web_requests", spread=True)
    return ingest_audits.format_and_reparse(requests)


def ingest_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the topic's redeliveries, malformed payloads and parse failures per hour."""
    return ingest_audits.hourly_quality(
        read_table(spark, data_dir, "log_messages", spread=True)
    )


def sender_retry_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much duplicates from producer retries inflate the counters per hour."""
    return ingest_audits.resent_lines(read_table(spark, data_dir, "log_messages"))


def topic_offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect missing messages from gaps in each partition's offsets."""
    return ingest_audits.find_offset_gaps(read_table(spark, data_dir, "log_messages"))
