"""Schemas and readers for the shop's recorded datasets, each a Parquet file or directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from loglens.sources import filesystem

SCHEMAS = {
    "web_requests": """
        request_id bigint, country_code string, host string, client_id string, auth_user string,
        event_time timestamp_ntz, utc_offset_minutes int, http_method string, endpoint string,
        protocol string, response_code int, content_size bigint, user_agent string,
        arrived_at timestamp_ntz
    """,
    "log_messages": """
        msg_offset bigint, topic_partition bigint, msg_key binary, payload binary,
        arrived_at timestamp_ntz
    """,
    "archive_lines": "line_id bigint, file_name string, raw_line string",
    "stored_counters": "metric string, counter_key string, stamped_at timestamp_ntz, hits bigint",
    "counter_writes": """
        write_id bigint, metric string, counter_key string, stamped_at timestamp_ntz, hits bigint,
        written_at timestamp_ntz
    """,
    "dashboard_polls": "poll_id bigint, metric string, polled_at timestamp_ntz, reader_zone string",
    "host_labels": "host string, is_robot boolean",
    "agent_rules": "rule_id bigint, rule_kind string, agent_pattern string, family_name string",
    "map_regions": "country_code string, map_label string, area_name string",
    "watch_list": "series_id bigint, metric string, counter_key string",
}

_MIN_SPLIT_BYTES = 4 << 20
_BATCH_BYTES_PER_CORE = 256 << 20


def read_table(
    spark: SparkSession, data_dir: str, name: str, spread: bool = False
) -> DataFrame:
    """Read a dataset. Set ``spread`` to repartition small inputs before expensive per-row work."""
    path = f"{data_dir}/{name}.parquet"
    df = spark.read.schema(SCHEMAS[name]).parquet(path)
    return _repartition_if_small(df, path) if spread else df


def read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the requests logged by the web servers."""
    return read_table(spark, data_dir, "web_requests")


def read_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the counters stored by previous runs."""
    return read_table(spark, data_dir, "stored_counters")


def stream_table(
    spark: SparkSession, data_dir: str, name: str, spread: bool = False
) -> DataFrame:
    """Read a dataset as a stream, like :func:`read_table`."""
    # The file stream source rejects a single file's path, but accepts a glob that matches it.
    df = stream_folder(spark, f"{data_dir}/{{{name}.parquet}}", SCHEMAS[name])
    return _repartition_if_small(df, f"{data_dir}/{name}.parquet") if spread else df


def bounded_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Return a file stream reader that caps batch size by core count, regardless of backlog."""
    batch_bytes = spark.sparkContext.defaultParallelism * _BATCH_BYTES_PER_CORE
    return spark.readStream.option("maxBytesPerTrigger", batch_bytes)


def stream_folder(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Stream the Parquet files in a directory."""
    return bounded_stream_reader(spark).schema(schema).parquet(path)


def _repartition_if_small(df: DataFrame, path: str) -> DataFrame:
    """Repartition input that is too small to split across cores. Larger input is unchanged."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    num_splits = filesystem.size_in_bytes(df.sparkSession, path) // _MIN_SPLIT_BYTES
    return df.repartition(num_cores) if 2 * num_splits < num_cores else df
