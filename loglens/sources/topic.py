"""Kafka- and file-backed log topics, with one log line per UTF-8 message and no message key.

All readers return ``msg_offset``, ``topic_partition``, ``msg_key``, ``payload`` and ``arrived_at``.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.functions.times import from_instant
from loglens.sources import filesystem
from loglens.sources.datasets import SCHEMAS, stream_folder
from loglens.sources.log_files import read_log_files

DEFAULT_TOPIC = "access-log"
MESSAGE_SCHEMA = SCHEMAS["log_messages"]

# monotonically_increasing_id() stores the row number within a task in its lowest 33 bits.
_ROWS_PER_TASK = 1 << 33
_BATCH_MESSAGES_PER_CORE = 1_000_000


def _validate_topic_name(name: str | None) -> None:
    if not name or not re.fullmatch(r"[A-Za-z0-9][A-Za-z0-9._-]*", name):
        raise ValueError(
            f"a topic name of letters, digits, '.', '_' and '-' is needed: {name!r}"
        )


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Rename and cast the Kafka connector's columns to match the message schema."""
    return records.select(
        F.col("offset").alias("msg_offset"),
        F.col("partition").cast("bigint").alias("topic_partition"),
        F.col("key").alias("msg_key"),
        F.col("value").alias("payload"),
        from_instant("timestamp").alias("arrived_at"),
    )


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. The ``spark-sql-kafka`` connector must be on Spark's classpath."""

    name: str
    brokers: str
    options: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        _validate_topic_name(self.name)

    def publish(self, lines: DataFrame) -> None:
        """Publish the ``line`` column, one message per row."""
        values = lines.select(F.col("line").cast("binary").alias("value"))
        values.write.format("kafka").options(**self._settings(topic=self.name)).save()

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all messages still retained by the brokers."""
        reader = spark.read.format("kafka").options(**self._reader_settings(spark))
        return from_kafka_records(reader.load())

    def stream(self, spark: SparkSession) -> DataFrame:
        """Read the topic as a stream."""
        reader = spark.readStream.format("kafka").options(**self.stream_settings(spark))
        return from_kafka_records(reader.load())

    def stream_settings(self, spark: SparkSession) -> dict[str, str]:
        """Return the connector's streaming options, capping batch size based on the core count."""
        max_offsets = spark.sparkContext.defaultParallelism * _BATCH_MESSAGES_PER_CORE
        return {
            "maxOffsetsPerTrigger": str(max_offsets),
            **self._reader_settings(spark),
        }

    def _reader_settings(self, spark: SparkSession) -> dict[str, str]:
        # minPartitions splits hot partitions into offset ranges so they are parsed in parallel.
        num_cores = spark.sparkContext.defaultParallelism
        return self._settings(subscribe=self.name, minPartitions=str(num_cores))

    def _settings(self, **defaults: str) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.brokers, **defaults, **self.options}


@dataclass(frozen=True)
class FolderTopic:
    """A topic stored as Parquet in ``root/name``, for replays and deployments without Kafka."""

    name: str
    root: str

    def __post_init__(self) -> None:
        _validate_topic_name(self.name)

    @property
    def folder(self) -> str:
        """The directory containing the topic's messages."""
        return f"{self.root}/{self.name}"

    def publish(self, lines: DataFrame) -> None:
        """Append the ``line`` column. Each write task creates a new topic partition."""
        max_partition = (
            self.read(lines.sparkSession).agg(F.max("topic_partition")).first()[0]
        )
        next_partition = 0 if max_partition is None else max_partition + 1
        lines.select(
            (F.monotonically_increasing_id() % _ROWS_PER_TASK).alias("msg_offset"),
            (F.spark_partition_id().cast("bigint") + next_partition).alias(
                "topic_partition"
            ),
            F.lit(None).cast("binary").alias("msg_key"),
            F.col("line").cast("binary").alias("payload"),
            from_instant(F.current_timestamp()).alias("arrived_at"),
        ).write.mode("append").parquet(self.folder)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all messages published so far."""
        filesystem.make_folder(spark, self.folder)
        return spark.read.schema(MESSAGE_SCHEMA).parquet(self.folder)

    def stream(self, spark: SparkSession) -> DataFrame:
        """Read the topic as a stream. A consumer may start before anything is published."""
        filesystem.make_folder(spark, self.folder)
        return stream_folder(spark, self.folder, MESSAGE_SCHEMA)


@dataclass(frozen=True)
class TextTopic(FolderTopic):
    """A topic stored as plain or compressed log files in ``root/name``, e.g. by a log shipper.

    A line's arrival time is its file's modification time. Its partition and offset are null.
    """

    def publish(self, lines: DataFrame) -> None:
        """Append the ``line`` column as new files."""
        lines.select("line").write.mode("append").text(self.folder)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the lines of all existing files as messages."""
        return self._messages(spark, streaming=False)

    def stream(self, spark: SparkSession) -> DataFrame:
        """Stream lines from new files. Each file is read once, so it must be written atomically."""
        return self._messages(spark, streaming=True)

    def _messages(self, spark: SparkSession, streaming: bool) -> DataFrame:
        filesystem.make_folder(spark, self.folder)
        return read_log_files(spark, self.folder, streaming).select(
            F.lit(None).cast("bigint").alias("msg_offset"),
            F.lit(None).cast("bigint").alias("topic_partition"),
            F.lit(None).cast("binary").alias("msg_key"),
            F.col("raw_line").cast("binary").alias("payload"),
            from_instant("_metadata.file_modification_time").alias("arrived_at"),
        )


Topic = KafkaTopic | FolderTopic
