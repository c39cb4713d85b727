"""Replay a recorded table as a stream, delivering chunks in a controlled order."""

from __future__ import annotations

import math
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loglens.functions.arithmetic import widen_to_decimal
from loglens.operators.joins import broadcast_if_small
from loglens.session import materialize
from loglens.sources import filesystem
from loglens.sources.datasets import bounded_stream_reader

_ROWS_PER_CORE = 2_000_000


class ReplaySource:
    """A file-based streaming source that receives new rows between query runs."""

    def __init__(self, spark: SparkSession, folder: str, schema: StructType) -> None:
        self._spark = spark
        self._folder = folder
        self._schema = schema

    def deliver(self, df: DataFrame) -> None:
        """Append ``df`` to the source directory for the next run to read."""
        df.write.mode("append").parquet(self._folder)

    def deliver_in_order(
        self, df: DataFrame, time_col: str, min_parts: int
    ) -> Iterator[int]:
        """Deliver ``df`` in time order as parts of roughly equal size, one per iteration.

        Uses ``min_parts`` parts, or more if a part would exceed the batch size limit.
        """
        num_cores = self._spark.sparkContext.defaultParallelism
        num_parts = max(min_parts, math.ceil(df.count() / (num_cores * _ROWS_PER_CORE)))
        partitioned = df.repartitionByRange(num_parts * num_cores, time_col)
        numbered = partitioned.withColumn(
            "part", F.floor(F.spark_partition_id() / num_cores)
        )
        with filesystem.staging_folder(
            self._spark, f"{self._folder}-waiting"
        ) as staging_dir:
            numbered.write.mode("append").partitionBy("part").parquet(staging_dir)
            staged_parts = filesystem.list_folder(self._spark, staging_dir)
            for part in (i for i in range(num_parts) if f"part={i}" in staged_parts):
                filesystem.move(
                    self._spark, f"{staging_dir}/part={part}", f"{self._folder}/{part}"
                )
                yield part

    def stream(self, whole_deliveries: bool = False) -> DataFrame:
        """Read the delivered rows as a stream.

        Set ``whole_deliveries`` when order matters. Files within a delivery are unordered, so it
        must not be split across batches.
        """
        reader = (
            self._spark.readStream
            if whole_deliveries
            else bounded_stream_reader(self._spark)
        )
        return reader.schema(self._schema).parquet(
            self._folder, recursiveFileLookup=True
        )


def split_by_offset_midpoint(messages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split messages into those at or below their partition's offset midpoint and those above."""
    offset = widen_to_decimal(F.col("msg_offset"))
    bound_sums = messages.groupBy("topic_partition").agg(
        (widen_to_decimal(F.min("msg_offset")) + F.max("msg_offset")).alias("ends")
    )
    joined = messages.join(
        broadcast_if_small(materialize(bound_sums)), "topic_partition"
    )
    is_first_half = offset * 2 <= F.col("ends")
    return joined.filter(is_first_half).drop("ends"), joined.filter(
        ~is_first_half
    ).drop("ends")
