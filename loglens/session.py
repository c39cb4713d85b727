"""Spark session setup and helpers for storing intermediate data in a shared directory."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loglens.sources.filesystem import staging_folder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Target number of values (rows times columns) per sort or aggregation task.
TASK_SIZE_SETTING = "spark.loglens.valuesPerTask"

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    # Let Spark clean up this session's checkpoints once they are no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing the Python call site of every column expression doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def build_session(name: str = "loglens") -> SparkSession:
    """Get or create a session. The master and cluster sizing are left to ``spark-submit``."""
    spark = (
        SparkSession.builder.appName(name).config(map=SESSION_SETTINGS).getOrCreate()
    )
    # With Spark's default, a single machine would commit 200 state stores per micro-batch.
    if (
        _is_local(spark)
        and spark.conf.get("spark.sql.shuffle.partitions", None) is None
    ):
        spark.conf.set(
            "spark.sql.shuffle.partitions", spark.sparkContext.defaultParallelism
        )
    return spark


def shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, which all executors must be able to access.

    Only local sessions fall back to a temporary directory. On a cluster, that directory would be
    local to each node and would be lost with its executor.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not _is_local(spark):
        raise ValueError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="loglens-"))
    return sc.getCheckpointDir()


def new_work_dir(spark: SparkSession, name: str) -> str:
    """Return a unique path in the shared directory, for jobs without an output directory."""
    return f"{shared_folder(spark)}/loglens/{name}-{uuid.uuid4().hex}"


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame the optimizer knows is empty, so it can prune joins and unions with it."""
    null_columns = [
        F.lit(None).cast(field.dataType).alias(field.name) for field in schema
    ]
    return spark.range(0).select(null_columns).limit(0)


def estimate_num_partitions(rows: DataFrame) -> int:
    """Count ``rows`` and estimate how many partitions are needed for each to fit in memory.

    File and shuffle sizes are unreliable here: highly compressible rows are much larger in memory.
    """
    values_per_task = int(rows.sparkSession.conf.get(TASK_SIZE_SETTING, "6000000"))
    return rows.count() * len(rows.columns) // values_per_task + 1


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory so the result survives executor loss."""
    spark = rows.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(shared_folder(spark))
    return rows.checkpoint()


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that materializes DataFrames as temporary tables scoped to the block.

    Use it instead of :func:`materialize` for iterative self-joins. A checkpoint inherits its plan's
    size estimate, which each self-join squares, until multiplying the estimates stalls the planner.
    """
    with staging_folder(spark, f"{shared_folder(spark)}/loglens") as scratch_dir:

        def materialize_to_parquet(rows: DataFrame) -> DataFrame:
            path = f"{scratch_dir}/{uuid.uuid4().hex}"
            rows.write.parquet(path)
            return spark.read.schema(rows.schema).parquet(path)

        yield materialize_to_parquet


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of the block, leaving an existing cache untouched."""
    storage_level = rows.storageLevel
    if storage_level.useMemory or storage_level.useDisk:
        yield rows
        return
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
