"""Exports for downstream consumers: feeds, panel datasets and run reports.

Each dataset is a partition of the output directory, so an export overwrites only its own
partitions and leaves the rest of the directory untouched.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loglens.session import empty_dataframe
from loglens.sources import filesystem
from loglens.sources.tables import overwriting_partitions

_LOG = logging.getLogger(__name__)

# The JSON writer truncates timestamps to milliseconds by default.
_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'"}


def export_datasets(
    df: DataFrame,
    base_dir: str,
    column: str,
    names: Sequence[str],
    file_format: str = "parquet",
) -> DataFrame:
    """Write ``df`` to one ``column=name`` partition per name in a single pass, and read it back.

    Names with no rows get an empty dataset, so consumers never read a stale export.
    """
    spark = df.sparkSession
    paths = [f"{base_dir}/{column}={name}" for name in names]
    previous_files = [set(filesystem.list_folder(spark, path)) for path in paths]
    overwriting_partitions(df, column).save(base_dir, file_format, **_OPTIONS)
    for path, files in zip(paths, previous_files):
        if set(filesystem.list_folder(spark, path)) == files:
            df.drop(column).limit(0).write.save(path, file_format, "overwrite")
    return read_datasets(spark, df.schema, base_dir, column, names, file_format)


def read_datasets(
    spark: SparkSession,
    schema: StructType,
    base_dir: str,
    column: str,
    names: Sequence[str],
    file_format: str = "parquet",
) -> DataFrame:
    """Read the named datasets, treating any that were never exported as empty."""
    existing = {f"{column}={name}" for name in names} & set(
        filesystem.list_folder(spark, base_dir)
    )
    if not existing:
        return empty_dataframe(spark, schema)
    reader = spark.read.schema(schema).options(basePath=base_dir, **_OPTIONS)
    paths = [f"{base_dir}/{partition}" for partition in sorted(existing)]
    return reader.load(paths, file_format).select(schema.fieldNames())


def export_dataset(df: DataFrame, base_dir: str, name: str) -> DataFrame:
    """Write ``df`` as Parquet to ``base_dir/dataset=name`` and read it back."""
    dataset_df = df.withColumn("dataset", F.lit(name))
    return export_datasets(dataset_df, base_dir, "dataset", [name]).drop("dataset")


def write_report(
    spark: SparkSession, output_dir: str, stats: Mapping[str, object]
) -> None:
    """Log a job's statistics and write them to ``report.json`` in its output directory."""
    report_json = json.dumps(stats, sort_keys=True)
    _LOG.info("%s: %s", output_dir, report_json)
    filesystem.write_text(spark, f"{output_dir}/report.json", report_json + "\n")
