"""Reader for rotated log files, plain or compressed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.sources.datasets import bounded_stream_reader


def read_log_files(
    spark: SparkSession, log_dir: str, streaming: bool = False
) -> DataFrame:
    """Recursively read the text files under ``log_dir`` as ``file_name`` and ``raw_line``.

    Lines are delimited by line feeds only, so a stray carriage return does not split a line.
    Invalid UTF-8 bytes are replaced with U+FFFD.
    """
    reader = bounded_stream_reader(spark) if streaming else spark.read
    df = reader.schema("value string").text(
        log_dir, lineSep="\n", recursiveFileLookup=True
    )
    # Spark URI-encodes the file name. Escape literal plus signs so they don't decode to spaces.
    file_name = F.url_decode(F.replace("_metadata.file_name", F.lit("+"), F.lit("%2B")))
    return df.select(
        file_name.alias("file_name"), F.make_valid_utf8("value").alias("raw_line")
    )
