"""Column expressions and DataFrame transformations shared by the operators."""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 2 << 20


def get_tokenizer_path(name: str) -> str:
    """Return the path of a vocabulary file under ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches at a few megabytes, unless the session already sets a limit.

    Vectorized code needs tens of bytes per byte of text, so this bounds Python worker memory.
    """
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, _BATCH_BYTES)


def sanitize_text(col_name: str) -> Column:
    """Cast a column to string, replacing null with an empty string and bad UTF-8 with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(F.col(col_name).cast("string")), F.lit(""))


def count_matches(text: Column, pattern: str) -> Column:
    """Count the matches of the regex ``pattern`` in ``text``."""
    return F.regexp_count(text, F.lit(pattern)).cast("long")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once however often ``body`` references it."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def temp_column_names(count: int) -> list[str]:
    """Generate unique temporary column names that won't collide with the caller's columns."""
    return [f"_{uuid.uuid4().hex}" for _ in range(count)]


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of ``struct`` as top-level columns, replacing any with the same names."""
    [struct_col] = temp_column_names(1)
    df = df.withColumn(struct_col, struct)
    fields = df.schema[struct_col].dataType.fieldNames()
    return df.withColumns({field: F.col(struct_col)[field] for field in fields}).drop(
        struct_col
    )


def apply_preserving_columns(
    df: DataFrame,
    input_cols: Sequence[str],
    transform: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply ``transform`` and return the original columns of ``df``.

    Columns not in ``input_cols`` are temporarily renamed to avoid name collisions.
    """
    temp_names = temp_column_names(len(df.columns))
    aliases = [
        name if name in input_cols else temp
        for name, temp in zip(df.columns, temp_names)
    ]
    return transform(df.toDF(*aliases)).select(aliases).toDF(*df.columns)


def hash_prefix(spark: SparkSession, hash_col: Column) -> Column:
    """Bucket a 64-bit hash by its leading bits, in order, with about one per shuffle partition."""
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return F.shiftright(hash_col, 64 - num_partitions.bit_length())


def with_prefix_sum(
    df: DataFrame,
    output_col: str,
    value: Column,
    keys: Sequence[Column],
    order: Sequence[Column],
) -> DataFrame:
    """Add the exclusive prefix sum of ``value``, partitioned by the first of ``keys``.

    Rows are ordered by the remaining ``keys``, from coarse to fine, and then by ``order``. Only the
    finest partition has to fit in a task, because partition totals are accumulated recursively.
    """
    group, amount, offset = temp_column_names(3)
    fields = [key.alias(f"part{depth}") for depth, key in enumerate(keys)]
    df = df.withColumns({group: F.struct(*fields), amount: value})
    *parent_keys, leaf_key = [
        F.col(group)[f"part{depth}"] for depth in range(len(keys))
    ]
    if parent_keys:
        totals = df.groupBy(group).agg(F.sum(amount).alias("total"))
        offsets = with_prefix_sum(
            totals, offset, F.col("total"), parent_keys, [leaf_key]
        )
        df = df.join(offsets.drop("total"), group)
    window = (
        Window.partitionBy(group)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    prefix_sum = (
        F.sum(amount).over(window)
        - F.col(amount)
        + (F.col(offset) if parent_keys else 0)
    )
    return df.withColumn(output_col, prefix_sum).drop(group, amount, offset)
