"""Test joins with an input too large to broadcast and a hot key holding half the rows."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from loglens.operators import joins
from loglens.session import configured
from tests.support import get_physical_plan

ROWS = 100_000


@pytest.fixture
def small_limits(spark):
    """Configure broadcast and AQE thresholds so Spark plans small inputs like large ones."""
    conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }
    with configured(spark, conf):
        yield


@pytest.mark.parametrize(("length", "broadcast"), [(10, True), (100_000, False)])
def test_broadcast_depends_on_measured_bytes(spark, small_limits, length, broadcast):
    lookup_df = spark.range(1000).selectExpr(
        "id", f"repeat(string(id), {length} div 3) AS text"
    )
    plan = get_physical_plan(
        spark.range(10).join(joins.broadcast_if_small(lookup_df), "id")
    )
    assert ("BroadcastHashJoin" in plan) == broadcast


def test_group_totals_split_skewed_partition_unlike_plain_join(spark, small_limits):
    def collect_with_max_partition_size(result_df):
        rows = result_df.select("id", "count", F.spark_partition_id()).collect()
        return sorted(row[:2] for row in rows), max(
            Counter(row[2] for row in rows).values()
        )

    df = spark.range(ROWS, numPartitions=8).withColumn(
        "key", F.expr("if(id % 2 = 0, 0, id)")
    )
    plain_rows, plain_max_size = collect_with_max_partition_size(
        df.join(df.groupBy("key").count(), "key")
    )
    split_rows, split_max_size = collect_with_max_partition_size(
        joins.with_group_totals(df, ["key"], count=F.count("*"))
    )
    assert split_rows == plain_rows
    assert split_max_size < ROWS / 5 < ROWS / 2 < plain_max_size
