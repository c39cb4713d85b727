"""Collect execution metrics for a block of code from the Spark event log."""

from __future__ import annotations

import json
import uuid
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from pathlib import Path

from pyspark.sql import SparkSession


@dataclass
class ExecutionMetrics:
    """File I/O row counts, shuffle metrics and the final physical plan of each query.

    ``most_rows_held`` is the maximum input row count of any task that used execution memory to
    sort, aggregate or join. ``most_rows_written`` is the most rows any one task wrote to files.
    """

    rows_read: int = 0
    rows_written: int = 0
    rows_shuffled: int = 0
    bytes_shuffled: int = 0
    most_rows_held: int = 0
    most_rows_written: int = 0
    plans: dict[int, dict] = field(default_factory=dict)
    metrics: Counter[int] = field(default_factory=Counter)

    def steps(self, substring: str) -> list[dict]:
        """Return the plan nodes whose description contains ``substring``."""
        nodes = list(self.plans.values())
        for node in nodes:
            nodes += node["children"]
        return [node for node in nodes if substring in node["simpleString"]]

    def rows_from(self, dataset: str) -> int:
        """Return the total output row count across all scans of a dataset."""
        accumulator_ids = {
            metric["accumulatorId"]
            for node in self.steps(f"{dataset}.parquet")
            for metric in node["metrics"]
            if node["nodeName"].startswith("Scan parquet")
            and "output rows" in metric["name"]
        }
        return sum(self.metrics[accumulator_id] for accumulator_id in accumulator_ids)


@contextmanager
def logged_work(
    spark: SparkSession, folder: Path, streams_only: bool = False
) -> Iterator[ExecutionMetrics]:
    """Write the block's event log under ``folder``. The yielded metrics are populated on exit."""
    jvm = spark._jvm
    sc = spark._jsc.sc()
    log_name = uuid.uuid4().hex
    conf = sc.getConf().set("spark.eventLog.compress", "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        log_name,
        jvm.scala.Option.empty(),
        jvm.java.net.URI(folder.as_uri()),
        conf.set("spark.eventLog.rolling.enabled", "false"),
    )
    listener.start()
    sc.listenerBus().waitUntilEmpty()
    sc.addSparkListener(listener)
    stats = ExecutionMetrics()
    try:
        yield stats
    finally:
        sc.listenerBus().waitUntilEmpty()
        sc.removeSparkListener(listener)
        listener.stop()
    stage_ids = set()
    for event in map(json.loads, (folder / log_name).read_bytes().splitlines()):
        if "Stage IDs" in event:
            if not streams_only or "sql.streaming.queryId" in event["Properties"]:
                stage_ids.update(event["Stage IDs"])
        elif "Task Metrics" in event and event["Stage ID"] in stage_ids:
            stats.rows_read += event["Task Metrics"]["Input Metrics"]["Records Read"]
            rows_written = event["Task Metrics"]["Output Metrics"]["Records Written"]
            stats.rows_written += rows_written
            stats.most_rows_written = max(stats.most_rows_written, rows_written)
            shuffle_write_metrics = event["Task Metrics"]["Shuffle Write Metrics"]
            stats.rows_shuffled += shuffle_write_metrics["Shuffle Records Written"]
            stats.bytes_shuffled += shuffle_write_metrics["Shuffle Bytes Written"]
            if event["Task Metrics"]["Peak Execution Memory"]:
                input_rows = event["Task Metrics"]["Input Metrics"]["Records Read"]
                shuffle_read_rows = event["Task Metrics"]["Shuffle Read Metrics"][
                    "Total Records Read"
                ]
                stats.most_rows_held = max(
                    stats.most_rows_held, input_rows + shuffle_read_rows
                )
            for accumulator in event["Task Info"]["Accumulables"]:
                if accumulator["Name"] == "number of output rows":
                    stats.metrics[accumulator["ID"]] += int(accumulator["Update"])
        elif "sparkPlanInfo" in event:
            stats.plans[event["executionId"]] = event["sparkPlanInfo"]
