"""Merge-on-read Parquet tables with a primary key, where write cost scales with the rows changed.

The *base* table is partitioned by the day, hour or minute of a time column. Each change set is
written alongside it as a small dataset, and readers resolve each key to one row. Change sets are
periodically *compacted* into the affected partitions. A table supports one writer at a time.
"""

from __future__ import annotations

import json
import math
from collections.abc import Collection, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import datetime
from typing import Literal

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loglens.functions.times import MINUTE, to_naive_utc, moment, period_index
from loglens.operators.spans import ActiveTimeRanges, Span, minute_number, overlaps
from loglens.session import cached, empty_dataframe, estimate_num_partitions
from loglens.sources import filesystem

# Session settings: the partition granularity of new tables, and the number of pending change sets
# that triggers compaction.
PERIOD_SETTING = "spark.loglens.tablePeriod"
FOLD_SETTING = "spark.loglens.changesPerFold"

# Datetime fields concatenated into a partition value, e.g. 2021102813. Minute granularity is meant
# for tables whose rows expire: the values repeat every hour, so the same 60 partitions are reused.
PERIODS = {
    "day": ("year", "month", "day"),
    "hour": ("year", "month", "day", "hour"),
    "minute": ("minute",),
}
_UNDATED = -1

# Spark cannot skip Parquet pages on timestamp_ntz filters, so files also store minutes as integers.
_MINUTES = "_first_minute bigint, _last_minute bigint"

FILE_BYTES = 128 << 20

# Files may grow to this multiple of the target size, so a few extra rows don't create another file.
_FILE_SLACK = 1.25

# Hash buckets per partition on write. AQE coalesces small buckets and splits large ones.
_PARTS_PER_PERIOD = 32


@dataclass(frozen=True)
class Layout:
    """A table's schema, primary key, time column and partition granularity.

    ``wins`` resolves conflicts between rows with the same key. ``newest`` keeps the last row
    written and requires both rows to have the same time. ``greatest`` and ``least`` compare the
    non-key columns in schema order. For interval rows, ``start`` names the start time column and
    ``time`` names the end time column.
    """

    schema: str
    key: tuple[str, ...]
    time: str | None = None
    period: str = "day"
    wins: Literal["newest", "greatest", "least"] = "newest"
    start: str | None = None

    @property
    def change_schema(self) -> str:
        """The change set schema: the table's columns, a sequence number and a tombstone flag."""
        return f"{self.schema}, _turn bigint, _removed boolean"


def overwriting_partitions(df: DataFrame, *partition_cols: str) -> DataFrameWriter:
    """Return a writer that overwrites only the partitions present in ``df``."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    return writer.partitionBy(*partition_cols)


def write_batch_partition(
    df: DataFrame, path: str, batch_id: int, *partition_cols: str
) -> None:
    """Write a micro-batch to an unkeyed table. A replay overwrites the previous attempt."""
    batch_df = df.withColumn("batch_id", F.lit(batch_id))
    overwriting_partitions(batch_df, *partition_cols, "batch_id").parquet(path)


class KeyedTable:
    """A Parquet table whose upserts can be safely retried after a failure.

    ``period`` applies only to new tables; an existing table keeps its partition granularity.
    """

    def __init__(
        self, spark: SparkSession, path: str, layout: Layout, period: str | None = None
    ) -> None:
        self.spark = spark
        self.path = filesystem.qualify_path(spark, path)
        self.changes_path = f"{self.path}/_changes/waiting"
        self.layout = layout
        self.schema = StructType.fromDDL(layout.schema)
        self.columns = self.schema.fieldNames()
        self.period = self._choose_period(
            period or spark.conf.get(PERIOD_SETTING, layout.period)
        )
        self.partition_column = f"utc_{self.period}"
        self._journal = f"{self.path}/_journal"

    def periods(self) -> set[int]:
        """Return the partition values that have a directory in the base table."""
        return self._periods_in(self.path)

    def is_new(self) -> bool:
        """Return True if no row has ever been written."""
        return not self.periods() and not self._unfinished()

    def read(
        self, since: datetime | None = None, until: datetime | None = None
    ) -> DataFrame:
        """Read rows within the optional inclusive time bounds, plus rows with a null time."""
        return self.read_spans([(since, until)])

    def read_spans(self, spans: Sequence[Span]) -> DataFrame:
        """Read rows that overlap any of ``spans``, plus rows with a null time."""
        roots, pending = dict.fromkeys(self.periods(), self.path), self._unfinished()
        if pending:
            roots = {
                period: self.path for period in roots.keys() - set(pending["periods"])
            }
            roots |= dict.fromkeys(
                self._periods_in(pending["staged"]), pending["staged"]
            )
        periods = [period for period in sorted(roots) if self._can_hold(period, spans)]
        time = self._time()
        time_filter = time.isNull() | overlaps(self._start(), time, spans)
        base_df = self._scan(periods, roots, spans).filter(time_filter)
        if pending or not self._waiting():
            return base_df
        if self.layout.wins != "newest":
            candidates_df = self._scan(roots, roots).union(
                self._changes().select(self.columns)
            )
            return self._extremes(candidates_df).filter(time_filter)
        return self._changed(base_df, self._changes().filter(time_filter))

    def append(self, df: DataFrame) -> None:
        """Append ``df`` to the base table without checking for duplicate keys."""
        self.recover()
        self._write(df, self.path)

    def insert_missing(self, df: DataFrame, file_bytes: int | None = None) -> None:
        """Insert rows whose key is not in the table. Rows with equal keys must have equal times.

        If ``file_bytes`` is set, the input is also deduplicated by key, and each partition that
        receives rows is compacted into files of about that size.
        """
        self.fold()
        if file_bytes is not None:
            self._compact_in(df, file_bytes)
            return
        if self.is_new():
            self._write(df, self.path, compact=self.period != "day")
            return
        with cached(df):
            existing_df = self.read_spans(ActiveTimeRanges(df, self._time()).spans())
            # The semi join comes first because it, unlike the anti join, can broadcast the batch.
            new_df = self._matching(
                df, self._matching(existing_df, df, "left_semi"), "left_anti"
            )
            self._write(new_df, self.path)

    def upsert(self, df: DataFrame) -> None:
        """Upsert ``df`` by key without reading existing rows. Conflicts follow ``layout.wins``."""
        self.replace(None, df if self.layout.wins == "newest" else self._extremes(df))

    def replace(self, deletes_df: DataFrame | None, df: DataFrame) -> None:
        """Delete rows matching ``deletes_df`` on key and time and add ``df``, as one change set."""
        self.recover()
        if self.is_new():
            self._write(df, self.path)
            return
        change_id = self._waiting() + 1
        change_df = self._typed(df).withColumn("_removed", F.lit(False))
        if deletes_df is not None:
            id_cols = [
                col
                for col in self.columns
                if col in (*self.layout.key, self.layout.time)
            ]
            tombstones_df = deletes_df.select(*id_cols, F.lit(True).alias("_removed"))
            change_df = change_df.unionByName(tombstones_df, allowMissingColumns=True)
        change_df = change_df.withColumn(
            "_turn", 2 * change_id - F.col("_removed").cast("bigint")
        )
        with filesystem.staging_folder(self.spark, f"{self.path}/_staged") as staged:
            change_df.hint("rebalance").write.parquet(staged_path := f"{staged}/change")
            if (
                not self.spark.read.schema(change_df.schema)
                .parquet(staged_path)
                .isEmpty()
            ):
                filesystem.move(
                    self.spark, staged_path, f"{self.changes_path}/{change_id}"
                )
        if self._waiting() >= int(self.spark.conf.get(FOLD_SETTING, "60")):
            self.fold()

    def merge(self, df: DataFrame) -> None:
        """Combine :meth:`upsert` and :meth:`fold`, for changes too large to merge on read."""
        self.fold()
        if self.is_new() or self.layout.wins != "newest":
            self.upsert(df)
            self.fold()
            return
        with filesystem.staging_folder(self.spark, f"{self.path}/_staged") as staged:
            self._write(df, staged)
            if periods := self._periods_in(staged):
                new_df = self._scan(periods, dict.fromkeys(periods, staged))
                unmatched_df = self._matching(
                    self._scan(periods & self.periods()), new_df, "left_anti"
                )
                self._write(unmatched_df, staged)
                self._commit(staged, periods)

    def fold(self) -> None:
        """Compact pending changes into the base table, so readers no longer have to merge them."""
        self.recover()
        if self._waiting():
            self._rewrite(periods := self._changed_periods(), self._current(periods))

    def purge_through(self, cutoff: datetime) -> None:
        """Delete rows with a time at or before ``cutoff`` by rewriting the affected partitions."""
        self.recover()
        is_expired = (self._time() <= moment(cutoff)) & self._time().isNotNull()
        if periods := self._periods_of(self.read(until=cutoff).filter(is_expired)):
            periods |= self._changed_periods()
            self._rewrite(periods, self._current(periods).filter(~is_expired))

    def recover(self) -> None:
        """Finish a rewrite that an earlier run had staged but not fully published."""
        if pending := self._unfinished():
            self._publish(**pending)

    def _waiting(self) -> int:
        return sum(
            map(str.isdigit, filesystem.list_folder(self.spark, self.changes_path))
        )

    def _changes(self) -> DataFrame:
        reader = self.spark.read.schema(self.layout.change_schema)
        return reader.parquet(self.changes_path, recursiveFileLookup=True)

    def _changed(self, base_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        latest = F.max_by(F.struct(*self.columns, "_removed"), "_turn").alias("last")
        upserts_df = (
            changes_df.groupBy(*self.layout.key)
            .agg(latest)
            .select("last.*")
            .filter("NOT _removed")
        )
        return self._matching(base_df, changes_df, "left_anti").union(
            upserts_df.select(self.columns)
        )

    def _extremes(self, df: DataFrame) -> DataFrame:
        key = self.layout.key
        agg_fn = F.max if self.layout.wins == "greatest" else F.min
        value_struct = F.struct(*[col for col in self.columns if col not in key])
        deduped_df = (
            df.groupBy(*key)
            .agg(agg_fn(value_struct).alias("best"))
            .select(*key, "best.*")
        )
        return deduped_df.select(self.columns)

    def _changed_periods(self) -> set[int]:
        if not self._waiting():
            return set()
        affected_df = self._changes().select(self.columns)
        if self.layout.wins != "newest":
            matched_df = self._matching(
                self._scan(self.periods()), affected_df, "left_semi"
            )
            affected_df = affected_df.union(matched_df)
        return self._periods_of(affected_df)

    def _current(self, periods: set[int]) -> DataFrame:
        """Read ``periods`` with pending changes applied. It must cover every changed partition."""
        base_df = self._scan(periods & self.periods())
        if not self._waiting():
            return base_df
        if self.layout.wins != "newest":
            return self._extremes(base_df.union(self._changes().select(self.columns)))
        return self._changed(base_df, self._changes())

    def _compact_in(self, df: DataFrame, file_bytes: int) -> None:
        with filesystem.staging_folder(self.spark, f"{self.path}/_staged") as staged:
            self._write(self._one_per_missing_key(df), staged, compact=False)
            if periods := self._periods_in(staged):
                self._copy(periods & self.periods(), self.path, staged, "append")
                self._commit(staged, periods, file_bytes)

    def _one_per_missing_key(self, df: DataFrame) -> DataFrame:
        """Deduplicate ``df`` by key and drop keys already in the table, in a single shuffle."""
        key = self.layout.key
        candidates_df = self._typed(df).withColumn("_stored", F.lit(False))
        if not self.is_new():
            existing_df = self.read_spans(ActiveTimeRanges(df, self._time()).spans())
            existing_keys_df = existing_df.select(*key, F.lit(True).alias("_stored"))
            candidates_df = candidates_df.unionByName(
                existing_keys_df, allowMissingColumns=True
            )
        row_num = F.row_number().over(
            Window.partitionBy(*key).orderBy(F.desc("_stored"))
        )
        ranked_df = candidates_df.repartitionByRange(
            estimate_num_partitions(candidates_df), *key
        ).withColumn("_place", row_num)
        return ranked_df.filter("_place = 1 AND NOT _stored").select(self.columns)

    def _rewrite(self, periods: set[int], df: DataFrame) -> None:
        with filesystem.staging_folder(self.spark, f"{self.path}/_staged") as staged:
            self._write(df, staged)
            self._commit(staged, periods)

    def _commit(
        self, staged: str, periods: set[int], file_bytes: int | None = None
    ) -> None:
        # An interrupted overwrite can leave a partition with neither its old nor its new files, so
        # the new data, including all pending changes, is staged and journaled first.
        # Readers then use the staged copy, and recover() completes the overwrite.
        entry = {"staged": staged, "periods": sorted(periods), "file_bytes": file_bytes}
        filesystem.write_text(self.spark, self._journal, json.dumps(entry) + "\n")
        self._publish(**entry)

    def _unfinished(self) -> dict | None:
        entry = filesystem.read_text(self.spark, self._journal)
        return json.loads(entry) if entry.endswith("\n") else None

    def _publish(
        self, staged: str, periods: Collection[int], file_bytes: int | None = None
    ) -> None:
        staged_periods = self._periods_in(staged)
        if file_bytes is None:
            self._sort_into_base(staged_periods, staged)
        else:
            self._copy(staged_periods, staged, self.path, "overwrite", file_bytes)
        # Partition overwrite skips partitions with no remaining rows, so clear those explicitly.
        stale_dirs = [
            self._folder(p, self.path)
            for p in self.periods() & set(periods) - staged_periods
        ]
        if self._waiting():
            stale_dirs.append(self.changes_path)
        for stale_dir in stale_dirs:
            empty_dataframe(self.spark, self.schema).write.mode("overwrite").parquet(
                stale_dir
            )
        filesystem.write_text(self.spark, self._journal, "")

    def _sort_into_base(self, periods: set[int], staged: str) -> None:
        sort_cols = [self.partition_column, *self.layout.key]
        df = self._scan(periods, dict.fromkeys(periods, staged))
        num_files = filesystem.size_in_bytes(self.spark, staged) // FILE_BYTES + 1
        num_tasks = max(num_files, estimate_num_partitions(df))
        sorted_df = (
            self._placed(df)
            .repartitionByRange(num_tasks, *sort_cols)
            .sortWithinPartitions(sort_cols)
        )
        overwriting_partitions(sorted_df, self.partition_column).parquet(self.path)

    def _copy(
        self,
        periods: set[int],
        source: str,
        target: str,
        mode: str,
        file_bytes: int | None = None,
    ) -> None:
        """Copy partitions from ``source`` to ``target``, in files of about ``file_bytes`` if set.

        A partitioned write would sort all rows in each file, so each partition gets its own job.
        """

        def copy_partition(period: int) -> None:
            partition_dir = self._folder(period, source)
            df = self._files(partition_dir)
            writer = df.write
            if file_bytes is not None:
                num_files = (
                    filesystem.size_in_bytes(self.spark, partition_dir) / file_bytes
                )
                max_rows = math.ceil(_FILE_SLACK * df.count() / num_files)
                writer = df.coalesce(math.ceil(num_files)).write.option(
                    "maxRecordsPerFile", max_rows
                )
            writer.parquet(self._folder(period, target), mode)

        with ThreadPoolExecutor(self.spark.sparkContext.defaultParallelism) as pool:
            # Concurrent jobs each need their own copy of the caller's Spark local properties.
            futures = [
                pool.submit(inheritable_thread_target(self.spark)(copy_partition), p)
                for p in periods
            ]
        for future in futures:
            future.result()

    def _write(self, df: DataFrame, root: str, compact: bool = True) -> None:
        output_df = self._placed(df)
        if compact:
            bucket = F.pmod(F.xxhash64(*self.layout.key), _PARTS_PER_PERIOD)
            bucketed_df = output_df.withColumn("_part", bucket)
            output_df = bucketed_df.hint(
                "rebalance", self.partition_column, "_part"
            ).drop("_part")
        writer = output_df.sortWithinPartitions(
            self.partition_column, *self.layout.key
        ).write
        writer.mode("append").partitionBy(self.partition_column).parquet(root)

    def _typed(self, df: DataFrame) -> DataFrame:
        return df.select(
            [F.col(field.name).cast(field.dataType) for field in self.schema]
        )

    def _placed(self, df: DataFrame) -> DataFrame:
        return self._typed(df).withColumns(
            {
                "_first_minute": period_index(self._start(), MINUTE),
                "_last_minute": period_index(self._time(), MINUTE),
                self.partition_column: self._period_of_row(),
            }
        )

    def _scan(
        self,
        periods: Collection[int],
        roots: dict[int, str] | None = None,
        spans: Sequence[Span] = ((None, None),),
    ) -> DataFrame:
        if not periods:
            return empty_dataframe(self.spark, self.schema)
        partition_dirs = [
            self._folder(p, roots[p] if roots else self.path) for p in periods
        ]
        df = self._files(*sorted(partition_dirs))
        start = F.col("_first_minute")
        end = F.col("_last_minute")
        minute_filter = end.isNull() | overlaps(start, end, spans, minute_number)
        return df.filter(minute_filter).select(self.columns)

    def _files(self, *paths: str) -> DataFrame:
        return self.spark.read.schema(f"{self.layout.schema}, {_MINUTES}").parquet(
            *paths
        )

    def _folder(self, period: int, root: str) -> str:
        return f"{root}/{self.partition_column}={period}"

    def _matching(self, df: DataFrame, other_df: DataFrame, how: str) -> DataFrame:
        key = self.layout.key
        other_keys_df = other_df.select(*key).toDF(*[f"other_{col}" for col in key])
        return df.join(
            other_keys_df, [F.equal_null(col, f"other_{col}") for col in key], how
        )

    def _time(self) -> Column:
        return F.col(self.layout.time) if self.layout.time else moment(None)

    def _start(self) -> Column:
        return F.col(self.layout.start) if self.layout.start else self._time()

    def _number(self, time: datetime) -> int:
        return int(
            "".join(
                f"{getattr(to_naive_utc(time), field):02}"
                for field in PERIODS[self.period]
            )
        )

    def _can_hold(self, period: int, spans: Sequence[Span]) -> bool:
        if period == _UNDATED or "year" not in PERIODS[self.period]:
            return True
        return any(
            (since is None or self._number(since) <= period)
            and (until is None or self.layout.start or period <= self._number(until))
            for since, until in spans
        )

    def _period_of_row(self) -> Column:
        partition_value = F.lit(0).cast("bigint")
        for field in PERIODS[self.period]:
            partition_value = partition_value * 100 + F.call_function(
                field, self._time()
            )
        return F.coalesce(partition_value, F.lit(_UNDATED))

    def _periods_of(self, df: DataFrame) -> set[int]:
        """Collect the distinct partition values in ``df``, bounded by time range, not row count."""
        return set(df.agg(F.collect_set(self._period_of_row())).first()[0])

    def _periods_in(self, root: str) -> set[int]:
        prefix = f"{self.partition_column}="
        names = filesystem.list_folder(self.spark, root)
        return {
            int(name.removeprefix(prefix)) for name in names if name.startswith(prefix)
        }

    def _choose_period(self, requested: str) -> str:
        if requested not in PERIODS:
            raise ValueError(
                f"a table's period must be one of {list(PERIODS)}, not {requested!r}"
            )
        in_use = {
            name.partition("=")[0]
            for name in filesystem.list_folder(self.spark, self.path)
        }
        return next(
            (period for period in PERIODS if f"utc_{period}" in in_use), requested
        )
