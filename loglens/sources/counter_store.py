"""Counter storage: one keyed Parquet table with a typed view for each of the six metrics."""

from __future__ import annotations

import hashlib
import re
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.metrics import TTL, METRICS, Metric
from loglens.sources import filesystem
from loglens.sources.datasets import SCHEMAS
from loglens.sources.tables import KeyedTable, Layout

COUNTERS = Layout(
    SCHEMAS["stored_counters"],
    key=("metric", "counter_key", "stamped_at"),
    time="stamped_at",
)


class CounterStore:
    """Counters stored at ``path``, queryable in SQL under ``namespace`` once it is created.

    Files are partitioned by time and sorted by metric and key, so a scan for one metric or key
    skips the others. The default ``namespace`` is derived from the path to avoid collisions between
    stores in one catalog. Compaction and purging rewrite every affected partition, so streaming
    jobs need a fine-grained ``period``: ``"minute"`` if counters expire, otherwise ``"hour"``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        namespace: str | None = None,
        period: str | None = None,
    ) -> None:
        self.spark = spark
        self._table = KeyedTable(spark, path, COUNTERS, period)
        self.period = self._table.period
        self._announced: set[int] = set()
        digest = hashlib.sha256(self._table.path.encode()).hexdigest()
        self.namespace = namespace or f"access_log_{digest[:12]}"
        if not re.fullmatch(r"[A-Za-z_][A-Za-z0-9_]*", self.namespace):
            raise ValueError(f"not a plain SQL name: {self.namespace!r}")
        self._catalog_name = f"{self.namespace}.counters"

    def create_tables(self) -> None:
        """Create the namespace, the tables and the six metric views if they do not exist."""
        table = self._table
        name = self._catalog_name
        key = ", ".join(COUNTERS.key)
        base_uri, changes_uri = (
            _quote_sql_string(path) for path in (table.path, table.changes_path)
        )
        filesystem.make_folder(self.spark, table.changes_path)
        for statement in (
            f"CREATE DATABASE IF NOT EXISTS {self.namespace} LOCATION {base_uri}",
            f"""
            CREATE TABLE IF NOT EXISTS {name}_base
                ({COUNTERS.schema}, {table.partition_column} bigint)
            USING parquet PARTITIONED BY ({table.partition_column}) LOCATION {base_uri}
            """,
            f"""
            CREATE TABLE IF NOT EXISTS {name}_changes ({COUNTERS.change_schema})
            USING parquet OPTIONS (recursiveFileLookup true) LOCATION {changes_uri}
            """,
            f"""
            CREATE VIEW IF NOT EXISTS {name} AS
            SELECT {key}, hits FROM {name}_base ANTI JOIN {name}_changes USING ({key})
            UNION ALL SELECT {key}, max_by(hits, _turn) FROM {name}_changes GROUP BY {key}
            """,
        ):
            self.spark.sql(statement)
        for metric in METRICS:
            self.spark.sql(f"""
                CREATE VIEW IF NOT EXISTS {self.namespace}.{metric.name} AS
                SELECT try_cast(counter_key AS {metric.key_type}) AS {metric.key_column},
                       stamped_at AS `timestamp`, hits AS `count`
                FROM {self._catalog_name} WHERE metric = '{metric.name}'
                """)
        self._refresh_catalog()

    def view(self, metric: Metric) -> DataFrame:
        """Return a metric's catalog view, with its typed key, ``timestamp`` and ``count``."""
        return self.spark.table(f"{self.namespace}.{metric.name}")

    def scan(self, metric: Metric | None = None) -> DataFrame:
        """Read all stored counters, optionally filtered to one metric."""
        counters_df = self._table.read()
        return (
            counters_df
            if metric is None
            else counters_df.filter(F.col("metric") == metric.name)
        )

    def unexpired(self, as_of: datetime, ttl_seconds: int = TTL) -> DataFrame:
        """Read the counters that are live at ``as_of``, using partition pruning."""
        since = as_of - timedelta(seconds=ttl_seconds) + timedelta.resolution
        return self._table.read(since, as_of)

    def upsert(self, counters_df: DataFrame) -> None:
        """Upsert totals by metric, key and timestamp. Totals overwrite, so this is idempotent."""
        self._table.upsert(counters_df)
        self._refresh_catalog()

    def merge(self, counters_df: DataFrame) -> None:
        """Like :meth:`upsert`, for batch jobs whose changes are too large to merge on read."""
        self._table.merge(counters_df)
        self._refresh_catalog()

    def expire(self, as_of: datetime, ttl_seconds: int = TTL) -> None:
        """Delete rows that are at least ``ttl_seconds`` old at ``as_of``."""
        self._table.purge_through(as_of - timedelta(seconds=ttl_seconds))
        self._refresh_catalog()

    def _refresh_catalog(self) -> None:
        base_table = f"{self._catalog_name}_base"
        column = self._table.partition_column
        if not self.spark.catalog.tableExists(self._catalog_name):
            return
        if new_periods := self._table.periods() - self._announced:
            specs = " ".join(
                f"PARTITION ({column} = {period})" for period in sorted(new_periods)
            )
            self.spark.sql(f"ALTER TABLE {base_table} ADD IF NOT EXISTS {specs}")
            self._announced |= new_periods
        self.spark.catalog.refreshTable(base_table)
        self.spark.catalog.refreshTable(f"{self._catalog_name}_changes")


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
