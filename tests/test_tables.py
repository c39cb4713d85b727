"""Tests for keyed tables: the rows and partitions a write affects, and crash recovery."""

from __future__ import annotations

from datetime import timedelta, timezone

import pyarrow.parquet as pq
import pytest

from loglens.session import configured
from loglens.sources import tables
from loglens.sources.tables import KeyedTable, Layout
from tests.support import at, make_df, collect_sorted_rows

DAY = 86400
SCHEMA = "name string, time timestamp_ntz, value int"
BY_NAME_AND_TIME = Layout(SCHEMA, key=("name", "time"), time="time")
BY_NAME = Layout(SCHEMA, key=("name",), time="time")
INITIAL_ROWS = [(None, None, 0), ("a", at(0), 1), ("b", at(0), 2), ("c", at(DAY), 3)]


@pytest.fixture
def table(spark, tmp_path):
    seeded_table = KeyedTable(spark, str(tmp_path), BY_NAME_AND_TIME)
    seeded_table.upsert(make_df(spark, INITIAL_ROWS, SCHEMA))
    return seeded_table


def list_parquet_files(directory):
    return sorted(directory.rglob("*.parquet"))


def test_missing_table_reads_as_empty_with_schema(spark, tmp_path):
    empty_df = KeyedTable(spark, str(tmp_path / "none"), BY_NAME).read()
    assert empty_df.collect() == []
    assert empty_df.dtypes == [
        ("name", "string"),
        ("time", "timestamp_ntz"),
        ("value", "int"),
    ]


def test_compaction_rewrites_only_affected_partitions(spark, table, tmp_path):
    unaffected_files = list_parquet_files(tmp_path / "utc_day=20240102")
    changes_df = make_df(
        spark, [("a", at(0), 10), ("d", at(2 * DAY), 4), (None, None, 5)], SCHEMA
    )
    for _ in range(2):
        table.upsert(changes_df)
        assert [row[2] for row in collect_sorted_rows(table.read())] == [5, 10, 2, 3, 4]
    table.fold()
    assert sorted(pq.read_table(tmp_path)["value"].to_pylist()) == [2, 3, 4, 5, 10]
    assert not any("_changes" in file for file in table.read().inputFiles())
    assert (
        unaffected_files
        and list_parquet_files(tmp_path / "utc_day=20240102") == unaffected_files
    )
    assert list_parquet_files(tmp_path / "_staged") == []


def test_insert_missing_preserves_existing_rows(spark, table):
    table.insert_missing(
        make_df(spark, [("a", at(0), 9), (None, None, 9), ("e", at(1), 5)], SCHEMA)
    )
    assert collect_sorted_rows(table.read()) == [*INITIAL_ROWS, ("e", at(1), 5)]


def test_time_range_read_includes_bounds_and_null_timestamps(table):
    assert collect_sorted_rows(table.read(at(DAY), at(DAY))) == [
        INITIAL_ROWS[0],
        INITIAL_ROWS[3],
    ]
    assert collect_sorted_rows(table.read(until=at(DAY - 1))) == INITIAL_ROWS[:3]


def test_upsert_can_move_row_to_another_partition(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), Layout(SCHEMA, ("name",), "time", wins="least")
    )
    table.upsert(make_df(spark, [("a", at(DAY), 1), ("b", at(0), 1)], SCHEMA))
    table.upsert(make_df(spark, [("a", at(5), 2), ("b", at(9), 0)], SCHEMA))
    for _ in range(2):
        assert collect_sorted_rows(table.read()) == [("a", at(5), 2), ("b", at(0), 1)]
        assert table.read(since=at(DAY)).isEmpty()
        table.fold()


def test_pending_changes_apply_in_order_and_are_compacted_at_threshold(
    spark, table, tmp_path
):
    base_files = list_parquet_files(tmp_path)
    a_rows = [("a", at(0), 7)]
    b_rows = [("b", at(0), 8)]
    with configured(spark, {tables.FOLD_SETTING: "3"}):
        table.replace(
            make_df(spark, a_rows + b_rows, SCHEMA), make_df(spark, a_rows, SCHEMA)
        )
        assert [row[2] for row in collect_sorted_rows(table.read())] == [0, 7, 3]
        table.upsert(make_df(spark, [], SCHEMA))
        table.replace(make_df(spark, a_rows, SCHEMA), make_df(spark, b_rows, SCHEMA))
        assert set(base_files) < set(list_parquet_files(tmp_path))
        table.upsert(make_df(spark, [("c", at(DAY), 9)], SCHEMA))
    assert sorted(pq.read_table(tmp_path)["value"].to_pylist()) == [0, 8, 9]


def test_purge_applies_to_pending_changes(spark, table, tmp_path):
    table.upsert(make_df(spark, [("z", at(-DAY), 1), (None, None, 5)], SCHEMA))
    table.purge_through(at(0))
    assert collect_sorted_rows(table.read()) == [(None, None, 5), INITIAL_ROWS[3]]
    assert (
        sum(pq.read_metadata(file).num_rows for file in list_parquet_files(tmp_path))
        == 2
    )


def test_purge_physically_deletes_rows(table, tmp_path):
    table.purge_through(at(0))
    files = list_parquet_files(tmp_path)
    assert sum(pq.read_metadata(file).num_rows for file in files) == 2
    table.purge_through(at(0))
    assert list_parquet_files(tmp_path) == files
    assert collect_sorted_rows(table.read()) == [INITIAL_ROWS[0], INITIAL_ROWS[3]]


def test_table_recovers_from_interrupted_partition_overwrite(
    spark, table, tmp_path, monkeypatch
):
    def delete_partition_and_fail(*_):
        for file in list_parquet_files(tmp_path / "utc_day=20240101"):
            file.unlink()
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(tables, "overwriting_partitions", delete_partition_and_fail)
        table.upsert(make_df(spark, [("a", at(0), 10)], SCHEMA))
        table.fold()

    reopened_table = KeyedTable(spark, str(tmp_path), BY_NAME_AND_TIME)
    assert [row[2] for row in collect_sorted_rows(reopened_table.read())] == [
        0,
        10,
        2,
        3,
    ]
    reopened_table.upsert(make_df(spark, [("c", at(DAY), 30)], SCHEMA))
    assert [row[2] for row in collect_sorted_rows(reopened_table.read())] == [
        0,
        10,
        2,
        30,
    ]


def test_truncated_journal_entry_is_ignored(spark, table, tmp_path):
    (tmp_path / "_journal").write_text('{"staged": "/half/a/pa')
    table.upsert(make_df(spark, [("a", at(0), 10)], SCHEMA))
    assert [row[2] for row in collect_sorted_rows(table.read())] == [0, 10, 2, 3]


@pytest.mark.parametrize("period", ["day", "hour"])
def test_time_range_read_prunes_partitions(spark, tmp_path, period):
    table = KeyedTable(spark, str(tmp_path), BY_NAME, period)
    table.upsert(make_df(spark, INITIAL_ROWS[1:], SCHEMA))
    tz_aware_time = at(9 * 3600).replace(tzinfo=timezone(timedelta(hours=9)))
    result_df = table.read(tz_aware_time, tz_aware_time)
    assert collect_sorted_rows(result_df) == INITIAL_ROWS[1:3]
    assert all(f"utc_{period}=20240101" in file for file in result_df.inputFiles())


def test_minute_partitions_are_shared_across_hours(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), BY_NAME_AND_TIME, "minute")
    rows = [(None, None, 0), ("a", at(0), 1), ("a", at(3540), 2), ("a", at(3600), 3)]
    for row in rows:
        table.upsert(make_df(spark, [row], SCHEMA))
    table.fold()
    assert collect_sorted_rows(table.read()) == rows
    assert collect_sorted_rows(table.read(at(3540), at(3600))) == [rows[0], *rows[2:]]
    table.purge_through(at(3540))
    assert collect_sorted_rows(table.read()) == [rows[0], rows[3]]
    assert table.periods() == {-1, 0, 59}


def test_large_partition_is_written_by_multiple_tasks(spark, tmp_path):
    df = spark.range(400_000).selectExpr(
        "md5(string(id)) AS name", "TIMESTAMP_NTZ '2024-01-01' AS time", "1 AS value"
    )
    KeyedTable(spark, str(tmp_path), BY_NAME).upsert(df)
    assert (
        max(pq.read_metadata(file).num_rows for file in list_parquet_files(tmp_path))
        < 400_000
    )


def test_reopened_table_keeps_original_partition_granularity(spark, tmp_path):
    with configured(spark, {tables.PERIOD_SETTING: "hour"}):
        KeyedTable(spark, str(tmp_path), BY_NAME).upsert(
            make_df(spark, INITIAL_ROWS[1:2], SCHEMA)
        )
    reopened_table = KeyedTable(spark, str(tmp_path), BY_NAME)
    reopened_table.upsert(make_df(spark, [("a", at(0), 7), ("b", at(3600), 8)], SCHEMA))
    reopened_table.fold()
    partition_dirs = {file.parent.name for file in tmp_path.glob("*/*.parquet")}
    assert partition_dirs == {"utc_hour=2024010112", "utc_hour=2024010113"}
    assert [row[2] for row in collect_sorted_rows(reopened_table.read())] == [7, 8]
