"""Tests for rerunning loads and maintenance jobs on overlapping input or after an interruption."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from loglens import maintenance
from loglens.plans import ingest, shop, storage, storage_sql, streams
from loglens.sources.datasets import SCHEMAS
from loglens.sources.tables import KeyedTable
from tests import awkward_data
from tests.examples import line, order, make_request
from tests.support import (
    make_arrow_table,
    assert_matches_sql,
    at,
    make_df,
    collect_sorted_rows,
)

DAY = 86400


def test_load_is_idempotent_for_boundary_timestamps(spark, tmp_path):
    times = ["01/Jan/0001:00:00:00 +0200", "31/Dec/9999:23:59:59 -0200"]
    times += ["01/Jan/2024:12:00:00 +0000"]
    lines = [(number, "file", line(time)) for number, time in enumerate(times)]
    data_dir = awkward_data.write_datasets(tmp_path / "data", {"archive_lines": lines})
    for _ in range(2):
        assert (
            ingest.parse_access_logs(spark, data_dir, f"{tmp_path}/output").count() == 3
        )


def test_scheduled_rollup_does_not_overwrite_partially_expired_hour(spark, tmp_path):
    archive = KeyedTable(spark, str(tmp_path), maintenance.ROLLUPS)
    for end_minute in (60, 90):
        unexpired = [
            ("os", "k", at(60 * minute), 1)
            for minute in range(end_minute - 59, end_minute + 1)
        ]
        counters_df = make_df(spark, unexpired, SCHEMAS["stored_counters"])
        maintenance.archive_rollups(counters_df, archive, as_of=at(60 * end_minute + 1))
    archived_rows = collect_sorted_rows(archive.read().select("grain", "hits"))
    assert archived_rows == [("day", 90), ("hour", 30), ("hour", 60)]


def test_profile_history_load_is_idempotent(spark, tmp_path):
    rows = [
        make_request(0, order()),
        make_request(1, order(), country="fi"),
        make_request(0, order(user="v")),
    ]
    data_dir = awkward_data.write_datasets(tmp_path / "data", {"web_requests": rows})
    first_result = collect_sorted_rows(
        shop.shopper_profile_history(spark, data_dir, f"{tmp_path}/output")
    )
    assert len(first_result) == 3
    assert (
        collect_sorted_rows(
            shop.shopper_profile_history(spark, data_dir, f"{tmp_path}/output")
        )
        == first_result
    )


def test_later_polls_reflect_writes_between_runs(spark, tmp_path):
    tables = {"dashboard_polls": [(1, "orders", at(5), None)]}
    tables["stored_counters"] = [("orders", "0", at(0), 1)]
    data_dir = awkward_data.write_datasets(tmp_path / "data", tables)
    streams.serve_live_panels(spark, data_dir, f"{tmp_path}/output")
    new_rows = {"dashboard_polls": (2, "orders", at(9), None)}
    new_rows["counter_writes"] = (1, "orders", "0", at(0), 4, at(7))
    for name, row in new_rows.items():
        pq.write_table(
            make_arrow_table([row], SCHEMAS[name]),
            f"{data_dir}/{name}.parquet/more.parquet",
        )
    responses_df = streams.serve_live_panels(spark, data_dir, f"{tmp_path}/output")
    assert collect_sorted_rows(responses_df.select("poll_id", "hits")) == [
        (1, 1),
        (2, 4),
    ]


@pytest.mark.parametrize("datasets", ["recorded", "awkward"])
def test_compaction_writes_one_file_per_small_partition(
    spark, request, tmp_path, datasets
):
    data_dir = request.getfixturevalue(datasets)
    storage.compact_request_log(spark, data_dir, str(tmp_path))
    files = sorted(tmp_path.rglob("*.parquet"))
    daily_stats_df = storage.compact_request_log(spark, data_dir, str(tmp_path))
    assert sorted(tmp_path.rglob("*.parquet")) == files
    assert_matches_sql(
        daily_stats_df.drop("files"), data_dir, storage_sql.COMPACTED_DAYS
    )
    assert all(day.files == min(day.archived, 1) for day in daily_stats_df.collect())


def test_compaction_interrupted_before_purge_causes_no_data_loss_or_duplicates(
    spark, tmp_path, monkeypatch
):
    def interrupt_purge(_):
        raise InterruptedError

    rows = [
        make_request(0),
        make_request(DAY),
        make_request(1, arrived=2 * DAY),
        make_request(2, arrived=3 * DAY),
    ]
    landing = KeyedTable(spark, f"{tmp_path}/landing", maintenance.LANDED_REQUESTS)
    archive = KeyedTable(spark, f"{tmp_path}/archive", maintenance.ARCHIVED_REQUESTS)
    landing.append(make_df(spark, rows * 2, SCHEMAS["web_requests"]))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(landing, "purge_through", interrupt_purge)
        maintenance.compact_requests(landing, archive, at(2 * DAY))
    unaffected_files = sorted(tmp_path.glob("archive/utc_day=20240102/*.parquet"))
    maintenance.compact_requests(landing, archive, at(3 * DAY))
    assert (
        collect_sorted_rows(archive.read()),
        collect_sorted_rows(landing.read()),
    ) == (rows[:3], rows[3:] * 2)
    assert (
        unaffected_files
        and sorted(tmp_path.glob("archive/utc_day=20240102/*.parquet"))
        == unaffected_files
    )


def test_compaction_recovers_from_interrupted_partition_overwrite(
    spark, tmp_path, monkeypatch
):
    def delete_partition_and_fail(**_):
        for file in tmp_path.glob("archive/utc_day=20240101/*.parquet"):
            file.unlink()
        raise InterruptedError

    rows = [make_request(0), make_request(1, arrived=DAY), make_request(DAY)]
    landing = KeyedTable(spark, f"{tmp_path}/landing", maintenance.LANDED_REQUESTS)
    archive = KeyedTable(spark, f"{tmp_path}/archive", maintenance.ARCHIVED_REQUESTS)
    landing.append(make_df(spark, rows * 2, SCHEMAS["web_requests"]))
    maintenance.compact_requests(landing, archive, at(3600))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(archive, "_publish", delete_partition_and_fail)
        maintenance.compact_requests(landing, archive, at(2 * DAY))
    assert collect_sorted_rows(archive.read()) == rows
    maintenance.compact_requests(landing, archive, at(2 * DAY))
    assert (
        collect_sorted_rows(archive.read()),
        collect_sorted_rows(landing.read()),
    ) == (rows, [])
    assert len(list(tmp_path.glob("archive/utc_day=*/*.parquet"))) == 2
