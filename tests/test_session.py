"""Tests for the shared directories and checkpoints that let data survive executor loss."""

from __future__ import annotations

from types import SimpleNamespace

import pytest

from loglens import session


def make_fake_cluster_session(master: str, conf: dict[str, str]) -> SimpleNamespace:
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_work_dir_uses_configured_checkpoint_dir():
    cluster_session = make_fake_cluster_session(
        "yarn", {"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert session.new_work_dir(cluster_session, "job").startswith(
        "hdfs:///shared/loglens/job-"
    )


@pytest.mark.parametrize(
    "master", ["yarn", "spark://master:7077", "local-cluster[2,1,1024]"]
)
def test_shared_folder_requires_checkpoint_dir_on_cluster(master):
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        session.shared_folder(make_fake_cluster_session(master, {}))


def test_materialize_truncates_lineage_with_reliable_checkpoint(spark, tmp_path):
    spark.range(10).write.parquet(f"{tmp_path}/source")
    materialized_df = session.materialize(spark.read.parquet(f"{tmp_path}/source"))
    spark.range(0).write.mode("overwrite").parquet(f"{tmp_path}/source")
    assert materialized_df.count() == 10
    assert b"ReliableCheckpointRDD" in materialized_df.rdd.toDebugString()
