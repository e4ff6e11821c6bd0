"""The shared checkpoint folder: read from the session, never invented on a cluster."""

from __future__ import annotations

import pytest

from newsprism.session import OUTPUT_SETTING, checkpoint_root, ensure_checkpoint_dir, scratch_dir, work_dir


class _Conf:
    def __init__(self, values):
        self.values = values

    def get(self, key, default=None):
        return self.values.get(key, default)


class _Context:
    def __init__(self, master, configured=None):
        self.master = master
        self.folder = None
        self.conf = _Conf({"spark.checkpoint.dir": configured} if configured else {})

    def getCheckpointDir(self):
        return self.folder

    def setCheckpointDir(self, folder):
        self.folder = folder

    def getConf(self):
        return self.conf


class _Session:
    def __init__(self, master, configured=None):
        self.sparkContext = _Context(master, configured)
        self.conf = _Conf({})


def test_configured_folder_is_used():
    session = _Session("spark://cluster:7077", configured="hdfs://nn/shared/checkpoints/")
    assert checkpoint_root(session) == "hdfs://nn/shared/checkpoints"
    assert work_dir(session, "job", "r1") == "hdfs://nn/shared/checkpoints/newsprism/job/r1"


def test_cluster_without_a_folder_is_refused():
    with pytest.raises(RuntimeError):
        ensure_checkpoint_dir(_Session("yarn"))


def test_local_mode_gets_a_temporary_folder():
    session = _Session("local[2]")
    folder = ensure_checkpoint_dir(session)
    assert folder and session.sparkContext.getCheckpointDir() == folder


def test_a_lasting_output_folder_holds_no_intermediate_tables(spark, odd, scratch):
    from newsprism import jobs
    spark.conf.set(OUTPUT_SETTING, scratch)
    try:
        assert work_dir(spark, "job") == work_dir(spark, "job") == f"{scratch}/job"
        assert scratch_dir(spark, "job") != scratch_dir(spark, "job")
        assert scratch not in scratch_dir(spark, "job")
        assert jobs.topic_encode(spark, odd).count() == jobs.topic_encode(spark, odd).count()
    finally:
        spark.conf.unset(OUTPUT_SETTING)
