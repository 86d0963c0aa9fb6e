"""The work folder comes from the session; only local runs may make their own."""

from __future__ import annotations

import pytest

from sessionkit import config


class _Conf:
    def __init__(self, values):
        self.values = values

    def get(self, key, default=None):
        return self.values.get(key, default)


class _Context:
    def __init__(self, master, checkpoint=None):
        self.master = master
        self.checkpoint = checkpoint

    def getCheckpointDir(self):
        return self.checkpoint

    def setCheckpointDir(self, path):
        self.checkpoint = path


class _Session:
    """Stand-in for a SparkSession, made up for the test."""

    def __init__(self, master, conf=None, checkpoint=None):
        self.sparkContext = _Context(master, checkpoint)
        self.conf = _Conf(conf or {})


def test_cluster_without_a_shared_folder_is_refused():
    with pytest.raises(RuntimeError):
        config.work_dir(_Session("yarn"))


def test_cluster_uses_its_configured_folder():
    session = _Session("yarn", checkpoint="hdfs://nn/checkpoints/app")
    assert config.work_dir(session) == "hdfs://nn/checkpoints/app"
    assert config.fresh_path(session, "x").startswith("hdfs://nn/checkpoints/app/x-")


def test_local_run_makes_and_registers_its_own_folder():
    session = _Session("local[2]")
    found = config.work_dir(session)
    assert session.sparkContext.getCheckpointDir() == found
    assert config.work_dir(session) == found
