"""Shared-folder resolution when the cluster names a checkpoint folder, and when it does not."""

from __future__ import annotations

import pytest

from starloader.session import shared_dir


class _Conf:
    def __init__(self, value):
        self.value = value

    def get(self, _key, default=None):
        return self.value if self.value is not None else default


class _Context:
    def __init__(self, value, master="local[2]"):
        self.conf = _Conf(value)
        self.checkpoint = None
        self.master = master

    def getConf(self):
        return self.conf

    def getCheckpointDir(self):
        return self.checkpoint

    def setCheckpointDir(self, path):
        self.checkpoint = f"file:{path}/abc"


class _Session:
    def __init__(self, value, master="local[2]"):
        self.sparkContext = _Context(value, master)


def test_named_folder_is_used_and_registered():
    s = _Session("hdfs://shared/checkpoints/")
    assert shared_dir(s) == "hdfs://shared/checkpoints"
    assert s.sparkContext.checkpoint.startswith("file:hdfs://shared/checkpoints")


def test_unset_folder_falls_back_to_one_private_folder():
    s = _Session(None)
    first = shared_dir(s)
    assert first.startswith("file:") and shared_dir(s) == first


def test_a_cluster_without_a_shared_folder_is_refused():
    for master in ("spark://host:7077", "local-cluster[2,1,1024]", "yarn"):
        with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
            shared_dir(_Session(None, master))
