"""Work folders come from the session's shared checkpoint root."""

from __future__ import annotations

import pytest

from lakeshore import session


class _Conf:
    def __init__(self, values):
        self.values = values

    def get(self, key, default=None):
        return self.values.get(key, default)


class _Context:
    def __init__(self, master, values):
        self.master = master
        self.applicationId = "app-test"
        self._conf = _Conf(values)

    def getConf(self):
        return self._conf


class _Session:
    def __init__(self, master, values):
        self.sparkContext = _Context(master, values)


def test_cluster_without_shared_root_is_refused():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.work_dir(_Session("yarn", {}), "job")


def test_work_folders_live_under_the_configured_root():
    first = session.work_dir(_Session("yarn", {"spark.checkpoint.dir": "hdfs:///shared/ckpt/"}), "job")
    second = session.work_dir(_Session("yarn", {"spark.checkpoint.dir": "hdfs:///shared/ckpt/"}), "job")
    assert first.startswith("hdfs:///shared/ckpt/lakeshore/job-") and first != second
