"""Where intermediate tables go when a session names no checkpoint folder."""

import pytest

from rateflow import session


class _Conf:
    def __init__(self, values):
        self.values = values

    def get(self, key, default=None):
        return self.values.get(key, default)

    def set(self, key, value):
        raise AssertionError("the checkpoint folder is static once a session runs")


class _Context:
    def __init__(self, master, app):
        self.master = master
        self.applicationId = app
        self.checkpoint_dir = None

    def getConf(self):
        return _Conf({})

    def getCheckpointDir(self):
        return self.checkpoint_dir

    def setCheckpointDir(self, path):
        self.checkpoint_dir = path


class _Session:
    def __init__(self, master, app, values=None):
        self.conf = _Conf(values or {})
        self.sparkContext = _Context(master, app)


def test_named_folder_is_used():
    fake = _Session("yarn", "app-1", {session.CHECKPOINT_KEY: "hdfs:///shared/work/"})
    assert session.work_root(fake) == "hdfs:///shared/work"
    assert fake.sparkContext.checkpoint_dir == "hdfs:///shared/work/"


def test_local_session_without_folder_keeps_one_private_folder():
    fake = _Session("local[2]", "app-local-test")
    first = session.work_root(fake)
    assert session.work_root(fake) == first
    assert session.work_root(_Session("local[2]", "app-other-test")) != first


def test_cluster_session_without_folder_is_refused():
    with pytest.raises(RuntimeError):
        session.work_root(_Session("yarn", "app-2"))
