"""Where written tables and checkpoints go: the folder the session names, and
never a machine-local folder invented for a session that is not local."""

from __future__ import annotations

import pytest

from pkgvault.session import checkpoint_root


class _Context:
    def __init__(self, master: str, current: str | None = None):
        self.master = master
        self._dir = current

    def getCheckpointDir(self):
        return self._dir

    def setCheckpointDir(self, path: str) -> None:
        self._dir = path


class _Conf:
    def __init__(self, values: dict):
        self.values = values

    def get(self, key, default=None):
        return self.values.get(key, default)


class _Session:
    def __init__(self, master: str, conf: dict, current: str | None = None):
        self.sparkContext = _Context(master, current)
        self.conf = _Conf(conf)


def test_cluster_session_without_shared_folder_is_refused():
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        checkpoint_root(_Session("spark://cluster:7077", {}))


def test_configured_folder_is_used():
    # a made-up shared location; only its name is passed around
    session = _Session("spark://cluster:7077", {"spark.checkpoint.dir": "hdfs:///shared/ckpt"})
    assert checkpoint_root(session) == "hdfs:///shared/ckpt"


def test_folder_already_set_on_the_context_wins():
    session = _Session("yarn", {"spark.checkpoint.dir": "hdfs:///other"}, current="hdfs:///set")
    assert checkpoint_root(session) == "hdfs:///set"
