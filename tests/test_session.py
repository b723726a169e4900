"""Where jobs store their intermediate tables and checkpoints."""

from __future__ import annotations

import pytest

from threadlens.session import shared_dir


class _Conf:
    def __init__(self, value):
        self.value = value

    def get(self, key, default=None):
        return self.value if key == "spark.checkpoint.dir" else default


class _Context:
    def __init__(self, master, app, checkpoint=None):
        self.master = master
        self.applicationId = app
        self.checkpoint = checkpoint

    def getCheckpointDir(self):
        return self.checkpoint


class _Session:
    def __init__(self, setting, master="local[2]", app="app-1", checkpoint=None):
        self.conf = _Conf(setting)
        self.sparkContext = _Context(master, app, checkpoint)


def test_setting_wins():
    assert shared_dir(_Session("hdfs://nn/shared/ckpt/")) == "hdfs://nn/shared/ckpt"


def test_context_checkpoint_dir_is_used_without_the_setting():
    session = _Session(None, checkpoint="s3a://bucket/ckpt/abc")
    assert shared_dir(session) == "s3a://bucket/ckpt/abc"


def test_local_session_gets_one_stable_folder():
    session = _Session(None, app="local-app-test")
    first = shared_dir(session)
    assert first == shared_dir(session)


def test_cluster_without_shared_storage_is_refused():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_dir(_Session(None, master="yarn", app="cluster-app"))
