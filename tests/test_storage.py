"""Tests for resolving the storage location of intermediate results."""

from types import SimpleNamespace

import pytest

from rowcast import storage


class FakeContext:
    def __init__(self, master):
        self.master, self.folder = master, None

    def getCheckpointDir(self):
        return self.folder

    def setCheckpointDir(self, folder):
        self.folder = folder


def fake_session(master, conf):
    return SimpleNamespace(sparkContext=FakeContext(master), conf=conf)


def test_run_paths_are_unique_under_configured_checkpoint_dir():
    session = fake_session("yarn", {"spark.checkpoint.dir": "hdfs:///shared"})
    assert storage.make_run_path(session, "load").startswith("hdfs:///shared/load-")
    assert storage.make_run_path(session, "load") != storage.make_run_path(
        session, "load"
    )


@pytest.mark.parametrize("master", ["yarn", "k8s://cluster", "local-cluster[2,1,1024]"])
def test_cluster_without_checkpoint_dir_raises(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.get_shared_folder(fake_session(master, {}))


def test_local_mode_reuses_one_temp_dir(monkeypatch, tmp_path):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    session = fake_session("local[*]", {})
    assert storage.get_shared_folder(session) == storage.get_shared_folder(session)
    assert storage.get_shared_folder(session).startswith(str(tmp_path))
