"""Tests for resolving the shared directory for intermediate results."""

from types import SimpleNamespace

import pytest

from vicinage.runtime import shared_folder


def make_stub_session(master: str, conf: dict[str, str]) -> SimpleNamespace:
    """Build a minimal SparkSession stub with no checkpoint directory set."""
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(sparkContext=context, conf=conf)


@pytest.mark.parametrize(
    ("current", "expected"),
    [
        (None, "hdfs:///shared"),
        ("file:/elsewhere/app", "hdfs:///shared"),
        ("hdfs://node/shared/app", "hdfs://node/shared/app"),
    ],
)
def test_shared_folder_uses_configured_checkpoint_dir(current, expected):
    session = make_stub_session("yarn", {"spark.checkpoint.dir": "hdfs:///shared"})
    session.sparkContext.setCheckpointDir(current)
    assert shared_folder(session) == expected


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_shared_folder_requires_checkpoint_dir_on_cluster(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(make_stub_session(master, {}))


def test_shared_folder_reuses_one_temp_dir_in_local_mode(monkeypatch, tmp_path):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    session = make_stub_session("local[2]", {})
    assert shared_folder(session) == shared_folder(session) == str(*tmp_path.iterdir())
