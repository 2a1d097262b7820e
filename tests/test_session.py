import os
from types import SimpleNamespace

import pytest

from labelflow.session import run_dir, shared_dir


class _Context:
    """Stands in for a Spark context without a checkpoint folder; Spark names one by URI once it is set."""

    def __init__(self, master):
        self.master, self.folder = master, None

    def getCheckpointDir(self):
        return self.folder and f"file:{self.folder}"

    def setCheckpointDir(self, folder):
        self.folder = folder


def _session(master):
    return SimpleNamespace(sparkContext=_Context(master), conf=SimpleNamespace(get=lambda key, default: default))


def test_local_session_without_a_setting_gets_one_folder():
    spark = _session("local[2]")
    folder = shared_dir(spark)
    assert os.path.isdir(folder) and shared_dir(spark) == f"file:{folder}"
    run = run_dir(spark, "job")
    assert run.startswith(f"file:{folder}/job-") and os.path.isdir(run.removeprefix("file:"))


def test_cluster_needs_the_setting():
    with pytest.raises(RuntimeError):
        shared_dir(_session("yarn"))
