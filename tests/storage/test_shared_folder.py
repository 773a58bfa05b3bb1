from pathlib import Path
from types import SimpleNamespace

import pytest

from weirflow.storage import (
    RunFolderRegistry,
    StoragePath,
    materialize,
    get_shared_folder,
)


def make(path):
    Path(path.removeprefix("file:")).mkdir(parents=True)


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    files = materialize(spark.range(3), "numbers").inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in name for name in files
    )


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_failed_write_is_cleaned_up_and_can_be_retried(spark, tmp_path):
    def write_then_fail(path):
        make(path)
        raise ConnectionError

    root = StoragePath(spark, str(tmp_path))
    with pytest.raises(ConnectionError):
        (root / "output").create_once(write_then_fail)
    assert not any(tmp_path.iterdir())
    assert (root / "output").create_once(make)
    assert not (root / "output").create_once(write_then_fail)
    assert root.names() == ["output"]


def test_first_persisted_value_is_not_overwritten(spark, tmp_path):
    json_path = StoragePath(spark, str(tmp_path / "deep" / "decision.json"))
    assert json_path.remember(lambda: {"é": 2**40}) == {"é": 2**40}
    assert json_path.remember(lambda: "other") == {"é": 2**40}


def test_run_removes_only_folders_it_created(spark, tmp_path):
    root = StoragePath(spark, str(tmp_path))
    RunFolderRegistry(root).create("1", make)
    current_run = RunFolderRegistry(root)
    for name in "123":
        current_run.create(name, make)
    current_run.remove("2")
    current_run.remove("1")
    assert root.names() == ["1", "3"]
