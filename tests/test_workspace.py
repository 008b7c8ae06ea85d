"""Test that temporary files go to the shared checkpoint directory and cleanup only deletes library-owned files."""

from pathlib import Path
from unittest.mock import Mock

import pytest

from riskloom.sources.files import Folder
from riskloom.workspace import (
    CHECKPOINT_SETTING,
    scratch_folder,
    ensure_checkpoint_root,
    materialize,
)


def session_without_checkpoints(master: str, checkpoint_root: str | None) -> Mock:
    session = Mock(
        **{
            "conf.get.return_value": checkpoint_root,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    session.sparkContext.master = master
    return session


def test_materialize_writes_to_configured_checkpoint_root(spark):
    files = materialize(spark.range(3), "numbers").inputFiles()
    assert files and all(spark.conf.get(CHECKPOINT_SETTING) in path for path in files)


def test_cluster_requires_configured_checkpoint_root():
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        ensure_checkpoint_root(session_without_checkpoints("yarn", None))


def test_root_configured_after_startup_sets_spark_checkpoint_dir():
    session = session_without_checkpoints("yarn", "hdfs:///shared")
    assert ensure_checkpoint_root(session) == "hdfs:///shared"
    session.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared")


def test_scratch_folder_is_deleted_on_context_exit(spark):
    with scratch_folder(spark, "notes") as folder:
        folder.write_json("note.json", {"kept": False})
        assert folder.read_json("note.json") == {"kept": False}
    assert not Path(folder.path).exists()


@pytest.mark.parametrize("name", ["..", "../other"])
def test_folder_remove_rejects_path_traversal(spark, tmp_path, name):
    with pytest.raises(ValueError, match="not an entry"):
        Folder(spark, tmp_path).create_own("mine").remove(name)
