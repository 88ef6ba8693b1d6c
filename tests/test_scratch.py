"""Test the location and cleanup of intermediate tables, and storage failure handling."""

import io
import zipfile
from pathlib import Path
from types import SimpleNamespace

import pytest

from votegaps import files
from votegaps.operators.components import connected_components
from votegaps.scratch import (
    materialize,
    scratch_scope,
    get_checkpoint_dir,
    staging_folder,
)


def test_intermediate_tables_stay_in_checkpoint_dir_until_scope_exits(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    with scratch_scope(spark):
        materialized_df = materialize(spark.range(3))
        written_files = [
            Path(file.removeprefix("file:")) for file in materialized_df.inputFiles()
        ]
        assert materialized_df.count() == 3
        assert all(
            file.is_relative_to(checkpoint_dir) and file.exists()
            for file in written_files
        )
    assert checkpoint_dir.exists() and not any(file.exists() for file in written_files)


def test_connected_components_keeps_only_last_iteration_output(spark):
    edges_df = spark.range(64).selectExpr("id + 1 AS high", "id AS low")
    with scratch_scope(spark):
        labels_df = connected_components(edges_df)
        assert labels_df.filter("component = 0").count() == 65
        scope_dir = Path(labels_df.inputFiles()[0].removeprefix("file:")).parents[1]
        assert len(list(scope_dir.iterdir())) == 1


def test_cluster_requires_configured_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))


def test_failed_job_removes_only_its_staging_folder(spark, tmp_path):
    (tmp_path / "kept").touch()
    with pytest.raises(InterruptedError), staging_folder(spark, str(tmp_path)):
        raise InterruptedError
    assert [path.name for path in tmp_path.iterdir()] == ["kept"]


def test_storage_failure_is_not_reported_as_corrupt_zip(monkeypatch):
    class FailingStream(io.BytesIO):
        def size(self):
            return 1_000

        def readinto(self, buffer):
            raise OSError("connection reset")

    filesystem = SimpleNamespace(open_input_file=lambda _: FailingStream())
    monkeypatch.setattr(files, "locate", lambda path: (filesystem, path))
    with pytest.raises(files.StorageError):
        zipfile.ZipFile(files.open_seekable("AC.zip"))
