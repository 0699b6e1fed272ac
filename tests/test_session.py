"""Tests for scratch directories, temporary session settings and concurrent jobs."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from meterlake.session import default_settings, settings, run_concurrently
from meterlake.sources.workspace import create_workspace, get_shared_folder


def fake_session(master, **conf):
    checkpoint_dirs = []
    sc = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(sparkContext=sc, conf=conf), checkpoint_dirs


def test_shared_folder_uses_configured_checkpoint_dir():
    session, checkpoint_dirs = fake_session(
        "yarn", **{"spark.checkpoint.dir": "hdfs:///scratch"}
    )
    assert [get_shared_folder(session)] == checkpoint_dirs == ["hdfs:///scratch"]


def test_local_mode_falls_back_to_temp_dir():
    session, checkpoint_dirs = fake_session("local[4]")
    assert Path(get_shared_folder(session)).is_dir() and len(checkpoint_dirs) == 1


def test_workspaces_are_separate_folders_in_shared_storage(spark):
    first_path = create_workspace(spark, "test")
    second_path = create_workspace(spark, "test")
    assert first_path != second_path and first_path.startswith(get_shared_folder(spark))


def test_settings_are_restored_after_error(spark):
    overrides = {"spark.sql.shuffle.partitions": "3", "spark.meterlake.unused": "x"}
    with pytest.raises(KeyError), settings(spark, overrides):
        assert [spark.conf.get(key) for key in overrides] == ["3", "x"]
        raise KeyError
    with default_settings(spark, overrides):
        assert [spark.conf.get(key) for key in overrides] == ["8", "x"]
    assert [spark.conf.get(key, None) for key in overrides] == ["8", None]


def test_concurrent_jobs_inherit_local_properties_and_finish_when_one_fails(spark):
    sc, row_counts = spark.sparkContext, []
    sc.setLocalProperty("team", "billing")
    try:
        assert run_concurrently(spark, sc.getLocalProperty, ["team"]) == {
            "team": "billing"
        }
    finally:
        sc.setLocalProperty("team", None)
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda n: row_counts.append(spark.range(6 // n).count()), [0, 1, 2]
        )
    assert sorted(row_counts) == [3, 6]
