"""Tests for intermediate result storage and concurrent Spark actions."""

from types import SimpleNamespace

import pytest

from odowatch.session import run_concurrently
from odowatch.workspace import SHARED_FOLDER_SETTING, materialize, get_shared_folder


def make_fake_session(master: str, conf: dict[str, str]) -> SimpleNamespace:
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_cluster_uses_configured_shared_folder():
    assert (
        get_shared_folder(
            make_fake_session("yarn", {SHARED_FOLDER_SETTING: "hdfs:///w/"})
        )
        == "hdfs:///w"
    )


def test_cluster_requires_shared_folder_setting():
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        get_shared_folder(make_fake_session("yarn", {}))


def test_local_session_reuses_default_shared_folder():
    session = make_fake_session("local[2]", {})
    assert get_shared_folder(session) == get_shared_folder(session)


def test_materialize_writes_to_shared_folder(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        get_shared_folder(spark).removeprefix("file:") in path for path in files
    )


def test_run_concurrently_preserves_order_and_propagates_errors(spark):
    assert run_concurrently(spark, spark.range(5).count, spark.range(2).count) == [5, 2]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, spark.range(5).count, lambda: 1 / 0)
