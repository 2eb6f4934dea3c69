"""Tests for staging and cleaning up intermediate results."""

import time
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from kerfline import storage, workspace


def get_input_files(df) -> list[Path]:
    return [Path(urlparse(uri).path) for uri in df.inputFiles()]


def make_cluster_session_stub(conf: dict) -> SimpleNamespace:
    """Return a cluster SparkSession stub with only the attributes ``shared_folder`` reads."""
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_cluster_uses_configured_checkpoint_dir():
    session = make_cluster_session_stub({"spark.checkpoint.dir": "hdfs:///scratch/"})
    assert workspace.shared_folder(session) == "hdfs:///scratch"


def test_cluster_does_not_fall_back_to_local_dir():
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        workspace.shared_folder(make_cluster_session_stub({}))


def test_temporary_stages_cleans_up_only_its_own_stages(spark):
    outer_df = workspace.stage(spark.range(0, 3, 1, 1), "outside")
    with pytest.raises(InterruptedError), workspace.temporary_stages(spark):
        (inner_file,) = get_input_files(workspace.stage(outer_df, "inside"))
        assert inner_file.exists()
        raise InterruptedError
    assert not inner_file.parent.exists()
    assert outer_df.count() == 3


def test_concurrent_writes_finish_before_error_is_raised(spark):
    inherited_properties = []

    def failing_write() -> None:
        raise InterruptedError

    def slow_write() -> None:
        time.sleep(0.2)
        inherited_properties.append(spark.sparkContext.getLocalProperty("team"))

    spark.sparkContext.setLocalProperty("team", "night shift")
    with pytest.raises(InterruptedError):
        workspace.run_writes_concurrently(spark, failing_write, slow_write)
    assert inherited_properties == ["night shift"]


@pytest.mark.parametrize("mounted", [False, True])
def test_write_json_overwrites_entire_file_on_local_and_viewfs(
    spark, tmp_path, mounted
):
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.test.link./data", tmp_path.as_uri()
    )
    path = f"{'viewfs://test/data' if mounted else tmp_path}/new/state.json"
    assert storage.read_json(spark, path) is None
    for value in ({"long": "é" * 1_000}, [1]):
        storage.write_json(spark, path, value)
        assert storage.read_json(spark, path) == value
