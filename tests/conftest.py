"""Shared fixtures, including the Spark session and test data directories."""

import os
from collections.abc import Callable, Iterator
from contextlib import ExitStack

import pytest
from pyspark.sql import DataFrame, SparkSession

from kerfline.session import build_session
from kerfline.sinks.folder_table import FolderTable
from kerfline.workspace import session_setting
from tests.awkward_plant import generate_edge_case_tables
from tests.builders import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    tmp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "kerfline tests",
        {
            "spark.master": "local[*]",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.ui.retainedExecutions": "10",
            "spark.sql.warehouse.dir": str(tmp_dir / "warehouse"),
            "spark.sql.maxMetadataStringLength": "1000",
            # A large, fractional-hour UTC offset exposes any dependence on the session time zone.
            "spark.sql.session.timeZone": "Pacific/Chatham",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def setting(spark) -> Iterator[Callable[[str, str], None]]:
    """Yield a function that overrides a Spark config value for the duration of one test."""
    with ExitStack() as stack:
        yield lambda key, value: stack.enter_context(session_setting(spark, key, value))


@pytest.fixture
def explain(capsys) -> Callable[[DataFrame], str]:
    """Return a function that captures a DataFrame's physical plan."""

    def get_physical_plan(df: DataFrame) -> str:
        capsys.readouterr()
        df.explain()
        return capsys.readouterr().out

    return get_physical_plan


@pytest.fixture
def stop_after_write(monkeypatch) -> Callable[[str], None]:
    """Return a function that injects a single failure after the next write to the named table."""

    def inject_failure(table_name: str) -> None:
        original_write = FolderTable.write

        def write_and_fail(table: FolderTable, *args, **kwargs) -> None:
            original_write(table, *args, **kwargs)
            if table.path.endswith(table_name):
                monkeypatch.setattr(FolderTable, "write", original_write)
                raise InterruptedError("power cut")

        monkeypatch.setattr(FolderTable, "write", write_and_fail)

    return inject_failure


@pytest.fixture
def many_chunks(setting) -> None:
    """Disable AQE partition coalescing so small inputs span many partitions, like large ones."""
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the directory with two weeks of sample data for a small plant."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip(
            "set TEST_DATA_DIR to the folder that holds the sample tables sf0.01"
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """Return a directory of small tables with many ties, duplicates, nulls and malformed rows."""
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """Return a directory of empty tables."""
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def plant_dir(request) -> str:
    """Parametrize a test over the sample and edge-case data directories."""
    return request.getfixturevalue(request.param)
