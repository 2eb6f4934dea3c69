"""Fixtures for the corpus operator tests."""

import pytest
from pyspark.sql import DataFrameWriter

from kerfline.operators import joins


@pytest.fixture(autouse=True)
def few_partitions(setting) -> None:
    """Reduce the partition count, since the operators run many stages on small inputs."""
    setting("spark.sql.shuffle.partitions", "3")
    setting("spark.sql.leafNodeDefaultParallelism", "3")


@pytest.fixture
def no_broadcasts(monkeypatch, setting) -> None:
    """Disable broadcast joins to exercise the join strategies used on a large corpus."""
    monkeypatch.setattr(joins, "_ENTRY_BYTES", joins.BROADCAST_BYTES)
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")


@pytest.fixture
def written_plans(monkeypatch, explain) -> list[str]:
    """Capture the physical plan of every Parquet write during the test."""
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer: DataFrameWriter, *args, **kwargs) -> None:
        plans.append(explain(writer._df))
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    return plans
