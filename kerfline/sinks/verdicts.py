"""Helpers for writing valid and quarantined rows in a single pass and commit.

Partitioning a write by ``VERDICT`` produces ``verdict=accepted`` and ``verdict=quarantined``
together, so the input is neither read twice nor cached. Partition pruning limits a read of either
status to its own directory.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

VERDICT = "verdict"


def with_validation_status(df: DataFrame, is_valid: Column) -> DataFrame:
    """Add a ``VERDICT`` column that marks each row as accepted or quarantined."""
    return df.withColumn(VERDICT, F.when(is_valid, "accepted").otherwise("quarantined"))


def filter_accepted(df: DataFrame) -> DataFrame:
    """Return the rows that passed validation."""
    return df.filter(F.col(VERDICT) == "accepted").drop(VERDICT)


def quarantined(df: DataFrame) -> DataFrame:
    """Return the rows that failed validation."""
    return df.filter(F.col(VERDICT) == "quarantined").drop(VERDICT)
