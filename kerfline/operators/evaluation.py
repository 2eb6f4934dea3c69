"""Prevent repeated evaluation of expensive expressions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_column_once(df: DataFrame, name: str, expression: Column) -> DataFrame:
    """Add a column whose expression must be evaluated only once per row, such as a parse.

    Predicate pushdown moves a filter on a plain column below its projection, duplicating the
    expression. Filters cannot be pushed through a generator, so the value is produced by one.
    """
    return df.withColumn(name, F.explode(F.array(expression)))
