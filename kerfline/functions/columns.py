"""Helpers for building column expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def quote_identifier(name: str) -> str:
    """Quote ``name`` as a Spark SQL identifier, allowing dots, spaces and backticks."""
    return "`" + name.replace("`", "``") + "`"


def named(name: str) -> Column:
    """Return the column with the literal ``name``, without interpreting special characters."""
    return F.col(quote_identifier(name))


def to_column(column: Column | str) -> Column:
    """Return a Column given either a Column or its name, as the built-in functions allow."""
    return F.col(column) if isinstance(column, str) else column


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating an expensive ``value`` once even if ``body`` reuses it."""
    return F.get(F.transform(F.array(value), body), 0)


def keep_if(value: Column, predicate: Callable[[Column], Column]) -> Column:
    """Return ``value`` if it satisfies ``predicate``, else null; it is evaluated once, not copied."""
    return F.get(F.filter(F.array(value), predicate), 0)


def sql_string(text: str) -> str:
    """Escape ``text`` as a Spark SQL string literal, preventing ``${variable}`` substitution."""
    return (
        "'"
        + text.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
        + "'"
    )
