"""Extract columns from the ``doc_text`` of stored documents."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerfline.functions.json_text import object_keys, parse_object, build_string_schema
from kerfline.operators.evaluation import with_column_once


def with_fields(documents: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add top-level ``keys`` as string columns, all null if ``doc_text`` is not a JSON object."""
    fields = parse_object("doc_text", build_string_schema(keys))
    return (
        with_column_once(documents, "_fields", fields)
        .select("*", "_fields.*")
        .drop("_fields")
    )


def field_count() -> Column:
    """Count a document's distinct top-level keys, including those with null values."""
    return F.array_size(F.array_distinct(object_keys("doc_text")))
