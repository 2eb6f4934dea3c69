"""Search documents by JSON field values at any nesting depth."""

import operator
import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kerfline.functions.json_text import parse_object, build_string_schema
from kerfline.functions.values import as_number
from kerfline.operators.evaluation import with_column_once
from kerfline.sinks.collections import COLUMNS, Collection

Path = tuple[str, ...]

_NUMERIC_OPERATORS = {
    "<": operator.lt,
    "<=": operator.le,
    ">": operator.gt,
    ">=": operator.ge,
}
_CONDITION_PATTERN = re.compile(r"([^<>=]+)([<>]=?|=)(.*)", re.DOTALL)


@dataclass(frozen=True)
class Condition:
    """A string equality or numeric comparison predicate on the field at ``path``.

    Field names and strings must match exactly. Numeric comparisons accept quoted and unquoted
    numbers. A null or missing field never matches.
    """

    path: Path
    comparison: str
    value: str | float

    @classmethod
    def of(cls, expression: str) -> "Condition":
        """The condition spelled like ``Alarm.Code=E101`` or ``Temp>60``."""
        if not (match := _CONDITION_PATTERN.fullmatch(expression)):
            raise ValueError(
                f"expected a member, one of = < <= > >=, and a value: {expression!r}"
            )
        path, comparison, value = match.groups()
        return cls(
            tuple(path.split(".")),
            comparison,
            value if comparison == "=" else float(value),
        )

    def holds(self, field: Column) -> Column:
        """Return a boolean column that applies this condition to the string column ``field``."""
        if self.comparison == "=":
            return field == self.value
        return _NUMERIC_OPERATORS[self.comparison](as_number(field), self.value)


def search(
    collection: Collection, searches: Mapping[str, Sequence[Condition]]
) -> DataFrame:
    """Return documents matching all conditions of a search, once per matching ``search_name``.

    All searches run in a single scan of the collection, with no shuffle.
    """
    paths = {
        condition.path for conditions in searches.values() for condition in conditions
    }
    documents, fields = _with_members(collection.read(), paths)

    def label_match(name: str) -> Column:
        predicates = (
            condition.holds(fields[condition.path]) for condition in searches[name]
        )
        return F.when(reduce(operator.and_, predicates, F.lit(True)), name)

    matched_searches = F.array_compact(F.array(*map(label_match, searches)))
    return documents.select(F.explode(matched_searches).alias("search_name"), *COLUMNS)


def _with_members(
    documents: DataFrame, paths: set[Path]
) -> tuple[DataFrame, dict[Path, Column]]:
    """Parse each object along ``paths`` once; return the DataFrame and a string column per path."""
    keys_by_parent: dict[Path, set[str]] = {}
    for path in paths:
        for depth, key in enumerate(path):
            keys_by_parent.setdefault(path[:depth], set()).add(key)

    json_columns, fields = {(): "doc_text"}, {}
    for index, (parent, keys) in enumerate(sorted(keys_by_parent.items())):
        if parent:
            # An object and a string containing one look the same as text, so check with a typed parse.
            typed = parse_object(
                json_columns[parent[:-1]], StructType().add(parent[-1], StructType())
            )
            object_json = F.when(
                fields[parent].startswith("{") & typed.isNotNull(), fields[parent]
            )
            json_columns[parent] = f"_text{index}"
            documents = with_column_once(documents, json_columns[parent], object_json)
        parsed = parse_object(json_columns[parent], build_string_schema(sorted(keys)))
        documents = with_column_once(documents, f"_object{index}", parsed)
        fields |= {(*parent, key): F.col(f"_object{index}")[key] for key in keys}
    return documents, fields
