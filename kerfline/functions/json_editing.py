"""Set and remove members of a JSON object, leaving the others unchanged.

A round trip through a map or variant would convert numbers to strings or truncate them. Remaining
members are instead sliced from the raw text, which preserves every digit and escape sequence.

Each ``column`` argument is the name of a column that contains a valid JSON object.
"""

import json

from pyspark.sql import Column
from pyspark.sql import functions as F

from kerfline.functions.columns import sql_string
from kerfline.functions.json_pieces import (
    strip_brackets,
    split_entries,
    member_key,
    last_key_positions,
    let,
)


def without_members(column: str, *names: str) -> Column:
    """Remove the members ``names`` and deduplicate the remaining keys, keeping the last value."""
    return F.expr(f"'{{' || {_join_remaining_members(column, *names)} || '}}'")


def with_member(column: str, name: str, json_value: Column) -> Column:
    """Set the member ``name`` to ``json_value``, which must already be serialized as JSON."""
    no_key_conflicts = f"array_size(array_except(names, array({sql_string(name)}))) = array_size(names)"
    other_members = let(
        "names",
        f"json_object_keys({column})",
        f"if({no_key_conflicts}, {strip_brackets(column)}, {_join_remaining_members(column, name)})",
    )
    json_prefix = let(
        "others",
        other_members,
        """'{' || others || if(contains(others, '"'), ',', '')""",
    )
    return F.concat(
        F.expr(json_prefix), F.lit(json.dumps(name) + ":"), json_value, F.lit("}")
    )


def remove_line_breaks(text: Column) -> Column:
    """Remove line breaks from valid JSON, where they can only be insignificant whitespace."""
    return F.replace(F.replace(text, F.lit("\n")), F.lit("\r"))


def _join_remaining_members(column: str, *excluded_keys: str) -> str:
    """Build SQL that comma-joins the last member for each key not in ``excluded_keys``."""
    keys = f"coalesce(json_object_keys({column}), transform(texts, member -> {member_key('member')}))"
    is_included = f"NOT array_contains(array({', '.join(map(sql_string, excluded_keys))}), one.key)"
    remaining = f"transform(filter({last_key_positions(keys)}, one -> {is_included}), one -> texts[one.place])"
    return let("texts", split_entries(column), f"array_join({remaining}, ',')")
