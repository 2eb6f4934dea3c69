"""Strict JSON object parsing using only built-in Spark expressions.

A *JSON object* is a string containing exactly one object in standard JSON. For duplicate keys,
the last occurrence wins. Members parsed into string fields are returned *as text*: strings are
decoded, nulls stay null, and all other values are serialized as compact JSON.

Nesting depth and the length of keys, strings and numbers are unlimited. Numbers keep their digits,
although trailing fractional zeros may be dropped. The rare inputs that Spark's parser would reject
or round fall back to ``json_pieces``. Functions take the name of the JSON string column.
"""

import secrets
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, StringType, StructField, StructType

from kerfline.functions.columns import keep_if, let
from kerfline.functions.json_pieces import (
    NO_LIMIT,
    STRING,
    STRING_CONTENT,
    split_entries,
    member_key,
    parse_typed,
)

TEXT_MAP = MapType(StringType(), StringType())

_KEY_END = r'":(?<=\w":)'
_SENTINEL = secrets.token_hex(8)
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxNestingDepth": NO_LIMIT,
    "maxNumLen": NO_LIMIT,
    "maxStringLen": NO_LIMIT,
    "columnNameOfCorruptRecord": "damaged",
}

# The parser's key length limit is not configurable.
_PARSER_KEY_LIMIT = 50_000
_VALID_STRING = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u\p{XDigit}{4})*+"'

# Numbers whose text may not round-trip through a double: negative zero, exponent notation, and
# decimals that are below 0.001 or have many digits on either side of the decimal point.
_LOSSY_NUMBER_PATTERN = (
    r"[:,\[][\s-]*+(?=\d)(?:(?<=-)0[^.]|0\.000|\d{8,}+\.|\d++\.\d{9}|[\d.]++[eE])"
)


def build_string_schema(names: Iterable[str]) -> StructType:
    """Build a schema with one nullable string field per name."""
    return StructType([StructField(name, StringType()) for name in names])


def parse_object(column: str, schema: StructType | MapType) -> Column:
    """Parse a JSON object with ``schema``, returning null if it is invalid or does not match."""
    if schema == StructType():
        return _parse_strict(_without_long_keys(column), schema)
    fast_path = F.when(
        ~F.col(column).rlike(_LOSSY_NUMBER_PATTERN),
        _parse_strict(F.col(column), schema),
    )
    return F.coalesce(
        fast_path, F.when(is_object(column), F.expr(parse_typed(column, schema)))
    )


def is_object(column: str) -> Column:
    """Check whether the column holds a valid JSON object. Never returns null."""
    return F.isnotnull(parse_object(column, StructType()))


def object_keys(column: str) -> Column:
    """Return the keys of a valid JSON object in source order, including duplicates."""
    fallback_sql = (
        f"transform({split_entries(column)}, member -> {member_key('member')})"
    )
    return F.coalesce(F.json_object_keys(column), F.expr(fallback_sql))


def last_occurrences(keys: Column) -> Column:
    """Deduplicate an array of keys, keeping the last occurrence of each."""
    return F.reverse(F.array_distinct(F.reverse(keys)))


def members(parsed: Column) -> Column:
    """Return a parsed map's (key, value) entries in source order, keeping the last per key."""
    keys = F.map_keys(parsed)
    values = F.map_values(parsed)

    def get_last_positions(sorted_keys: Column) -> Column:
        last_entries = F.filter(
            sorted_keys,
            lambda x, i: ~x["key"].eqNullSafe(F.get(sorted_keys, i + 1)["key"]),
        )
        return F.sort_array(last_entries["place"])

    indexed_keys = F.transform(
        keys, lambda key, i: F.struct(key.alias("key"), i.alias("place"))
    )
    deduplicated = F.transform(
        let(F.sort_array(indexed_keys), get_last_positions),
        lambda i: F.struct(keys[i].alias("key"), values[i].alias("value")),
    )
    has_duplicates = F.size(F.array_distinct(keys)) < F.size(keys)
    return F.when(has_duplicates, deduplicated).otherwise(F.map_entries(parsed))


def members_as_text(column: str) -> Column:
    """Return the ``members`` of a JSON object, with their values as text."""
    return let(parse_object(column, TEXT_MAP), members)


def mask_simple_values(text: Column | str) -> Column:
    """Mask simple ``"key":value`` pairs in any text: strings become empty and numbers become 0.

    No parsing is required. Keys, nulls and types are preserved, and the result is valid JSON if and
    only if ``text`` is, because a quote that follows a letter or digit can only close a string.
    """
    strings_masked = F.regexp_replace(text, rf'{_KEY_END} ?"[^"\\\x00-\x1f]++"', '":""')
    return F.regexp_replace(
        strings_masked, rf"{_KEY_END} ?-?(?:0|[1-9]\d*+)(?:\.\d++)?(?=[,}}])", '":0'
    )


def mask_values(text: Column | str) -> Column:
    """Mask valid JSON: string values become empty and numbers become 0. Keys are preserved."""
    strings_masked = F.regexp_replace(
        text, rf'({STRING}\s*+:)|("){STRING_CONTENT}(")', "$1$2$3"
    )
    return F.regexp_replace(
        strings_masked, rf'\G((?:{STRING}|[^"\d-]++)*+)[\d.eE+-]++', "$1 0"
    )


def _parse_strict(text: Column, schema: StructType | MapType) -> Column:
    """Parse ``text`` with Spark's parser, returning null unless it is exactly one complete value.

    ``from_json`` stops after the first value, so it accepts concatenated records, and it returns
    partial results for corrupt ones. To detect both, the text is wrapped between two random
    sentinel keys, which parse as adjacent keys only if exactly one complete value separates them.
    """
    wrapper_schema = (
        StructType()
        .add("slots", MapType(StringType(), schema))
        .add("damaged", StringType())
    )
    wrapped = F.concat(
        F.lit(f'{{"slots":{{"{_SENTINEL}":'), text, F.lit(f',"{_SENTINEL}":null}}}}')
    )

    def is_valid(parsed: Column) -> Column:
        expected_keys = F.expr(f"array('{_SENTINEL}', '{_SENTINEL}')")
        return parsed["damaged"].isNull() & (
            F.map_keys(parsed["slots"]) == expected_keys
        )

    sentinel_map = keep_if(
        F.from_json(wrapped, wrapper_schema, _STRICT_JSON_OPTIONS), is_valid
    )["slots"]
    return F.map_values(sentinel_map)[0]


def _without_long_keys(column: str) -> Column:
    """Empty well-formed strings in long inputs to avoid the key limit. Validity is unchanged."""
    strings_masked = F.regexp_replace(column, rf'\G([^"]*+){_VALID_STRING}', '$1""')
    return F.when(F.octet_length(column) > _PARSER_KEY_LIMIT, strings_masked).otherwise(
        F.col(column)
    )
