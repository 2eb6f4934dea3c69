"""Join a large, possibly skewed DataFrame to a lookup table with few rows per key.

All joins use null-safe key equality, as ``groupBy`` does, and return the key columns of the large
side. ``how`` must therefore be an inner join or one of the left joins.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
    VariantType,
)

from kerfline.functions.columns import quote_identifier
from kerfline.operators.screening import key_hashes, split_by_bloom_filter

BROADCAST_BYTES = 32 * 1024 * 1024

# A hot key holds at least this fraction of the rows, so there are at most a thousand hot keys.
HOT_KEY_FRACTION = 0.001

_SALT = "_salt"

# Hash table overhead per row, excluding its values.
_ENTRY_BYTES = 32


def lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Broadcast join ``table`` if it fits in ``broadcast_bytes``, otherwise use ``salted_join``.

    For inner and semi joins, a Bloom filter drops most unmatched rows before the shuffle.
    """
    any_null = F.bool_or(
        F.expr(" OR ".join(f"{quote_identifier(key)} IS NULL" for key in keys))
    )
    table_bytes, has_null_keys = table.select(
        _estimate_total_bytes(table), any_null
    ).first()
    if table_bytes <= broadcast_bytes:
        return join_groups(
            rows, F.broadcast(table), keys, how, match_nulls=has_null_keys
        )
    if how in ("inner", "left_semi"):
        rows = split_by_bloom_filter(rows, table, keys, broadcast_bytes).possible
    return salted_join(rows, table, keys, how)


def fits_broadcast(rows: DataFrame, max_bytes: int = BROADCAST_BYTES) -> bool:
    """Scan ``rows`` and return whether its estimated size is small enough to broadcast."""
    return rows.select(_estimate_total_bytes(rows)).first()[0] <= max_bytes


def salted_join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run a shuffle join, salting each hot key in proportion to its row count.

    Finding hot keys evaluates ``rows`` an extra time. Only their rows in ``table`` are replicated.
    """
    left_hash, right_hash = key_hashes(rows, table, keys)
    salt_counts = _find_hot_keys(rows, left_hash)
    if not salt_counts:
        return join_groups(rows, table, keys, how)
    salt_count_map = F.expr(
        f"map({', '.join(f'{key}L, {n}' for key, n in salt_counts.items())})"
    )

    def get_salt_count(key_hash: Column) -> Column:
        return F.coalesce(F.try_element_at(salt_count_map, key_hash), F.lit(1))

    salted = rows.withColumn(_SALT, F.pmod(F.hash("*"), get_salt_count(left_hash)))
    replicated = table.withColumn(
        _SALT, F.explode(F.sequence(F.lit(0), get_salt_count(right_hash) - 1))
    )
    return join_groups(salted, replicated, [*keys, _SALT], how).drop(_SALT)


def join_groups(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    match_nulls: bool = True,
) -> DataFrame:
    """Join without skew handling, for keys known to be evenly distributed.

    If ``table`` has no null keys, disabling ``match_nulls`` gives the same result faster.
    """
    right_aliases = {key: f"_right_{key}" for key in keys}
    pairs = [(F.col(key), F.col(alias)) for key, alias in right_aliases.items()]
    conditions = [
        left.eqNullSafe(right) if match_nulls else left == right
        for left, right in pairs
    ]
    return rows.join(table.withColumnsRenamed(right_aliases), conditions, how).drop(
        *right_aliases.values()
    )


def _estimate_total_bytes(rows: DataFrame) -> Column:
    """Build an aggregate that estimates the memory footprint of ``rows`` in a hash table."""
    sizes = (
        _byte_size_sql(quote_identifier(field.name), field.dataType)
        for field in rows.schema
    )
    return F.expr(f"coalesce(sum({_ENTRY_BYTES}L + {' + '.join(sizes)}), 0)")


def _byte_size_sql(value: str, kind: DataType) -> str:
    """Build SQL that estimates a value's size in bytes, reading only its variable-length parts."""
    if isinstance(kind, StructType):
        field_sizes = (
            _byte_size_sql(f"{value}.{quote_identifier(field.name)}", field.dataType)
            for field in kind
        )
        return " + ".join(["16", *field_sizes])
    if isinstance(kind, ArrayType):
        item_size = _byte_size_sql("item", kind.elementType)
        return f"coalesce(aggregate({value}, 24L, (total, item) -> total + {item_size}), 8)"
    if isinstance(kind, StringType | BinaryType):
        return f"coalesce(12 + octet_length({value}), 8)"
    if isinstance(kind, MapType | VariantType):
        return f"coalesce(24 + octet_length(to_json({value})), 8)"
    return "8"


def _find_hot_keys(rows: DataFrame, key_hash: Column) -> dict[int, int]:
    """Map each hot key's hash to its number of salt buckets, sized by ``HOT_KEY_FRACTION``."""
    top_k = round(1 / HOT_KEY_FRACTION)
    stats = (
        rows.select(key_hash.alias("key"))
        .selectExpr(
            "count(*) AS total", f"approx_top_k(key, {top_k}, {10 * top_k}) AS leaders"
        )
        .first()
    )
    bucket_size = max(stats["total"] // top_k, top_k)
    return {
        key: count // bucket_size
        for key, count in stats["leaders"]
        if count >= 2 * bucket_size
    }
