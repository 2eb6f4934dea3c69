"""Jobs that process log lines as raw text, so they also work on unparseable lines."""

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerfline.functions.values import digest
from kerfline.logs.schema import ROWS_KEY

LOG_ORDER = ("dt", "file_name", "line_id")

# Delimiters of an array of objects in compact JSON.
ARRAY_OPENING = "[{"
ELEMENT_BOUNDARY = "},{"
ARRAY_CLOSING = "}]"

_KEY_VALUE_PATTERN = r'\A"([^"]+)":"([^"]*)"\z'


def file_sizes(lines: DataFrame) -> DataFrame:
    """Return the line count, empty line count, and total and maximum line length per file."""
    return (
        lines.withColumn("length", F.length("line_text"))
        .groupBy("dt", "file_name")
        .agg(
            F.count("*").alias("line_count"),
            F.count_if(F.col("length") == 0).alias("empty_lines"),
            F.sum("length").alias("characters"),
            F.max("length").alias("longest_line"),
        )
    )


def count_line_shapes(lines: DataFrame) -> DataFrame:
    """Count each day's lines by prefix and suffix, as a cheap check for malformed input."""
    text = F.col("line_text")
    shape = (
        F.when(F.col("length") <= 1, "short")
        .when(~text.startswith('{"'), "no_start")
        .when(~text.contains(f'"{ROWS_KEY}":{ARRAY_OPENING}'), "no_marker")
        .when(text.endswith('"}'), "ends_field")
        .when(text.endswith(ARRAY_CLOSING + "}"), "ends_rows")
        .otherwise("other_end")
    )
    return (
        lines.withColumn("length", F.length(text))
        .groupBy("dt", shape.alias("shape"))
        .agg(
            F.count("*").alias("line_count"),
            F.min("line_id").alias("first_line_id"),
            F.max("length").alias("longest_line"),
        )
    )


def split_into_fragments(lines: DataFrame) -> DataFrame:
    """Split each line at its first array of objects into prefix (0), suffix (1) and elements (2+).

    If there is no such array, the whole line is the prefix. Delimiters also match inside quoted
    values.
    """
    prefix = F.get("_halves", 0)
    remainder = F.get("_halves", 1)
    array_body = F.get("_tail", 0)
    suffix = F.get("_tail", 1)
    fragments = F.when(F.isnull(suffix), F.array("line_text", F.lit(""))).otherwise(
        F.concat(
            F.array(prefix, suffix), F.split(array_body, re.escape(ELEMENT_BOUNDARY))
        )
    )
    return (
        lines.withColumn("_halves", F.split("line_text", re.escape(ARRAY_OPENING), 2))
        .withColumn("_tail", F.split(remainder, re.escape(ARRAY_CLOSING), 2))
        .select("line_id", F.posexplode(fragments).alias("fragment_no", "fragment"))
    )


def recover_key_value_pairs(lines: DataFrame) -> DataFrame:
    """Split malformed lines on commas and brackets and extract intact ``"key":"value"`` tokens."""
    tokens = F.posexplode(F.split("line_text", r"[,{}\[\]]")).alias("token_no", "token")
    return (
        lines.select("line_id", tokens)
        .filter(F.col("token").rlike(_KEY_VALUE_PATTERN))
        .select(
            "line_id",
            "token_no",
            F.regexp_extract("token", _KEY_VALUE_PATTERN, 1).alias("key_name"),
            F.regexp_extract("token", _KEY_VALUE_PATTERN, 2).alias("value_text"),
        )
    )


def deduplicate_lines(lines: DataFrame) -> DataFrame:
    """Deduplicate by text, keeping the first line in log order with ``copies`` and ``last_dt``."""
    return (
        lines.groupBy(digest("line_text"))
        .agg(
            F.min(F.struct(*LOG_ORDER)).alias("first"),
            F.count("*").alias("copies"),
            F.max("dt").alias("last_dt"),
        )
        .select("first.line_id", "first.dt", "first.file_name", "copies", "last_dt")
    )
