"""Conversion of raw values to numbers, timestamps and strings.

Unparseable values become null. Results are independent of the session's time zone and
ANSI mode.
"""

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from kerfline.functions.columns import to_column

SECONDS_PER_DAY = 86_400

# Spark's casts alone are too permissive: they accept 'NaN', '1f', '0x1p3' and partial timestamps.
_NUMBER_PATTERN = r"\A *[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *\z"
_INTEGER_PART_PATTERN = r"\A *([+-]?[0-9]++)(?:\.[0-9]*+)? *\z"
_TIMESTAMP_PATTERN = r"\A(?:19|2[0-9])[0-9]{2}-[0-9]{2}-[0-9]{2} (?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"


def as_number(text: Column | str) -> Column:
    """Parse a finite decimal number as a double, allowing an exponent and surrounding spaces."""
    text = to_column(text)
    value = text.try_cast("double")
    return F.when(text.rlike(_NUMBER_PATTERN) & (F.abs(value) < float("inf")), value)


def as_integer(text: Column | str) -> Column:
    """Parse the integer part of a number as a 32-bit integer. Exponent notation returns null."""
    return F.regexp_extract(text, _INTEGER_PART_PATTERN, 1).try_cast("int")


def as_time(text: Column | str) -> Column:
    """Parse a valid UTC timestamp in strict ``yyyy-MM-dd HH:mm:ss`` format (years 1900 to 2999)."""
    text = to_column(text)
    seconds = F.unix_timestamp(text.try_cast("timestamp_ntz"))
    return F.when(text.rlike(_TIMESTAMP_PATTERN), F.timestamp_seconds(seconds))


def register_sql_functions(spark: SparkSession) -> None:
    """Register ``as_number`` and ``as_time`` as temporary SQL functions in this session."""
    spark.sql(f"""
        CREATE OR REPLACE TEMPORARY FUNCTION as_number(text STRING) RETURNS DOUBLE
        RETURN CASE WHEN text RLIKE r'{_NUMBER_PATTERN}' AND abs(try_cast(text AS DOUBLE)) < double('inf')
                    THEN try_cast(text AS DOUBLE) END""")
    spark.sql(
        f"""
        CREATE OR REPLACE TEMPORARY FUNCTION as_time(text STRING) RETURNS TIMESTAMP
        RETURN CASE WHEN text RLIKE r'{_TIMESTAMP_PATTERN}' THEN try_cast(text || 'Z' AS TIMESTAMP) END"""
    )


def period_number(timestamp: Column | str, seconds: int) -> Column:
    """Return the number of whole periods of ``seconds`` between the epoch and ``timestamp``."""
    return F.floor(F.unix_seconds(timestamp) / seconds)


def period_start(timestamp: Column | str, seconds: int) -> Column:
    """Round ``timestamp`` down to a multiple of ``seconds`` since the epoch."""
    return F.timestamp_seconds(period_number(timestamp, seconds) * seconds)


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of ``timestamp``."""
    return F.date_from_unix_date(period_number(timestamp, SECONDS_PER_DAY).cast("int"))


def format_iso_millis(timestamp: Column | str) -> Column:
    """``time`` spelled like ``2025-03-04T09:15:00.250Z``."""
    epoch = F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    utc_ntz = F.timestamp_add("MILLISECOND", F.unix_millis(timestamp), epoch)
    return F.to_csv(
        F.struct(utc_ntz), {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"}
    )


def decode_utf8_lossy(data: Column | str) -> Column:
    """Decode bytes as UTF-8, replacing each invalid sequence with U+FFFD."""
    return F.make_valid_utf8(to_column(data).cast("string"))


def try_decode_utf8(data: Column | str) -> Column:
    """Decode bytes as UTF-8, returning null if they contain an invalid sequence."""
    return F.try_validate_utf8(to_column(data).cast("string"))


def digest(content: Column | str) -> Column:
    """Return the 32-byte SHA-256 digest, to shuffle and compare instead of the full text."""
    return F.unhex(F.sha2(content, 256))
