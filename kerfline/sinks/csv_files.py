"""Headerless CSV that round-trips every value losslessly."""

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Use RFC 4180 quoting and disable Spark's default whitespace trimming and line-ending detection.
_CSV_OPTIONS = {
    "header": "false",
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write CSV to a new directory, with nulls as empty fields and empty strings as ``""``."""
    df.write.mode("errorifexists").options(**_CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read CSV files written by ``write_csv``."""
    return spark.read.options(**_CSV_OPTIONS).csv(
        path,
        schema,
        mode="FAILFAST",
        multiLine=True,
        # Spark reads a value equal to the null marker as null even if it is quoted. A random
        # marker matches no real value, so only unquoted empty fields become null.
        nullValue=secrets.token_hex(16),
        # The default is U+0000, which would be stripped from quoted values.
        charToEscapeQuoteEscaping='"',
    )
