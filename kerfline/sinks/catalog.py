"""Managed tables and views in the session's catalog."""

import uuid

from pyspark.sql import DataFrame, SparkSession

from kerfline.functions.columns import sql_string


def publish_table(df: DataFrame, table: str, view: str) -> DataFrame:
    """Save ``df`` as a managed ``table`` and return a temporary ``view`` over it.

    Fails if the table exists. The view reads the saved files, so queries do not recompute ``df``.
    """
    spark = df.sparkSession
    df.write.format("parquet").mode("errorifexists").saveAsTable(table)
    spark.table(table).createOrReplaceTempView(view)
    return spark.table(view)


def new_database(spark: SparkSession, location: str) -> str:
    """Create a uniquely named database that stores its managed tables in ``location``."""
    name = f"kerfline_{uuid.uuid4().hex}"
    spark.sql(f"CREATE DATABASE {name} LOCATION {sql_string(location)}")
    return name
