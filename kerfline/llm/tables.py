"""Readers for the Parquet tables in a corpus directory, each stored as ``<name>.parquet``.

The tables are ``documents`` (doc_id, text, source), ``labels`` (doc_id, quality), ``benchmark``
(item_id, text), ``embeddings`` (vec_id, embedding) and ``conversations`` (conv_id, turn, role,
text).
"""

from pyspark.sql import DataFrame, SparkSession

from kerfline.sources.tables import repartition_small_input, table_path


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name``, including any additional columns."""
    return spark.read.parquet(table_path(data_dir, name))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table, repartitioning small inputs so that all cores are used."""
    documents = read_table(spark, data_dir, "documents")
    return repartition_small_input(
        documents, table_path(data_dir, "documents"), "doc_id"
    )
