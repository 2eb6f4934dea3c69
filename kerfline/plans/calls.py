"""Plans over the call-detail records."""

from pyspark.sql import DataFrame, SparkSession

from kerfline.analytics import calls
from kerfline.sources.tables import read_table
from kerfline.workspace import new_folder


def call_records_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the call records into a table of six named string columns."""
    records = read_table(spark, data_dir, "call_records")
    return calls.load_calls(records, new_folder(spark, "misfit-calls"))


def call_switch_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate hourly call counts and talk time per switch and call type."""
    records = read_table(spark, data_dir, "call_records")
    return calls.aggregate_switch_traffic(records, new_folder(spark, "invalid-calls"))


def call_chain_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the root of each call's chain, flagging broken chains and cycles."""
    return calls.find_chain_roots(read_table(spark, data_dir, "call_records"))
