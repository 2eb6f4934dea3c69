"""Plans that report on machines using their recorded status messages."""

from pyspark.sql import DataFrame, SparkSession

from kerfline.analytics import machines
from kerfline.sources.tables import read_table, read_table_for_parsing


def machine_state_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse each machine's status history into intervals of constant state."""
    return machines.build_state_intervals(
        read_table_for_parsing(spark, data_dir, "machine_messages")
    )


def machine_utilization_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each machine's daily running seconds, alarm seconds and utilization."""
    return machines.compute_daily_utilization(
        read_table_for_parsing(spark, data_dir, "machine_messages")
    )


def temperature_load_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a regression of temperature on load for each machine."""
    return machines.fit_temperature_regressions(
        read_table_for_parsing(spark, data_dir, "machine_messages")
    )


def log_status_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each cut report to its machine's latest state and temperature as of the report time."""
    lines = read_table_for_parsing(spark, data_dir, "cutparam_lines")
    return machines.join_status_as_of_reports(
        lines, read_table_for_parsing(spark, data_dir, "machine_messages")
    )


def cut_alarm_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the alarms that a machine raised during each of its cuts."""
    lines = read_table_for_parsing(spark, data_dir, "cutparam_lines")
    return machines.find_alarms_during_cuts(
        lines, read_table_for_parsing(spark, data_dir, "machine_messages")
    )


def unregistered_machines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unregistered machine ids that send data, with their possible registered matches."""
    return machines.unregistered_machines(
        read_table_for_parsing(spark, data_dir, "cutparam_lines"),
        read_table_for_parsing(spark, data_dir, "machine_messages"),
        read_table(spark, data_dir, "machines"),
    )
