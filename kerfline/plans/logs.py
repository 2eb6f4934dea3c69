"""Plans that parse, validate and transform the raw logs."""

from pyspark.sql import DataFrame, SparkSession

from kerfline.logs import (
    completion,
    discovery,
    layouts,
    open_form,
    parsing,
    positions,
    raw_text,
)
from kerfline.logs.completion import REPORT_COLUMNS
from kerfline.logs.item_audits import find_corrected_items, find_missing_items
from kerfline.logs.lateness import arrival_delays
from kerfline.logs.schema import cut_fields, declare_fields
from kerfline.sinks.console import PREVIEW_ROWS, preview
from kerfline.sources.tables import read_both_logs, read_table, read_table_for_parsing


def flatten_log_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the cut log to one row per element, with its position and envelope fields."""
    lines = read_table_for_parsing(spark, data_dir, "cutparam_lines")
    return parsing.flatten_lines(lines.select("line_id", "line_text"), cut_fields())


def flatten_with_extras(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the general log into four declared columns, keeping all other keys as extras."""
    lines = read_table_for_parsing(spark, data_dir, "shipper_lines").select(
        "line_id", "line_text"
    )
    fields = declare_fields(envelope=["MachineID", "Kind"], row=["Code", "Level"])
    return open_form.flatten_keeping_extras(lines, fields)


def log_key_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the general log into a long-format table of key-value pairs."""
    lines = read_table_for_parsing(spark, data_dir, "shipper_lines")
    return open_form.explode_key_values(lines.select("line_id", "line_text"))


def discover_log_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the frequency and the first and last occurrence of every key in both logs."""
    return discovery.key_profile(read_both_logs(spark, data_dir), by=["log_name"])


def log_layout_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the line layouts in each cut log file, with their row counts."""
    return layouts.layout_profile(
        read_table_for_parsing(spark, data_dir, "cutparam_lines")
    )


def first_record_schema_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each file for rows that a header inferred from its first record would misread."""
    return layouts.audit_headers(
        read_table_for_parsing(spark, data_dir, "cutparam_lines")
    )


def line_shape_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each day's lines by prefix and suffix, without parsing them."""
    return raw_text.count_line_shapes(read_table(spark, data_dir, "cutparam_lines"))


def log_line_fragments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each line of the general log into prefix, suffix and row fragments."""
    fragments = raw_text.split_into_fragments(
        read_table(spark, data_dir, "shipper_lines")
    )
    preview(fragments, "Line fragments")
    return fragments


def salvage_damaged_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover intact key-value pairs from invalid cut log lines."""
    return raw_text.recover_key_value_pairs(
        parsing.get_invalid_lines(
            read_table_for_parsing(spark, data_dir, "cutparam_lines")
        )
    )


def completion_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report readings above 20 percent completion directly from the log, without saving it."""
    lines = read_table_for_parsing(spark, data_dir, "cutparam_lines").select(
        "line_id", "line_text"
    )
    return completion.completion_report(
        parsing.flatten_lines(lines, cut_fields(*REPORT_COLUMNS))
    )


def threshold_integer_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the completion report comparing integer-truncated rates, as older Spark versions did."""
    lines = read_table_for_parsing(spark, data_dir, "cutparam_lines").select(
        "line_id", "line_text"
    )
    return completion.truncated_rate_report(
        parsing.flatten_lines(lines, cut_fields(*REPORT_COLUMNS))
    )


def preview_first_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 20 rows of the completion report, in log order."""
    lines = read_table_for_parsing(spark, data_dir, "cutparam_lines")
    report = completion.completion_report(
        parsing.flatten_lines(lines, cut_fields(*REPORT_COLUMNS))
    )
    first_rows = completion.first_rows(report, PREVIEW_ROWS)
    return first_rows.select("row_index", "line_id", "row_no", *REPORT_COLUMNS)


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the arrival delay of cut log lines per day and machine."""
    return arrival_delays(read_table_for_parsing(spark, data_dir, "cutparam_lines"))


def missing_cut_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cuts with gaps in their item numbers, which indicate lost lines."""
    return find_missing_items(read_table_for_parsing(spark, data_dir, "cutparam_lines"))


def corrected_cut_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find items that were resent with a different value."""
    return find_corrected_items(
        read_table_for_parsing(spark, data_dir, "cutparam_lines")
    )


def line_positional_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign consecutive indexes to the usable lines, both globally and within each file."""
    return positions.index_lines(read_table(spark, data_dir, "cutparam_lines"))


def positional_zip_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join envelope prefixes and suffixes by position."""
    return positions.join_envelope_parts_by_position(
        read_table_for_parsing(spark, data_dir, "cutparam_lines")
    )


def positional_join_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join envelopes to rows by position, flagging rows attributed to the wrong line."""
    return positions.join_envelopes_to_rows_by_position(
        read_table_for_parsing(spark, data_dir, "cutparam_lines")
    )
