"""Sequential indexes for log lines, and audits of tools that join parts of lines by position.

Joining the n-th envelope to the n-th array misaligns rows from the first line that lacks either
one. This library never flattens that way; these jobs show which rows such a join would misalign.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerfline.logs.layouts import FILE_KEY, with_envelope_flags
from kerfline.logs.parsing import RECORD, elements_column
from kerfline.logs.raw_text import LOG_ORDER
from kerfline.logs.schema import cut_fields
from kerfline.operators.ordering import (
    join_by_position,
    sort_into_chunks,
    with_position,
)
from kerfline.workspace import cached


def index_lines(lines: DataFrame) -> DataFrame:
    """Assign global and per-file indexes to lines longer than one character."""
    eligible_lines = lines.filter(F.length("line_text") > 1).select(*LOG_ORDER)
    globally_indexed = with_position(
        sort_into_chunks(eligible_lines, LOG_ORDER), "line_index"
    )
    return with_position(globally_indexed, "index_in_file", FILE_KEY).select(
        "line_id", "line_index", "index_in_file"
    )


def join_envelope_parts_by_position(lines: DataFrame) -> DataFrame:
    """Join the n-th line with keys before its array to the n-th line with keys after its array."""
    lines_with_arrays = with_envelope_flags(lines).filter(
        F.isnotnull(elements_column())
    )
    with cached(
        lines_with_arrays.select(*LOG_ORDER, "has_front", "has_back")
    ) as flags_df:
        front_df, back_df = (
            flags_df.filter(flag).select(*LOG_ORDER)
            for flag in ("has_front", "has_back")
        )
        pairs = join_by_position(front_df, back_df, LOG_ORDER)
    return pairs.selectExpr(
        "pair_index",
        "left.line_id AS front_line_id",
        "right.line_id AS back_line_id",
        "left.line_id = right.line_id AS same_line",
    )


def join_envelopes_to_rows_by_position(lines: DataFrame) -> DataFrame:
    """Within each file, join the n-th envelope to the rows of the n-th non-empty array."""
    parsed = with_envelope_flags(lines, cut_fields("CutID", "ItemValue")).select(
        *LOG_ORDER,
        F.expr("has_front OR has_back").alias("has_envelope"),
        F.col(f"{RECORD}.CutID"),
        elements_column()["ItemValue"].alias("item_values"),
    )
    with cached(parsed):
        envelopes = parsed.filter("has_envelope").select(*LOG_ORDER, "CutID")
        arrays = parsed.filter(F.array_size("item_values") > 0).select(
            *LOG_ORDER, "item_values"
        )
        pairs = join_by_position(envelopes, arrays, ["line_id"], within=FILE_KEY)
    rows = pairs.select(
        "*", F.posexplode("right.item_values").alias("row_no", "ItemValue")
    )
    return rows.selectExpr(
        "right.line_id AS rows_line_id",
        "row_no",
        "pair_index",
        "left.line_id AS envelope_line_id",
        "left.CutID",
        "ItemValue",
        "left.line_id != right.line_id AS misaligned",
    )
