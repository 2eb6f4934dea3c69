"""Build one nested document per cut, with all its rows in log order and no row limit."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerfline.documents.building import LOG_TIME_FIELD
from kerfline.functions.json_pieces import NO_LIMIT
from kerfline.logs.parsing import parse_valid_lines
from kerfline.logs.schema import CUT_ROW_KEYS, ROWS_KEY, cut_fields
from kerfline.operators.evaluation import with_column_once

_SCHEMA = (
    "CutID string, MachineID string, row_count int, "
    f"{ROWS_KEY} array<struct<{', '.join(f'{key}: string' for key in CUT_ROW_KEYS)}>>"
)


def build_cut_documents(lines: DataFrame) -> DataFrame:
    """Build one document per cut, using ``CutID`` as the document ID.

    Each line's rows are serialized to JSON before the shuffle, so the single task that assembles
    a document only concatenates strings. The write fails if a document is too large for the store.
    """
    reports = parse_valid_lines(lines, cut_fields("CutID", "MachineID", *CUT_ROW_KEYS))
    fragments = (
        reports.withColumn("row_count", F.array_size("elements"))
        .filter("CutID IS NOT NULL AND row_count > 0")
        .withColumn("listed", _to_json(F.col("elements")))
        .withColumn("entries", F.expr("substring(listed, 2, length(listed) - 2)"))
    )
    cuts = fragments.groupBy("CutID").agg(
        F.sum("row_count").alias("row_count"),
        F.sort_array(F.collect_list(F.struct("line_id", "MachineID", "entries"))).alias(
            "pieces"
        ),
    )
    header = F.struct(
        "CutID", F.col("pieces")[0]["MachineID"].alias("MachineID"), "row_count"
    )
    json_prefix = F.regexp_replace(_to_json(header), r"\}\z", f',"{ROWS_KEY}":[')
    return cuts.select(
        F.col("CutID").alias("doc_id"),
        F.concat(json_prefix, F.array_join("pieces.entries", ","), F.lit("]}")).alias(
            "doc_text"
        ),
        F.current_timestamp().alias(LOG_TIME_FIELD),
    )


def read_cuts(documents: DataFrame) -> DataFrame:
    """Parse cut documents into one row per cut."""
    cut = F.from_json("doc_text", _SCHEMA, {"maxStringLen": NO_LIMIT})
    return with_column_once(documents, "cut", cut).select("cut.*")


def _to_json(value: Column) -> Column:
    return F.to_json(value, {"ignoreNullFields": "true"})
