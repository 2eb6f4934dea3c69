"""Table of the latest version of each cut item."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerfline.functions.values import as_time
from kerfline.logs.parsing import RECORD, flatten, parse_lines
from kerfline.logs.schema import cut_fields
from kerfline.operators.picking import latest_per_key
from kerfline.sinks.folder_table import FolderTable, MergeTable
from kerfline.sinks.verdicts import (
    VERDICT,
    filter_accepted,
    quarantined,
    with_validation_status,
)

_KEY = ("CutID", "ItemNo")
_TEXT_COLUMNS = (*_KEY, "MachineID", "ItemName", "ItemValue", "CompleteRate")
_VERSION_COLUMNS = ("event_time", "line_id", "row_no")
_SCHEMA = (
    "".join(f"{name} string, " for name in _TEXT_COLUMNS)
    + f"event_time timestamp, line_id bigint, row_no int, {VERDICT} string"
)
_HAS_KEY = "CutID IS NOT NULL AND ItemNo IS NOT NULL"


class CutItemsTable:
    """Keeps the latest row per key by ``EventTime``, then highest ``line_id`` and ``row_no``.

    Merges are idempotent and order-independent, provided that each line has a stable
    ``line_id``. They are also atomic: a failed merge leaves the table unchanged.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._table = MergeTable(
            FolderTable(spark, folder, _SCHEMA, [VERDICT]), _get_latest_versions
        )

    def merge(self, lines: DataFrame) -> None:
        """Upsert the items in ``lines`` and quarantine rows with a null key."""
        parsed = parse_lines(lines, cut_fields(*_TEXT_COLUMNS, "EventTime"))
        items = flatten(parsed.withColumn("event_time", as_time(f"{RECORD}.EventTime")))
        self._table.merge(
            with_validation_status(
                items.select(*_TEXT_COLUMNS, *_VERSION_COLUMNS), F.expr(_HAS_KEY)
            )
        )

    def read(self) -> DataFrame:
        """Return one row per cut and item."""
        return filter_accepted(self._table.read())

    def quarantined(self) -> DataFrame:
        """Return the rows with a null ``CutID`` or ``ItemNo``."""
        return quarantined(self._table.read())


def _get_latest_versions(rows: DataFrame) -> DataFrame:
    """Return the latest row per key, deduplicating null-key rows by ``line_id`` and ``row_no``."""
    fallback_key = F.expr(f"if({_HAS_KEY}, NULL, line_id || ':' || row_no)")
    keys = [VERDICT, *_KEY, "origin"]
    return latest_per_key(
        rows.withColumn("origin", fallback_key), keys, _VERSION_COLUMNS
    ).drop("origin")
