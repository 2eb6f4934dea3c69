"""Flattened rows partitioned by ``EventTime`` date and loaded by arrival date."""

from collections import defaultdict
from datetime import date
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerfline.functions.values import as_time, utc_date
from kerfline.logs.parsing import RECORD, flatten_or_reject, validate_lines
from kerfline.logs.schema import cut_fields
from kerfline.sinks.folder_table import FolderTable
from kerfline.sinks.verdicts import (
    VERDICT,
    filter_accepted,
    quarantined,
    with_validation_status,
)

_SOURCE_COLUMNS = ("line_id", "dt", "file_name")
_SCHEMA = (
    "line_id bigint, dt date, file_name string, line_text string, reason string, row_no int, "
    + "".join(f"{field.column} string, " for field in cut_fields())
    + f"{VERDICT} string, event_day date"
)


class _Days(NamedTuple):
    """The inclusive arrival date range of a load, also used as its commit label."""

    first: date
    last: date

    @classmethod
    def of(cls, label: str) -> "_Days":
        return cls(*map(date.fromisoformat, label.split(".")))

    def label(self) -> str:
        return f"{self.first}.{self.last}"

    def hold_line(self) -> Column:
        return F.expr(f"dt BETWEEN DATE '{self.first}' AND DATE '{self.last}'")

    def overlap(self, other: "_Days") -> bool:
        return self.first <= other.last and other.first <= self.last


class EventDayTable:
    """A table in which each load supersedes earlier loads for the same arrival dates only.

    Late-arriving lines land in their event date's partition, and reruns create no duplicates.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._files = FolderTable(spark, folder, _SCHEMA, [VERDICT, "event_day"])

    def load(
        self, lines: DataFrame, first_day: date = date.min, last_day: date = date.max
    ) -> None:
        """Load or reload the lines that arrived from ``first_day`` to ``last_day``, inclusive."""
        date_range = _Days(first_day, last_day)
        # Rebalance by day before flattening to avoid shuffling the envelope once per element.
        rebalanced = (
            validate_lines(lines.filter(date_range.hold_line()), cut_fields())
            .withColumn("event_day", utc_date(as_time(f"{RECORD}.EventTime")))
            .hint("rebalance", "event_day")
        )
        flattened = with_validation_status(
            flatten_or_reject(rebalanced), F.isnull("reason")
        )
        self._files.write(flattened, date_range.label())

    def read(self) -> DataFrame:
        """Return all accepted rows. Filtering on ``event_day`` prunes partitions."""
        return filter_accepted(self._latest_loads()).drop("line_text", "reason")

    def quarantined(self) -> DataFrame:
        """Return the invalid lines for the loaded dates, with their rejection reason."""
        return quarantined(self._latest_loads()).select(
            *_SOURCE_COLUMNS, "line_text", "reason"
        )

    def _latest_loads(self) -> DataFrame:
        """For each arrival date, return the rows from the latest load that covers it."""
        later_ranges = set()
        loads_by_overlaps = defaultdict(list)
        for commit in reversed(self._files.commits()):
            date_range = _Days.of(commit.label)
            if date_range not in later_ranges:
                loads_by_overlaps[
                    frozenset(filter(date_range.overlap, later_ranges))
                ].append(commit)
            later_ranges.add(date_range)
        dfs = [
            reduce(
                DataFrame.where,
                [~date_range.hold_line() for date_range in overlaps],
                self._files.read(loads),
            )
            for overlaps, loads in loads_by_overlaps.items()
        ]
        return reduce(DataFrame.unionByName, dfs) if dfs else self._files.read()
