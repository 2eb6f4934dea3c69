"""Offset ranges. They stay small, holding at most two offsets per broker partition."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerfline.functions.columns import sql_string

PARTITION = ["topic", "msg_partition"]

Offsets = Mapping[tuple[str, int], int]


@dataclass(frozen=True)
class OffsetRange:
    """Offsets from ``start`` (inclusive) to ``end`` (exclusive) for each topic partition.

    A partition with no bound is unbounded on that side. Instead of ``end``, the range may stop at
    each partition's first message sent at or after the timestamp ``until``.
    """

    start: Offsets = field(default_factory=dict)
    end: Offsets = field(default_factory=dict)
    until: datetime | None = None

    def __post_init__(self) -> None:
        if self.end and self.until:
            raise ValueError("a range ends either at offsets or at a moment")

    def may_hold(self, topic_partition: tuple[str, int]) -> bool:
        """Return whether the offset bounds for ``topic_partition`` form a non-empty range."""
        return self.start.get(topic_partition, 0) < self.end.get(
            topic_partition, math.inf
        )

    def holds(self) -> Column:
        """Build a filter for the offset bounds, using literals to allow predicate pushdown."""
        return F.expr(
            _balanced_conjunction(
                [
                    f"(topic != {sql_string(topic)} OR msg_partition != {partition:d} "
                    f"OR msg_offset {comparison} {offset:d}L)"
                    for bounds, comparison in ((self.start, ">="), (self.end, "<"))
                    for (topic, partition), offset in sorted(bounds.items())
                ]
            )
        )


def collect_offsets(df: DataFrame, offset_agg: Column) -> dict[tuple[str, int], int]:
    """Compute ``offset_agg`` for each topic partition in ``df`` and collect it to the driver."""
    rows = df.groupBy(*PARTITION).agg(offset_agg).collect()
    return {(topic, partition): offset for topic, partition, offset in rows}


def _balanced_conjunction(conditions: Sequence[str]) -> str:
    """AND the conditions as a balanced tree; a chain of thousands would overflow the stack."""
    if len(conditions) < 2:
        return conditions[0] if conditions else "true"
    mid = len(conditions) // 2
    return f"({_balanced_conjunction(conditions[:mid])} AND {_balanced_conjunction(conditions[mid:])})"
