"""Convert records that arrive as positional arrays of cells into named columns."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bind_cells(
    records: DataFrame, column_names: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Map the ``cells`` array to ``column_names`` by position, leaving values unchanged.

    Returns the mapped records and the rejected records. A record with the wrong number of cells is
    rejected rather than padded or truncated, since the missing cell cannot be identified.
    """
    all_names = [name.lower() for name in (*column_names, *records.columns)]
    if len(set(all_names)) < len(all_names):
        raise ValueError(
            f"column names must differ from each other and from {records.columns}"
        )
    is_valid = F.array_size("cells").eqNullSafe(len(column_names))
    columns = [
        F.get("cells", index).alias(name) for index, name in enumerate(column_names)
    ]
    return records.filter(is_valid).select("*", *columns).drop("cells"), records.filter(
        ~is_valid
    )
