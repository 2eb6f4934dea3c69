"""Column profiling for all-string tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerfline.functions.columns import named
from kerfline.functions.values import as_number

PROFILE_SCHEMA = (
    "column_name string, data_type string, row_count bigint, filled bigint, "
    "distinct_values bigint, numeric_values bigint"
)


def profile_columns(table: DataFrame) -> DataFrame:
    """Count each column's rows and its non-null, distinct and numeric values in a single scan."""
    cells = F.posexplode(F.array(*map(named, table.columns))).alias("column", "value")
    data_types = [data_type for _, data_type in table.dtypes]
    return (
        table.select(cells)
        .groupBy("column", "value")
        .count()
        .groupBy(
            F.get(F.lit(table.columns), "column").alias("column_name"),
            F.get(F.lit(data_types), "column").alias("data_type"),
        )
        .agg(
            F.sum("count").alias("row_count"),
            F.sum(F.nvl2("value", "count", F.lit(0))).alias("filled"),
            F.count("value").alias("distinct_values"),
            F.sum(F.nvl2(as_number("value"), "count", F.lit(0))).alias(
                "numeric_values"
            ),
        )
    )
