"""Statistics and limits for the cutting parameters. A *reading* is a numeric ``ItemValue``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kerfline.functions.values import as_number, as_time
from kerfline.logs.parsing import flatten_lines
from kerfline.logs.schema import cut_fields
from kerfline.operators.clipping import sigma_clip
from kerfline.operators.evaluation import with_column_once
from kerfline.operators.histograms import describe_histogram, build_histogram
from kerfline.operators.joins import fits_broadcast, join_groups
from kerfline.operators.picking import latest_per_key
from kerfline.operators.timelines import asof_join

# Names of the items with numeric values.
PARAMETERS = (
    "FeedRate",
    "SpindleSpeed",
    "SpindleLoad",
    "CoolantTemp",
    "Vibration",
    "WireTension",
    "AirPressure",
    "CutDepth",
)
PROGRAM_ITEM = ["Program", "ItemName"]

_BROADCAST_THRESHOLD_BYTES = 1024 * 1024


def extract_readings(lines: DataFrame, *keys: str) -> DataFrame:
    """Flatten lines into rows with ``ItemName``, ``keys`` and ``reading`` (null if non-numeric)."""
    rows = flatten_lines(lines, cut_fields("ItemName", "ItemValue", *keys))
    return with_column_once(rows, "reading", as_number("ItemValue"))


def compute_value_statistics(lines: DataFrame) -> DataFrame:
    """Compute the exact count, range, mean, standard deviation and median per program and item."""
    histogram = build_histogram(
        extract_readings(lines, "Program"), PROGRAM_ITEM, "reading"
    )
    non_numeric_counts = histogram.groupBy(*PROGRAM_ITEM).agg(
        F.sum(F.nvl2("value", F.lit(0), "weight")).alias("other_values")
    )
    stats = describe_histogram(histogram, PROGRAM_ITEM, {"median": 0.5})
    return join_groups(non_numeric_counts, stats, PROGRAM_ITEM, "left").selectExpr(
        *PROGRAM_ITEM,
        "coalesce(size, 0) AS readings",
        "other_values",
        "least AS min_value",
        "greatest AS max_value",
        "mean AS mean_value",
        "deviation AS stddev_value",
        "median AS median_value",
    )


def estimate_quantiles(lines: DataFrame, accuracy: int = 1_000) -> DataFrame:
    """Estimate p5, p50 and p95 per machine and item, with a rank error within ``1 / accuracy``."""
    return (
        extract_readings(lines, "MachineID")
        .filter(F.isnotnull("reading"))
        .groupBy("MachineID", "ItemName")
        .agg(
            F.count("*").alias("readings"),
            F.percentile_approx("reading", [0.05, 0.5, 0.95], accuracy).alias("found"),
        )
        .selectExpr("*", "found[0] AS p05", "found[1] AS p50", "found[2] AS p95")
        .drop("found")
    )


def pivot_parameters(
    lines: DataFrame, parameters: Sequence[str] = PARAMETERS
) -> DataFrame:
    """Pivot to one row per cut, with a column for each parameter's mean reading."""
    item = F.col("ItemName")
    reading = F.col("reading")
    return (
        extract_readings(lines, "CutID")
        .filter(F.isnotnull("CutID"))
        .groupBy("CutID")
        .agg(
            F.count(F.when(item.isin(*parameters), reading)).alias("readings"),
            *[F.avg(F.when(item == name, reading)).alias(name) for name in parameters],
        )
    )


def compute_control_limits(lines: DataFrame, sigmas: float = 3.0) -> DataFrame:
    """Clip outliers, then compute limits at ``sigmas`` standard deviations per program and item."""
    readings = extract_readings(lines, "Program").dropna(
        subset=[*PROGRAM_ITEM, "reading"]
    )
    histogram = build_histogram(readings, PROGRAM_ITEM, "reading")
    half_width = sigmas * F.col("deviation")
    # The epsilon prevents rounding errors from clipping a value that lies exactly on the limit.
    return sigma_clip(histogram, PROGRAM_ITEM, sigmas + 1e-6).select(
        *PROGRAM_ITEM,
        F.col("size").alias("readings"),
        "kept",
        F.col("passes").alias("rounds"),
        F.col("mean").alias("center"),
        (F.col("mean") - half_width).alias("low_limit"),
        (F.col("mean") + half_width).alias("high_limit"),
    )


def find_limit_violations(
    lines: DataFrame,
    limits: DataFrame,
    broadcast_bytes: int = _BROADCAST_THRESHOLD_BYTES,
) -> DataFrame:
    """Return readings that violate the limit revision in effect at their event time.

    A limits table of up to ``broadcast_bytes`` is broadcast to avoid shuffling the readings.
    Larger tables use an as-of join instead.
    """
    revisions = latest_per_key(
        limits.withColumnsRenamed({"program_name": "Program", "item_name": "ItemName"}),
        keys=[*PROGRAM_ITEM, "valid_from"],
        version=["limit_id"],
    )
    readings = (
        extract_readings(lines, "CutID", "Program", "EventTime")
        .filter(F.isnotnull("reading"))
        .withColumn("time", as_time("EventTime"))
        .select("line_id", "row_no", "CutID", *PROGRAM_ITEM, "reading", "time")
    )
    if fits_broadcast(limits, broadcast_bytes):
        revision_window = Window.partitionBy(*PROGRAM_ITEM).orderBy("valid_from")
        periods = revisions.withColumn(
            "valid_to", F.lead("valid_from").over(revision_window)
        )
        joined = readings.join(F.broadcast(periods), PROGRAM_ITEM)
        joined = joined.filter(
            "time >= valid_from AND (valid_to IS NULL OR time < valid_to)"
        )
    else:
        history = revisions.withColumnRenamed("valid_from", "time")
        joined = asof_join(readings, history, PROGRAM_ITEM, "time", "revision")
        joined = joined.drop("time").select("*", "revision.*")
    # Spark orders NaN above every number, so only the low limit needs a NaN check.
    side_sql = """CASE WHEN reading < low_limit AND NOT isnan(low_limit) THEN 'low'
                   WHEN reading > high_limit THEN 'high' END"""
    return joined.selectExpr(
        "line_id",
        "row_no",
        "CutID",
        "ItemName",
        "reading",
        "limit_id",
        f"{side_sql} AS side",
    ).filter(F.isnotnull("side"))
