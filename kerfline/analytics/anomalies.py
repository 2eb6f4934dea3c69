"""Rank cuts by how far their readings deviate from their program's baseline."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerfline.analytics.readings import PROGRAM_ITEM
from kerfline.functions.values import as_number
from kerfline.logs.parsing import flatten_lines
from kerfline.logs.schema import cut_fields
from kerfline.operators.histograms import describe_histogram, build_histogram
from kerfline.operators.joins import lookup
from kerfline.operators.ordering import number_rows
from kerfline.workspace import stage

NUM_PHASES = 4

# Each reading is compared with the first level that has enough readings, falling back to the last.
BASELINE_LEVELS = ([*PROGRAM_ITEM, "phase"], PROGRAM_ITEM, ["ItemName"])
MIN_BASELINE_READINGS = 8

# One bad sensor reading, even in a short cut, must not outrank a consistently abnormal cut.
# Deviations are therefore capped, and each score is smoothed with a prior of typical readings.
MAX_DEVIATION = 6.0
PRIOR_READINGS = 8

# Interquartile range of a normal distribution, in standard deviations.
_IQR_PER_STDDEV = 1.349


def rank_anomalies(lines: DataFrame) -> DataFrame:
    """Rank cuts by an unsupervised anomaly score; ``place`` 1 is the most anomalous.

    A program's *baseline* is the median and interquartile range of each parameter in each quarter
    of a cut's progress. With too few readings, it falls back to the program's whole-cut baseline,
    then to the parameter's baseline across all programs. A reading's deviation is its distance
    from the median in robust standard deviations. A cut's ``score`` is the root mean square of its
    deviations: about 1 for a typical cut and exactly 1 for a cut with no readings.
    ``worst_item`` is the parameter that deviates the most.
    """
    baseline_keys = BASELINE_LEVELS[0]
    rate = as_number("CompleteRate")
    phase = F.when(
        rate.between(0, 100),
        F.least(F.floor(rate * NUM_PHASES / 100), F.lit(NUM_PHASES - 1)),
    )
    fields = cut_fields("CutID", *PROGRAM_ITEM, "ItemValue", "CompleteRate")
    rows = (
        flatten_lines(lines, fields, outer=True)
        .filter("CutID IS NOT NULL")
        .withColumns({"phase": phase, "reading": as_number("ItemValue")})
    )
    rows = stage(rows.select("CutID", *baseline_keys, "reading"), "phased-readings")
    baselines = stage(_compute_baselines(rows.filter("reading IS NOT NULL")), "norms")

    # When the IQR is zero, any value other than the median gets the maximum deviation.
    deviation_sql = f"""if(reading = median, 0, least(
        try_divide(abs(reading - median) * {_IQR_PER_STDDEV}, high - low), {MAX_DEVIATION}))"""
    mean_square = (F.sum("squares") + PRIOR_READINGS) / (
        F.sum("readings") + PRIOR_READINGS
    )
    worst_item_sql = "min(if(readings > 0, (-round(try_divide(squares, readings), 6), ItemName), NULL))"
    scores = (
        lookup(rows, baselines, baseline_keys, "left")
        .withColumn("departure", F.nvl2("reading", F.expr(deviation_sql), F.lit(0)))
        .groupBy("CutID", "ItemName")
        .agg(
            F.count("reading").alias("readings"),
            F.expr("sum(departure * departure) AS squares"),
        )
        .groupBy("CutID")
        .agg(
            F.sum("readings").alias("readings"),
            F.round(F.sqrt(mean_square), 6).alias("score"),
            F.expr(f"{worst_item_sql}.ItemName AS worst_item"),
        )
    )
    return number_rows(scores, [F.desc("score"), "CutID"], "rank").selectExpr(
        "rank + 1 AS place", "CutID", "score", "readings", "worst_item"
    )


def _compute_baselines(readings: DataFrame) -> DataFrame:
    """Compute baseline quartiles per program, item and phase; all levels share one histogram."""
    baseline_keys = BASELINE_LEVELS[0]
    quartiles = {"low": 0.25, "median": 0.5, "high": 0.75}
    grouping_sets = F.array(
        *[
            F.struct(
                F.lit(level),
                *[F.when(F.lit(key in keys), F.col(key)) for key in baseline_keys],
            )
            for level, keys in enumerate(BASELINE_LEVELS)
        ]
    )
    group_keys = ["level", *(f"norm_{key}" for key in baseline_keys)]
    histogram = build_histogram(readings, baseline_keys, "reading")
    exploded = histogram.select("*", F.inline(grouping_sets).alias(*group_keys))
    pooled = exploded.groupBy(*group_keys, "value").agg(F.sum("weight").alias("weight"))
    is_usable = (F.col("size") >= MIN_BASELINE_READINGS) | (
        F.col("level") == len(BASELINE_LEVELS) - 1
    )
    candidates = stage(
        describe_histogram(pooled, group_keys, quartiles).filter(is_usable),
        "usable-norms",
    )
    return (
        lookup(
            exploded.select(*baseline_keys, *group_keys).distinct(),
            candidates,
            group_keys,
        )
        .groupBy(*baseline_keys)
        .agg(F.min_by(F.struct(*quartiles), "level").alias("finest"))
        .select(*baseline_keys, "finest.*")
    )
