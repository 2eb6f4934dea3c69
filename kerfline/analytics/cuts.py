"""Per-cut and aggregate reports built from raw cut log lines."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerfline.functions.values import as_number, as_time
from kerfline.logs.parsing import parse_valid_lines
from kerfline.logs.schema import cut_fields
from kerfline.operators.joins import lookup
from kerfline.operators.ordering import number_rows
from kerfline.sinks.log_files import write_log_files
from kerfline.workspace import stage

FULL_COMPLETION_RATE = 100

# 2 ** 14 registers: at most 16 KiB per sketch, and a standard error of 0.8 percent.
_SKETCH_BITS = 14


def summarize_cuts(lines: DataFrame) -> DataFrame:
    """Summarize each cut: its first line's machine and program, time span, items and progress."""
    reports = _extract_reports(
        lines, "MachineID", "Program", "EventTime", "ItemNo"
    ).filter(F.isnotnull("CutID"))
    # Attach line-level fields to only the first item of each line to keep the first shuffle small.
    line_fields = F.struct(
        F.struct("line_id", "MachineID", "Program").alias("first"),
        as_time("EventTime").alias("time"),
        "max_rate",
    )
    per_item = (
        reports.withColumn("line", line_fields)
        .select("CutID", "line", F.posexplode(F.array_distinct("elements.ItemNo")))
        .withColumn("line", F.when(F.col("pos") == 0, F.col("line")))
    )
    return (
        per_item.groupBy("CutID")
        .agg(
            F.min("line.first").alias("first"),
            F.min("line.time").alias("first_time"),
            F.max("line.time").alias("last_time"),
            F.count_distinct("col").alias("item_count"),
            F.max("line.max_rate").alias("max_rate"),
        )
        .select(
            "CutID",
            "first.MachineID",
            "first.Program",
            "first_time",
            "last_time",
            "item_count",
            "max_rate",
            _is_complete().alias("completed"),
        )
    )


def roll_up_output(lines: DataFrame, machines: DataFrame) -> DataFrame:
    """Count rows, started cuts and completed cuts per machine, per plant and overall.

    Unregistered machines have a null plant. A cut reported by two machines is counted once in
    any group that contains both.
    """
    machine_plants = machines.select(F.col("machine_id").alias("MachineID"), "plant")
    machine_cuts = (
        _extract_reports(lines, "MachineID")
        .groupBy("MachineID", "CutID")
        .agg(
            F.sum(F.size("elements")).alias("flat_rows"),
            F.max("max_rate").alias("max_rate"),
        )
    )
    grouping_sets = [["plant", "MachineID", "CutID"], ["plant", "CutID"], ["CutID"]]
    grain = _grain(machine="MachineID", plant="plant")
    return (
        lookup(machine_cuts, machine_plants, ["MachineID"], "left")
        .groupingSets(grouping_sets, *grouping_sets[0])
        .agg(
            grain,
            F.sum("flat_rows").alias("flat_rows"),
            F.max("max_rate").alias("max_rate"),
        )
        .groupBy("grain", "plant", "MachineID")
        .agg(
            F.sum("flat_rows").alias("flat_rows"),
            F.count("CutID").alias("cut_count"),
            F.count_if(F.isnotnull("CutID") & _is_complete()).alias("completed_cuts"),
        )
    )


def find_slowest_cuts(lines: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` completed cuts per program that took longest to complete."""
    event_time = F.col("event_time")
    # Spark applies the row_number limit in each task before the shuffle, even for skewed programs.
    rank_window = Window.partitionBy("Program").orderBy(
        F.desc("seconds_taken"), "CutID"
    )
    return (
        _extract_reports(lines, "Program", "EventTime")
        .dropna(subset=["Program", "CutID"])
        .withColumn("event_time", as_time("EventTime"))
        .groupBy("Program", "CutID")
        .agg(
            F.min(event_time).alias("started"),
            F.min(F.when(_is_complete(), event_time)).alias("finished"),
        )
        .filter(F.isnotnull("finished"))
        .withColumn(
            "seconds_taken", F.unix_seconds("finished") - F.unix_seconds("started")
        )
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= top_n)
        .select("Program", "place", "CutID", "started", "finished", "seconds_taken")
    )


def sketch_cuts(lines: DataFrame) -> DataFrame:
    """Return the line count and a storable HyperLogLog ``sketch`` of cuts per day and program."""
    # Hash CutID first, because the sketch ignores empty strings.
    sketch = F.hll_sketch_agg(F.xxhash64("CutID"), _SKETCH_BITS)
    return (
        parse_valid_lines(lines, cut_fields("CutID", "Program"))
        .filter(F.isnotnull("CutID"))
        .groupBy("dt", "Program")
        .agg(F.count("*").alias("line_count"), sketch.alias("sketch"))
    )


def estimate_cuts(sketches: DataFrame) -> DataFrame:
    """Merge sketches to estimate distinct cuts per day and program, per program and overall."""
    return (
        sketches.rollup("Program", "dt")
        .agg(
            _grain(day="dt", program="Program"),
            F.sum("line_count").alias("line_count"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_cuts"),
        )
        .select("grain", "dt", "Program", "line_count", "approx_cuts")
    )


def sample_cuts(
    lines: DataFrame, output_dir: str, one_in: int = 10, seed: int = 0
) -> DataFrame:
    """Sample ``1 / one_in`` of each machine's cuts, rounded up, and write all their lines.

    Cuts are ranked by a seeded hash, so line order and duplicate lines do not affect the sample.
    Returns the sampled cuts and writes their lines as log files to the new ``output_dir``.
    """
    cut_keys = ["MachineID", "CutID"]
    line_to_cut = (
        parse_valid_lines(lines, cut_fields(*cut_keys))
        .dropna(subset=cut_keys)
        .select("line_id", *cut_keys)
    )
    line_to_cut = stage(line_to_cut, "line-owners")
    cuts = line_to_cut.groupBy(*cut_keys).agg(F.count("*").alias("line_count"))
    hash_order = [F.xxhash64(F.lit(seed), *cut_keys), "CutID"]
    sampled_cuts = (
        number_rows(cuts, hash_order, "draw", within=["MachineID"], size="machine_cuts")
        .filter(F.col("draw") * one_in < F.col("machine_cuts"))
        .select(*cut_keys, "machine_cuts", "line_count")
    )
    sampled_cuts = stage(sampled_cuts, "chosen-cuts")
    sampled_lines = lines.join(
        lookup(line_to_cut, sampled_cuts, cut_keys, "left_semi"), "line_id", "left_semi"
    )
    write_log_files(sampled_lines.hint("rebalance", "dt"), output_dir)
    return sampled_cuts


def _extract_reports(lines: DataFrame, *keys: str) -> DataFrame:
    """Return valid lines that have elements, with ``CutID``, ``keys`` and ``max_rate``."""
    return (
        parse_valid_lines(lines, cut_fields("CutID", "CompleteRate", *keys))
        .filter(F.array_size("elements") > 0)
        .withColumn(
            "max_rate", F.array_max(F.transform("elements.CompleteRate", as_number))
        )
    )


def _is_complete() -> Column:
    return F.coalesce(F.col("max_rate") >= FULL_COMPLETION_RATE, F.lit(False))


def _grain(**levels: str) -> Column:
    """Label each grouping-set row with its finest grouped level; pass ``levels`` finest first."""
    labels = [F.when(F.grouping(column) == 0, name) for name, column in levels.items()]
    return F.coalesce(*labels, F.lit("all")).alias("grain")
