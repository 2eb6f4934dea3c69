"""Trace each material lot to its machines, cuts and inspection results."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerfline.logs.parsing import parse_valid_lines
from kerfline.logs.schema import cut_fields
from kerfline.operators.joins import lookup
from kerfline.workspace import stage


def trace_lots(lines: DataFrame, inspections: DataFrame) -> DataFrame:
    """Return each lot's machines, cut counts, first-pass yield and cuts that are still defective.

    Lines are deduplicated to one row per lot and cut before the join with inspection results.
    Only a lot's machines and defective cuts are collected into arrays.
    """
    sort_key = F.struct("inspected_at", "inspection_id")
    inspection_results = (
        inspections.filter("cut_id IS NOT NULL AND defect IN (0, 1)")
        .groupBy(F.col("cut_id").alias("CutID"))
        .agg(
            F.min_by("defect", sort_key).alias("first"),
            F.max_by("defect", sort_key).alias("last"),
        )
    )
    lot_cuts = parse_valid_lines(lines, cut_fields("LotNo", "CutID", "MachineID"))
    lot_cuts = lot_cuts.dropna(subset=["LotNo", "CutID"]).select(
        "LotNo", "CutID", "MachineID"
    )
    lot_cuts = stage(lot_cuts.distinct(), "lot-cuts")
    inspection_results = stage(inspection_results, "verdicts")
    cuts = lookup(
        lot_cuts.drop("MachineID").distinct(), inspection_results, ["CutID"], "left"
    )
    return (
        cuts.unionByName(lot_cuts.drop("CutID"), allowMissingColumns=True)
        .groupBy("LotNo")
        .agg(
            F.sort_array(F.collect_set("MachineID")).alias("machine_ids"),
            F.count("CutID").alias("cut_count"),
            F.count("first").alias("inspected_cuts"),
            F.avg(1 - F.col("first")).alias("first_pass_yield"),
            F.expr(
                "sort_array(collect_list(CutID) FILTER (WHERE last = 1)) AS faulty_cuts"
            ),
        )
    )
