WITH verdicts AS (
    SELECT cut_id, first(defect ORDER BY inspected_at, inspection_id) AS at_first,
        last(defect ORDER BY inspected_at, inspection_id) AS at_last
    FROM cut_inspections WHERE defect IN (0, 1) GROUP BY cut_id
)
SELECT LotNo, list_sort(list_distinct(list(MachineID))) AS machine_ids,
    count(DISTINCT CutID) AS cut_count, count(DISTINCT cut_id) AS inspected_cuts,
    count(DISTINCT cut_id) FILTER (at_first = 0) / nullif(inspected_cuts, 0) AS first_pass_yield,
    list_sort(list_distinct(list(if(at_last = 1, CutID, NULL)))) AS faulty_cuts
FROM cut_lines LEFT JOIN verdicts ON cut_id = CutID
WHERE LotNo IS NOT NULL AND CutID IS NOT NULL GROUP BY LotNo
