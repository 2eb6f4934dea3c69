SELECT ['machine', 'plant', 'all'][1 + grouping(plant) + grouping(MachineID)] AS grain,
    plant, MachineID, count(*) AS flat_rows, count(DISTINCT CutID) AS cut_count,
    count(DISTINCT CutID) FILTER (rate >= 100) AS completed_cuts
FROM flat_rows LEFT JOIN machines ON machine_id = MachineID
GROUP BY ROLLUP (plant, MachineID) HAVING count(*) > 0
