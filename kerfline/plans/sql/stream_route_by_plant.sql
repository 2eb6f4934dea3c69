SELECT plant, machine_model, machine_id IS NOT NULL AS registered, count(*) AS document_count,
    count(DISTINCT MachineID) AS machine_count
FROM statuses LEFT JOIN machines ON machine_id = MachineID GROUP BY ALL
