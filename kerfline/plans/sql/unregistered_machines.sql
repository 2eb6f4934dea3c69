SELECT MachineID, count(*) FILTER (logged) AS line_count,
    count(*) FILTER (NOT logged) AS status_count,
    (SELECT min(machine_id) FROM machines
     WHERE upper(trim(machine_id, ' ')) = upper(trim(MachineID, ' '))) AS likely_machine
FROM (SELECT MachineID, true AS logged FROM cut_lines
      UNION ALL SELECT MachineID, false FROM statuses)
WHERE MachineID IS NOT NULL AND MachineID NOT IN (SELECT machine_id FROM machines)
GROUP BY MachineID
