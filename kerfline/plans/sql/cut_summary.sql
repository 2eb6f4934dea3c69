SELECT CutID, first(MachineID ORDER BY line_id) AS MachineID,
    first(Program ORDER BY line_id) AS Program,
    min(event_time) AS first_time, max(event_time) AS last_time,
    count(DISTINCT ItemNo) AS item_count, max(rate) AS max_rate,
    coalesce(max(rate) >= 100, false) AS completed
FROM flat_rows WHERE CutID IS NOT NULL GROUP BY CutID
