SELECT dt, MachineID,
    count(*) FILTER (delay = 0) AS on_time, count(*) FILTER (delay > 0) AS late,
    count(*) FILTER (delay < 0) AS early, count(*) FILTER (delay IS NULL) AS untimed,
    max(delay)::INTEGER AS max_delay
FROM (SELECT *, dt - event_time::DATE AS delay FROM cut_lines) GROUP BY ALL
