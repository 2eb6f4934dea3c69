-- For a recording that is read in one batch.
WITH readings AS (
    SELECT MachineID, msg_partition, msg_offset, State, epoch(event_time) AS event_second,
        floor(event_second / 600) * 600 AS window_second,
        floor(least(event_second, epoch(msg_time), epoch(now()))) AS reading
    FROM timed_statuses
), paired AS (
    SELECT *, lag(reading) OVER (
            PARTITION BY MachineID, msg_partition, msg_offset >> 14 ORDER BY msg_offset) AS previous,
        if(previous IS NULL, NULL, least(reading, previous)) AS agreed
    FROM readings
), clocked AS (
    SELECT *, max(agreed) OVER (PARTITION BY MachineID, msg_partition ORDER BY msg_offset) AS clock
    FROM paired
), clocks AS (
    SELECT MachineID, max(agreed) AS final_clock,
        last(reading ORDER BY msg_offset, msg_partition) AS last_reading,
        quantile_disc(max(agreed), 0.5) OVER () AS plant_clock
    FROM paired GROUP BY MachineID
), verdicts AS (
    SELECT *, CASE
        WHEN event_second > reading + 1800 THEN 'future'
        WHEN reading > greatest(final_clock, plant_clock) + 3 * 86400 THEN 'future'
        WHEN clock >= window_second + 2400 THEN 'late' ELSE 'counted' END AS verdict,
        if(plant_clock > coalesce(final_clock, last_reading) + 86400,
            plant_clock - 86400, final_clock) >= window_second + 2400 AS is_over
    FROM clocked JOIN clocks USING (MachineID)
)
SELECT MachineID, epoch_ms(window_second::BIGINT * 1000) AS window_start,
    bool_or(verdict = 'late' OR (verdict = 'counted' AND is_over IS TRUE)) AS closed,
    count(*) FILTER (verdict = 'counted') AS status_count,
    count(*) FILTER (verdict = 'counted' AND State = 'ALARM') AS alarm_count,
    count(*) FILTER (verdict = 'late') AS late_count,
    count(*) FILTER (verdict = 'future') AS future_count
FROM verdicts GROUP BY ALL
