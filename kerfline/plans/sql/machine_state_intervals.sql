WITH ordered AS (
    SELECT MachineID, State, event_time,
        row_number() OVER (
            PARTITION BY MachineID ORDER BY event_time, msg_partition, msg_offset) AS place,
        place - row_number() OVER (
            PARTITION BY MachineID, State ORDER BY event_time, msg_partition, msg_offset) AS island
    FROM timed_statuses WHERE State IS NOT NULL
)
SELECT MachineID, row_number() OVER runs - 1 AS run_no, State, min(event_time) AS start_time,
    lead(min(event_time)) OVER runs AS end_time, count(*) AS status_count
FROM ordered GROUP BY MachineID, State, island
WINDOW runs AS (PARTITION BY MachineID ORDER BY min(place))
