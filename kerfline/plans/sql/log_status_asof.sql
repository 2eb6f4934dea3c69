WITH latest AS (
    SELECT MachineID, event_time, State, temp_c FROM timed_statuses
    QUALIFY row_number() OVER (
        PARTITION BY MachineID, event_time ORDER BY msg_partition DESC, msg_offset DESC) = 1
)
SELECT line_id, line.MachineID, line.event_time, latest.event_time AS status_time,
    latest.State, latest.temp_c
FROM cut_lines line
ASOF LEFT JOIN latest ON line.MachineID = latest.MachineID AND line.event_time >= latest.event_time
