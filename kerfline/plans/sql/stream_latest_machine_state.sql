SELECT MachineID, event_time, State, CutID, temp_c, msg_partition, msg_offset
FROM timed_statuses
QUALIFY row_number() OVER (
    PARTITION BY MachineID ORDER BY event_time DESC, msg_partition DESC, msg_offset DESC) = 1
