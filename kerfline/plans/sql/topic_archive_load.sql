SELECT topic, msg_partition, msg_offset,
    if(max(timezone('UTC', msg_time)) OVER (PARTITION BY topic, msg_partition ORDER BY msg_offset)
        < TIMESTAMP '2025-03-12', 1, 2) AS run_no,
    timezone('UTC', msg_time)::DATE AS dt, timezone('UTC', msg_time) AS msg_time, msg_key, msg_value
FROM (SELECT DISTINCT * FROM machine_messages)
