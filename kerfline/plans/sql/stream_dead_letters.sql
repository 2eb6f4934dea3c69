SELECT topic, msg_partition, msg_offset,
    CASE WHEN msg_value IS NULL THEN 'null_value'
         WHEN octet_length(msg_value) = 0 THEN 'empty'
         WHEN text IS NULL THEN 'not_utf8'
         ELSE 'not_object' END AS reason,
    msg_key, msg_value, timezone('UTC', msg_time) AS msg_time
FROM checked WHERE topic IN ('machine-status', 'cut-log') AND obj IS NULL
