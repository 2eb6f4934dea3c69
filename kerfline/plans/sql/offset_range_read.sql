SELECT DISTINCT msg_partition, msg_offset, timezone('UTC', msg_time) AS msg_time, key, value
FROM decoded_messages message
WHERE topic = 'machine-status' AND NOT EXISTS (
    SELECT * FROM positions
    WHERE positions.topic = message.topic AND positions.msg_partition = message.msg_partition
        AND (consumer_group = 'store' AND msg_offset < resume_offset
            OR consumer_group = 'console' AND msg_offset >= resume_offset))
