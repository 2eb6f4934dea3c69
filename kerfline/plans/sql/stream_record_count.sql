SELECT topic, count(*) AS record_count, count(*) - count(msg_value) AS null_values,
    sum(coalesce(octet_length(msg_value), 0))::BIGINT AS value_bytes,
    timezone('UTC', max(msg_time)) AS last_msg_time
FROM machine_messages GROUP BY topic
