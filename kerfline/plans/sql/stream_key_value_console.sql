SELECT key, value FROM decoded_messages WHERE topic = 'line-test'
QUALIFY coalesce(msg_offset > max(msg_offset)
    FILTER (msg_time < TIMESTAMPTZ '2025-03-10 00:00:00+00') OVER (PARTITION BY msg_partition), true)
