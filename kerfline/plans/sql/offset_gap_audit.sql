WITH steps AS (
    SELECT topic, msg_partition, msg_offset, count(*) AS deliveries,
        coalesce(msg_offset - lag(msg_offset) OVER in_order - 1, 0) AS skipped,
        msg_time < lag(msg_time) OVER in_order AS reversed
    FROM machine_messages GROUP BY topic, msg_partition, msg_offset, msg_time
    WINDOW in_order AS (PARTITION BY topic, msg_partition ORDER BY msg_offset)
)
SELECT topic, msg_partition, count(*) AS message_count, sum(deliveries - 1)::BIGINT AS redelivered,
    min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
    count(*) FILTER (skipped > 0) AS gap_count, max(skipped) AS largest_gap,
    sum(skipped)::BIGINT AS missing_offsets, count(*) FILTER (reversed) AS time_reversals
FROM steps GROUP BY ALL
