WITH counted AS (
    SELECT MachineID, MsgID, text, deliveries,
        count(DISTINCT text) OVER (PARTITION BY MachineID, MsgID) AS contents
    FROM statuses
    JOIN (SELECT topic, msg_partition, msg_offset, count(*) AS deliveries
          FROM machine_messages GROUP BY ALL) USING (topic, msg_partition, msg_offset)
)
SELECT MachineID, count(*) AS status_count, sum(deliveries - 1)::BIGINT AS redelivered,
    count(*) - count(DISTINCT text) AS retries,
    count(DISTINCT MsgID) FILTER (contents > 1) AS reused_ids
FROM counted GROUP BY MachineID
