WITH partitions AS (
    SELECT topic, msg_partition FROM machine_messages
    UNION SELECT topic, msg_partition FROM offset_commits
)
SELECT consumer_group, topic, msg_partition, resume_offset, max(msg_offset) + 1 AS end_offset,
    count(DISTINCT msg_offset) FILTER (coalesce(msg_offset >= resume_offset, true)) AS unread,
    timezone('UTC', min(msg_time) FILTER (coalesce(msg_offset >= resume_offset, true)))
        AS oldest_unread
FROM (SELECT DISTINCT consumer_group, topic FROM offset_commits)
JOIN partitions USING (topic)
LEFT JOIN positions USING (consumer_group, topic, msg_partition)
LEFT JOIN machine_messages USING (topic, msg_partition)
GROUP BY ALL
