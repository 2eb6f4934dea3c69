WITH consumed AS (
    SELECT MsgID, count(*) AS copies
    FROM statuses JOIN positions USING (topic, msg_partition)
    WHERE consumer_group = 'store' AND msg_offset < resume_offset GROUP BY ALL
), kept AS (
    SELECT MsgID, count(*) AS copies FROM judged WHERE source = 'store' GROUP BY ALL
)
SELECT MsgID, coalesce(consumed.copies, 0) AS consumed_count,
    coalesce(kept.copies, 0) AS stored_count,
    CASE WHEN stored_count = 0 THEN 'lost'
         WHEN consumed_count = 0 THEN 'unexpected'
         WHEN stored_count > consumed_count THEN 'surplus'
         ELSE 'short' END AS verdict
FROM consumed FULL JOIN kept USING (MsgID)
WHERE MsgID IS NOT NULL AND consumed_count <> stored_count
