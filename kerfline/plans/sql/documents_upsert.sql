WITH sent AS (
    SELECT MsgID, State, temp_c FROM statuses WHERE MsgID IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY MsgID ORDER BY msg_time DESC, msg_partition DESC, msg_offset DESC) = 1
), kept AS (
    SELECT MsgID, doc_id, State, temp_c FROM judged WHERE source = 'store' AND MsgID IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY MsgID ORDER BY doc_id) = 1
)
SELECT MsgID,
    CASE WHEN sent.MsgID IS NULL THEN 'kept' WHEN doc_id IS NULL THEN 'inserted'
         ELSE 'replaced' END AS outcome,
    doc_id AS stored_doc_id, if(outcome = 'kept', kept.State, sent.State) AS State,
    if(outcome = 'kept', kept.temp_c, sent.temp_c) AS temp_c
FROM sent FULL JOIN kept USING (MsgID)
