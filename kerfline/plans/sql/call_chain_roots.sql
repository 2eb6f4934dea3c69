WITH RECURSIVE links AS (
    SELECT callId, nullif(first(oCallId ORDER BY record_id), '0') AS origin
    FROM calls WHERE callId IS NOT NULL GROUP BY callId
), traced AS (
    SELECT callId, if(origin IS NULL, 'complete', 'broken') AS outcome, callId AS root_call,
        0 AS depth
    FROM links WHERE origin IS NULL OR origin NOT IN (SELECT callId FROM links)
    UNION ALL
    SELECT links.callId, outcome, root_call, depth + 1
    FROM traced JOIN links ON links.origin = traced.callId
)
SELECT callId, coalesce(outcome, 'cycle') AS outcome, root_call, depth
FROM links LEFT JOIN traced USING (callId)
