WITH valid AS (
    SELECT DISTINCT * EXCLUDE (record_id), try_cast(callTime AS TIMESTAMP) AS began,
        try_cast(duration AS BIGINT) AS talk
    FROM calls
    WHERE callId IS NOT NULL AND regexp_full_match(duration, '\d{1,9}')
        AND regexp_full_match(callTime, '(19|2\d)\d\d-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
)
SELECT swId, calltype, date_trunc('hour', began) AS call_hour, count(*) AS record_count,
    count(DISTINCT callId) AS call_count, count(*) FILTER (talk = 0) AS zero_calls,
    sum(talk)::BIGINT AS total_seconds, max(talk) AS longest_seconds
FROM valid WHERE began IS NOT NULL GROUP BY ALL
