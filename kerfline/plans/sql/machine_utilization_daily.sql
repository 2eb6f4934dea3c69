WITH held AS (
    SELECT MachineID, State, event_time AS since, least(event_time + INTERVAL 300 SECOND,
        lead(event_time) OVER (
            PARTITION BY MachineID ORDER BY event_time, msg_partition, msg_offset)) AS until
    FROM timed_statuses
), by_day AS (
    SELECT *, date_diff('second', greatest(since, event_day), least(until, event_day + 1)) AS length
    FROM (SELECT *, unnest([since::DATE, since::DATE + 1]) AS event_day FROM held)
)
SELECT MachineID, event_day, sum(length)::BIGINT AS observed_seconds,
    sum(if(State = 'RUN', length, 0))::BIGINT AS run_seconds,
    sum(if(State = 'ALARM', length, 0))::BIGINT AS alarm_seconds,
    run_seconds / observed_seconds AS utilization
FROM by_day WHERE length > 0 GROUP BY MachineID, event_day
