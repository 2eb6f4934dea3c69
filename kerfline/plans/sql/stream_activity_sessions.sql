WITH marked AS (
    SELECT MachineID, event_time, State, event_time - lag(event_time) OVER in_order AS silence
    FROM timed_statuses WINDOW in_order AS (PARTITION BY MachineID ORDER BY event_time)
), numbered AS (
    SELECT *, count(*) FILTER (silence > INTERVAL 300 SECOND)
        OVER (PARTITION BY MachineID ORDER BY event_time) AS session_no
    FROM marked
)
SELECT MachineID, min(event_time) AS first_time, max(event_time) AS last_time,
    count(*) AS status_count, count(*) FILTER (State = 'ALARM') AS alarm_count
FROM numbered GROUP BY MachineID, session_no
