WITH spans AS (
    SELECT MachineID, CutID, min(event_time) AS first_time, max(event_time) AS last_time
    FROM cut_lines
    WHERE MachineID IS NOT NULL AND CutID IS NOT NULL AND event_time IS NOT NULL GROUP BY ALL
)
SELECT spans.*, count(event_time) AS alarm_count, min(event_time) AS first_alarm
FROM spans
LEFT JOIN (SELECT MachineID, event_time FROM timed_statuses WHERE State = 'ALARM') alarms
    ON spans.MachineID = alarms.MachineID AND event_time BETWEEN first_time AND last_time
GROUP BY ALL
