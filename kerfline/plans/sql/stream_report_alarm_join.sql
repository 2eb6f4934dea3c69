SELECT report.msg_partition AS report_partition, report.msg_offset AS report_offset,
    alarm.msg_partition AS alarm_partition, alarm.msg_offset AS alarm_offset, CutID,
    date_diff('second', report.event_time, alarm.event_time) AS seconds_after, alarm_code
FROM judged report JOIN timed_statuses alarm USING (CutID)
WHERE report.topic = 'cut-log' AND report.good AND alarm.State = 'ALARM'
    AND abs(seconds_after) <= 300
