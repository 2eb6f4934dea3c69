SELECT MachineID, sent::DATE AS msg_day, count(*) AS status_count,
    count(*) FILTER (lead_seconds > 60) AS ahead, count(*) FILTER (lead_seconds < -60) AS behind,
    min(lead_seconds) AS min_offset, max(lead_seconds) AS max_offset
FROM (SELECT MachineID, timezone('UTC', msg_time) AS sent,
          date_diff('second', date_trunc('second', sent), event_time) AS lead_seconds
      FROM timed_statuses)
GROUP BY ALL
