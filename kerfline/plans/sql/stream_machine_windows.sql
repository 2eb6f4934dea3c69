SELECT MachineID, time_bucket(INTERVAL 10 MINUTE, event_time) AS window_start,
    count(*) AS status_count, count(*) FILTER (State = 'ALARM') AS alarm_count,
    avg(load_pct) AS mean_load, max(temp_c) AS max_temp
FROM timed_statuses GROUP BY ALL
