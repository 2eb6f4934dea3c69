SELECT event_time::DATE AS event_day, dt, count(DISTINCT line_id) AS line_count,
    count(*) AS flat_rows
FROM flat_rows GROUP BY ALL
