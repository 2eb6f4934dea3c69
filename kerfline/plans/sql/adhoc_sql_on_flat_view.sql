SELECT Program, ItemName, count(*) AS flat_rows, count(*) FILTER (rate > 20) AS above_20,
    max(reading) AS max_value, max(event_time) AS last_time
FROM flat_rows GROUP BY ALL
