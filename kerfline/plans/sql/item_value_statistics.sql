SELECT Program, ItemName, count(reading) AS readings, count(*) - count(reading) AS other_values,
    min(reading) AS min_value, max(reading) AS max_value, avg(reading) AS mean_value,
    stddev_samp(reading) AS stddev_value, median(reading) AS median_value
FROM flat_rows GROUP BY ALL
