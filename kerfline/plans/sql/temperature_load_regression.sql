WITH points AS (
    SELECT MachineID, load_pct, temp_c FROM statuses
    WHERE MachineID IS NOT NULL AND load_pct IS NOT NULL AND temp_c IS NOT NULL
), fits AS (
    SELECT MachineID, regr_slope(temp_c, load_pct) AS slope,
        regr_intercept(temp_c, load_pct) AS intercept
    FROM points GROUP BY ALL HAVING count(*) >= 10 AND count(DISTINCT load_pct) > 1
)
SELECT MachineID, count(*) AS readings, slope, intercept,
    sqrt(avg((temp_c - intercept - slope * load_pct) ** 2)) AS rmse
FROM points LEFT JOIN fits USING (MachineID) GROUP BY ALL
