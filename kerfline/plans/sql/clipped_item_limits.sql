WITH RECURSIVE clipping AS (
    SELECT Program, ItemName, count(*) AS readings, 0 AS passes, list(reading) AS kept
    FROM flat_rows
    WHERE Program IS NOT NULL AND ItemName IS NOT NULL AND reading IS NOT NULL
    GROUP BY Program, ItemName
    UNION ALL
    SELECT Program, ItemName, readings, passes + 1, inside
    FROM (SELECT *, list_filter(kept, lambda v: abs(v - mean) <= 3.000001 * deviation) AS inside
          FROM (SELECT *, list_avg(kept) AS mean, list_stddev_samp(kept) AS deviation
                FROM clipping WHERE list_min(kept) < list_max(kept)))
    WHERE len(inside) < len(kept)
)
SELECT Program, ItemName, readings, len(clipping.kept) AS kept, passes AS rounds,
    list_avg(clipping.kept) AS center,
    center - 3 * coalesce(list_stddev_samp(clipping.kept), 0) AS low_limit,
    center + 3 * coalesce(list_stddev_samp(clipping.kept), 0) AS high_limit
FROM clipping
QUALIFY passes = max(passes) OVER (PARTITION BY Program, ItemName)
