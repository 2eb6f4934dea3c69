WITH found AS (
    SELECT source, dt, 'envelope' AS scope, top AS holder, unnest(envelope_keys) AS key_name
    FROM judged WHERE good
    UNION ALL
    SELECT source, dt, 'row', item, unnest(map_keys(item)) FROM all_rows
)
SELECT source AS log_name, scope, key_name, count(*) AS occurrences,
    count(*) - count(holder[key_name]) AS null_values, min(dt) AS first_dt, max(dt) AS last_dt
FROM found WHERE source IN ('cutparam', 'shipper') GROUP BY ALL
