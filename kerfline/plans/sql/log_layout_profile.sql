SELECT dt, file_name,
    CASE WHEN NOT good THEN 'bad'
         WHEN array_type = 'NULL' THEN 'no_array'
         WHEN len(envelope_keys) = 0 THEN 'rows_only'
         WHEN array_at > len(envelope_keys) THEN 'front'
         WHEN array_at = 1 THEN 'back'
         ELSE 'both' END AS layout,
    count(*) AS line_count,
    count(*) FILTER (good AND array_type = 'ARRAY' AND len(elements) = 0) AS empty_arrays,
    sum(if(good, len(elements), 0))::BIGINT AS flat_rows,
    max(if(good, len(elements), 0))::INTEGER AS max_rows
FROM judged WHERE source = 'cutparam' GROUP BY ALL
