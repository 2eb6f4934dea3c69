SELECT dt,
    CASE WHEN length(line_text) <= 1 THEN 'short'
         WHEN NOT starts_with(line_text, '{"') THEN 'no_start'
         WHEN NOT contains(line_text, '"RowsData":[{') THEN 'no_marker'
         WHEN ends_with(line_text, '"}') THEN 'ends_field'
         WHEN ends_with(line_text, '}]}') THEN 'ends_rows'
         ELSE 'other_end' END AS shape,
    count(*) AS line_count, min(line_id) AS first_line_id,
    max(length(line_text))::INTEGER AS longest_line
FROM cutparam_lines GROUP BY ALL
