WITH compared AS (
    SELECT *, first_value(keys) OVER (PARTITION BY dt, file_name ORDER BY line_id, row_no) AS head
    FROM (SELECT dt, file_name, line_id, row_no, envelope_keys || map_keys(item) AS keys
          FROM flat_rows)
)
SELECT dt, file_name, min(line_id) AS first_line_id,
    coalesce(array_to_string(any_value(head), ' '), '') AS header,
    count(*) FILTER (keys = head) AS same_keys,
    count(*) FILTER (keys <> head AND list_sort(keys) = list_sort(head)) AS reordered,
    count(*) FILTER (list_sort(keys) <> list_sort(head)) AS other_keys
FROM compared GROUP BY dt, file_name
