WITH loaded AS (
    SELECT if(dt < DATE '2025-03-08', 1, 2) AS load_no, top, envelope_keys, item FROM flat_rows
), cells AS (
    SELECT load_no, 'env_' || name AS column_name, top[name] AS cell
    FROM (SELECT *, unnest(envelope_keys) AS name FROM loaded)
    UNION ALL
    SELECT load_no, 'row_' || unnest(map_keys(item)), unnest(map_values(item)) FROM loaded
), per_column AS (
    SELECT column_name, min(load_no) AS added_in,
        [count(cell) FILTER (load_no = 1), count(cell) FILTER (load_no = 2)] AS fills
    FROM cells GROUP BY ALL
)
SELECT load_no, column_name, added_in, row_count, fills[load_no] AS filled
FROM (SELECT *, unnest([1, 2]) AS load_no FROM per_column)
JOIN (SELECT load_no, count(*) AS row_count FROM loaded GROUP BY ALL) USING (load_no)
