WITH envelope_cells AS (
    SELECT name, top[name] AS cell FROM (SELECT top, unnest(envelope_keys) AS name FROM flat_rows)
), cells AS (
    SELECT * FROM envelope_cells
    UNION ALL
    SELECT if(name IN (SELECT name FROM envelope_cells), 'row_' || name, name), cell
    FROM (SELECT unnest(map_keys(item)) AS name, unnest(map_values(item)) AS cell FROM flat_rows)
)
SELECT name AS column_name, 'string' AS data_type, (SELECT count(*) FROM flat_rows) AS row_count,
    count(cell) AS filled, count(DISTINCT cell) AS distinct_values,
    count(*) FILTER (regexp_full_match(cell, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
        AND isfinite(try_cast(cell AS DOUBLE))) AS numeric_values
FROM cells GROUP BY name
