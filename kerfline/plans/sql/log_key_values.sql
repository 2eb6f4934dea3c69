SELECT line_id, NULL::INTEGER AS row_no, key_name,
    CASE WHEN list_position(map_keys(top), key_name) > array_at THEN 'back' ELSE 'front' END AS place,
    top[key_name] AS value_text
FROM (SELECT *, unnest(envelope_keys) AS key_name FROM judged WHERE source = 'shipper' AND good)
UNION ALL
SELECT line_id, row_no, unnest(map_keys(item)), 'row', unnest(map_values(item))
FROM all_rows WHERE source = 'shipper'
