WITH RECURSIVE nodes AS (
    SELECT msg_partition, msg_offset, '$' AS path, obj::JSON AS node FROM statuses
    UNION ALL
    SELECT msg_partition, msg_offset, path || child[1], child[2]
    FROM (
        SELECT *, unnest(list_concat(
            list_filter(list_zip(steps, json_extract(node, '$.*')),
                lambda member, i: NOT list_contains(steps[i + 1:], member[1])),
            list_transform(json_extract(node, '$[*]'), lambda entry: ('[]', entry)))) AS child
        FROM (SELECT *, ['.' || k FOR k IN json_keys(node)] AS steps FROM nodes))
)
SELECT path,
    CASE coalesce(json_type(node), 'NULL')
        WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' WHEN 'VARCHAR' THEN 'string'
        WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null' ELSE 'number' END AS json_type,
    count(*) AS occurrences, count(DISTINCT (msg_partition, msg_offset)) AS document_count
FROM nodes WHERE path <> '$' GROUP BY ALL
