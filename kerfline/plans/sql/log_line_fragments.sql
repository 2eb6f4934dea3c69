WITH matched AS (
    SELECT *, regexp_extract(line_text, '(?s)^(.*?)(\[\{)(.*?)\}\](.*)$',
        ['front', 'marker', 'body', 'back']) AS found
    FROM shipper_lines
), cut AS (
    SELECT line_id,
        CASE WHEN found.marker = '[{'
            THEN [found.front, found.back] || string_split(found.body, '},{')
            ELSE [line_text, ''] END AS pieces
    FROM matched
)
SELECT line_id, (generate_subscripts(pieces, 1) - 1)::INTEGER AS fragment_no,
    unnest(pieces) AS fragment
FROM cut
