WITH tokens AS (
    SELECT line_id, (generate_subscripts(pieces, 1) - 1)::INTEGER AS token_no,
        string_split(unnest(pieces), '"') AS parts
    FROM (SELECT line_id, string_split(translate(line_text, '{}[]', ',,,,'), ',') AS pieces
          FROM judged WHERE source = 'cutparam' AND NOT good)
)
SELECT line_id, token_no, parts[2] AS key_name, parts[4] AS value_text
FROM tokens
WHERE len(parts) = 5 AND parts[1] = '' AND parts[2] <> '' AND parts[3] = ':' AND parts[5] = ''
