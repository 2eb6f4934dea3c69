WITH fronts AS (
    SELECT line_id, row_number() OVER (ORDER BY dt, file_name, line_id) - 1 AS pair_index
    FROM cut_lines WHERE array_type = 'ARRAY' AND array_at > 1
), backs AS (
    SELECT line_id, row_number() OVER (ORDER BY dt, file_name, line_id) - 1 AS pair_index
    FROM cut_lines WHERE array_type = 'ARRAY' AND array_at <= len(envelope_keys)
)
SELECT pair_index, fronts.line_id AS front_line_id, backs.line_id AS back_line_id,
    fronts.line_id = backs.line_id AS same_line
FROM fronts JOIN backs USING (pair_index)
