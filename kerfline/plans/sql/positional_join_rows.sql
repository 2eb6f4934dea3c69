WITH envelopes AS (
    SELECT dt, file_name, line_id, CutID,
        row_number() OVER (PARTITION BY dt, file_name ORDER BY line_id) - 1 AS pair_index
    FROM cut_lines WHERE len(envelope_keys) > 0
), items AS (
    SELECT dt, file_name, line_id, row_no, ItemValue,
        dense_rank() OVER (PARTITION BY dt, file_name ORDER BY line_id) - 1 AS pair_index
    FROM flat_rows
)
SELECT items.line_id AS rows_line_id, row_no, pair_index, envelopes.line_id AS envelope_line_id,
    CutID, ItemValue, items.line_id <> envelopes.line_id AS misaligned
FROM envelopes JOIN items USING (dt, file_name, pair_index)
