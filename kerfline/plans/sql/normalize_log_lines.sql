WITH arrays AS (
    SELECT line_id, string_agg('{' || concat_ws(',',
        '"ItemNo":' || to_json(ItemNo), '"ItemName":' || to_json(ItemName),
        '"ItemValue":' || to_json(ItemValue), '"CompleteRate":' || to_json(CompleteRate)
    ) || '}', ',' ORDER BY row_no) AS body
    FROM flat_rows GROUP BY line_id
)
SELECT line_id, len(elements)::INTEGER AS row_count, '{' || concat_ws(',',
    '"MachineID":' || to_json(MachineID), '"CutID":' || to_json(CutID),
    '"Program":' || to_json(Program), '"EventTime":' || to_json(EventTime),
    '"LotNo":' || to_json(LotNo), '"RowsData":[' || coalesce(body, '') || ']'
) || '}' AS normal_text
FROM cut_lines LEFT JOIN arrays USING (line_id)
