SELECT row_number() OVER (ORDER BY dt, file_name, line_id, row_no) - 1 AS row_index,
    line_id, row_no, CutID, ItemName, ItemValue
FROM flat_rows
