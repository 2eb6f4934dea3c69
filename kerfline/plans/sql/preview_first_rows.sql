SELECT (row_number() OVER (ORDER BY dt, file_name, line_id, row_no) - 1)::INTEGER AS row_index,
    line_id, row_no, MachineID, CutID, Program, ItemValue, CompleteRate
FROM flat_rows WHERE rate > 20
QUALIFY row_index < 20
