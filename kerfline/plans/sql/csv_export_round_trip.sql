SELECT line_id, row_no, MachineID, CutID, Program, ItemValue, CompleteRate,
    top['Note'] AS Note, item['Note'] AS row_Note
FROM flat_rows
