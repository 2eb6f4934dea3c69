SELECT line_id, row_no, MachineID, CutID, Program, ItemValue, CompleteRate,
    try_cast(split_part(trim(CompleteRate, ' '), '.', 1) AS INTEGER) AS whole_rate
FROM flat_rows
WHERE regexp_full_match(CompleteRate, ' *[+-]?\d+(\.\d*)? *') AND whole_rate > 20
