SELECT line_id, row_no, MachineID, CutID, Program, EventTime, LotNo,
    ItemNo, ItemName, ItemValue, CompleteRate
FROM flat_rows
