SELECT CutID, ItemNo, MachineID, ItemName, ItemValue, CompleteRate, event_time, line_id
FROM flat_rows WHERE CutID IS NOT NULL AND ItemNo IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY CutID, ItemNo ORDER BY event_time DESC NULLS LAST, line_id DESC, row_no DESC) = 1
