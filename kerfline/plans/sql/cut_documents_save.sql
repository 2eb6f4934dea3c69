SELECT CutID, first(MachineID ORDER BY line_id) AS MachineID, count(*)::INTEGER AS row_count,
    list(struct_pack(ItemNo, ItemName, ItemValue, CompleteRate) ORDER BY line_id, row_no)
        AS RowsData
FROM flat_rows WHERE CutID IS NOT NULL GROUP BY CutID
