SELECT msg_partition, msg_offset, row_no, MachineID, CutID, Program, ItemValue, CompleteRate
FROM all_rows WHERE topic = 'cut-log' AND rate > 20
