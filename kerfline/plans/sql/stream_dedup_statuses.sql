SELECT DISTINCT text AS value, MsgID, MachineID FROM statuses
