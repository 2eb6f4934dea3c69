SELECT msg_partition, msg_offset, MsgID, MachineID, State, CutID, event_time, load_pct, temp_c,
    alarm_code,
    list_filter(['EventTime', 'Load', 'Temp'], lambda name, i: top[name] IS NOT NULL
        AND [event_time IS NULL, load_pct IS NULL, temp_c IS NULL][i]) AS unreadable
FROM statuses
