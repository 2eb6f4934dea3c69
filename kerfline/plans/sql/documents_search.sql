WITH documents AS (
    SELECT *,
        list_reverse(json_extract_string(members['Alarm'], '$.*'))[
            list_position(list_reverse(json_keys(members['Alarm'])), 'Code')] AS alarm_code
    FROM judged WHERE obj IS NOT NULL AND (source = 'store' OR topic = 'machine-status')
)
SELECT unnest(list_distinct([
        if(MachineID = 'M0007', 'machine', NULL), if(alarm_code = 'E101', 'alarm', NULL),
        if(State = 'RUN' AND temp_c > 60, 'hot', NULL)])) AS search_name,
    doc_id AS stored_doc_id, msg_partition, msg_offset, MsgID, MachineID,
    list_sort(list_filter(map_keys(members), lambda k: k NOT IN ('_id', 'log_time'))) AS member_names
FROM documents
