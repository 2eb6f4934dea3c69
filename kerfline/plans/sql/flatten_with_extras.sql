WITH extended AS (
    SELECT line_id, row_no, line.top, item, list_sort(list_concat(
        [{'k': 'envelope.' || k, 'v': line.top[k]} FOR k IN line.envelope_keys
            IF k NOT IN ('MachineID', 'Kind')],
        [{'k': 'row.' || k, 'v': item[k]} FOR k IN map_keys(item) IF k NOT IN ('Code', 'Level')]
    )) AS extras
    FROM judged line
    LEFT JOIN (SELECT line_id, row_no, item FROM all_rows WHERE source = 'shipper') USING (line_id)
    WHERE source = 'shipper' AND good
)
SELECT line_id, row_no, top['MachineID'] AS MachineID, top['Kind'] AS Kind,
    item['Code'] AS Code, item['Level'] AS Level,
    [extra.k FOR extra IN extras] AS extra_keys, [extra.v FOR extra IN extras] AS extra_values
FROM extended
