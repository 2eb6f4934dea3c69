WITH sendings AS (
    SELECT CutID, ItemNo, ItemValue, dt, file_name, line_id, row_no,
        count(*) OVER (PARTITION BY CutID, ItemNo) AS times_sent
    FROM flat_rows WHERE CutID IS NOT NULL AND ItemNo IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY CutID, ItemNo, ItemValue ORDER BY dt, file_name, line_id, row_no) = 1
)
SELECT CutID, ItemNo, times_sent,
    first(ItemValue ORDER BY dt, file_name, line_id, row_no) AS old_value,
    last(ItemValue ORDER BY dt, file_name, line_id, row_no) AS new_value,
    last(line_id ORDER BY dt, file_name, line_id, row_no) AS line_id
FROM sendings GROUP BY CutID, ItemNo, times_sent HAVING count(*) > 1
