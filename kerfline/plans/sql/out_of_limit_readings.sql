WITH in_force AS (
    SELECT line_id, row_no, CutID, ItemName, reading, limit_id,
        CASE WHEN NOT isnan(low_limit) AND reading < low_limit THEN 'low'
             WHEN NOT isnan(high_limit) AND reading > high_limit THEN 'high' END AS side
    FROM flat_rows JOIN item_limits
        ON program_name = Program AND item_name = ItemName
        AND timezone('UTC', valid_from) <= event_time
    QUALIFY row_number() OVER (
        PARTITION BY line_id, row_no ORDER BY valid_from DESC, limit_id DESC) = 1
)
SELECT * FROM in_force WHERE side IS NOT NULL
