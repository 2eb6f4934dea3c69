SELECT line_id, dt, file_name, count(*) OVER same AS copies, max(dt) OVER same AS last_dt
FROM cutparam_lines
WINDOW same AS (PARTITION BY line_text)
QUALIFY row_number() OVER (PARTITION BY line_text ORDER BY dt, file_name, line_id) = 1
