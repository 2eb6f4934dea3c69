SELECT line_id,
    row_number() OVER (ORDER BY dt, file_name, line_id) - 1 AS line_index,
    row_number() OVER (PARTITION BY dt, file_name ORDER BY line_id) - 1 AS index_in_file
FROM cutparam_lines WHERE length(line_text) > 1
