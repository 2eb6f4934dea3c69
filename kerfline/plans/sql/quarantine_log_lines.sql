SELECT source AS log_name, line_id, dt, file_name,
    CASE WHEN regexp_full_match(line_text, '[ \t]*') THEN 'blank'
         WHEN obj IS NULL THEN 'not_object'
         ELSE 'bad_rows' END AS reason,
    line_text
FROM judged WHERE source IN ('cutparam', 'shipper') AND NOT good
