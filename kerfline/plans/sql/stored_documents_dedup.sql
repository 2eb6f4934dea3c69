SELECT doc_id, timezone('UTC', log_time) AS log_time, count(*) OVER same AS copies,
    timezone('UTC', max(log_time) OVER same) AS last_log_time
FROM stored_documents
WINDOW same AS (PARTITION BY doc_text)
QUALIFY row_number() OVER (PARTITION BY doc_text ORDER BY log_time NULLS LAST, doc_id) = 1
