WITH reports AS (
    SELECT MachineID, trim(text, ' ') AS report, bool_or(source = 'cutparam') AS in_file,
        bool_or(source = 'broker') AS in_topic
    FROM judged WHERE good AND (source = 'cutparam' OR topic = 'cut-log') GROUP BY ALL
)
SELECT MachineID, count(*) FILTER (in_file AND in_topic) AS in_both,
    count(*) FILTER (NOT in_topic) AS file_only, count(*) FILTER (NOT in_file) AS topic_only
FROM reports GROUP BY ALL
