WITH
-- Every text that may hold JSON, with its origin. Redelivered messages appear once.
texts AS NOT MATERIALIZED (
    SELECT 'cutparam' AS source, *, line_text AS text FROM cutparam_lines
    UNION ALL BY NAME
    SELECT 'shipper' AS source, *, line_text AS text FROM shipper_lines
    UNION ALL BY NAME
    SELECT DISTINCT 'broker' AS source, *, try(decode(msg_value)) AS text FROM machine_messages
    UNION ALL BY NAME
    SELECT 'store' AS source, *, doc_text AS text FROM stored_documents
),
-- obj is the text if it is a standard JSON object. DuckDB also takes NaN and trailing commas.
checked AS NOT MATERIALIZED (
    SELECT *,
        CASE WHEN json_valid(text) AND regexp_matches(text, '^\s*\{') AND NOT regexp_matches(
            regexp_replace(text, '"([^"\\]|\\.)*"', '""', 'g'), '(?i)nan|inf|,\s*[\]}]')
        THEN text END AS obj
    FROM texts
),
listed AS NOT MATERIALIZED (
    SELECT *, json_keys(obj) AS written_keys, json_extract(obj, '$.*') AS written_values
    FROM checked
),
-- members maps each key to the JSON of its last occurrence, in the order of those occurrences.
parsed AS NOT MATERIALIZED (
    SELECT *,
        map_from_entries(list_filter(list_zip(written_keys, written_values),
            lambda entry, i: NOT list_contains(written_keys[i + 1:], entry[1]))) AS members
    FROM listed
),
records AS NOT MATERIALIZED (
    SELECT *,
        map(map_keys(members), list_transform(map_values(members), lambda v: v ->> '$')) AS top,
        list_filter(map_keys(members), lambda k: k <> 'RowsData') AS envelope_keys,
        list_position(map_keys(members), 'RowsData') AS array_at,
        coalesce(json_type(members['RowsData']), 'NULL') AS array_type,
        coalesce(json_extract(members['RowsData'], '$[*]'), []) AS elements
    FROM parsed
),
judged AS NOT MATERIALIZED (
    SELECT *,
        obj IS NOT NULL AND array_type IN ('NULL', 'ARRAY')
            AND len(list_filter(elements, lambda e: json_type(e) IS DISTINCT FROM 'OBJECT')) = 0
            AS good,
        top['MachineID'] AS MachineID, top['CutID'] AS CutID, top['Program'] AS Program,
        top['EventTime'] AS EventTime, top['LotNo'] AS LotNo,
        top['MsgID'] AS MsgID, top['State'] AS State,
        CASE WHEN regexp_full_match(top['EventTime'],
                '(19|2\d)\d\d-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
            THEN try_cast(top['EventTime'] AS TIMESTAMP) END AS event_time,
        list_transform([top['Load'], top['Temp']], lambda t:
            CASE WHEN regexp_full_match(t, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                AND isfinite(try_cast(t AS DOUBLE)) THEN try_cast(t AS DOUBLE) END) AS gauges,
        gauges[1] AS load_pct, gauges[2] AS temp_c
    FROM records
),
cut_lines AS NOT MATERIALIZED (SELECT * FROM judged WHERE source = 'cutparam' AND good),
unnested AS NOT MATERIALIZED (
    SELECT * EXCLUDE (elements), unnest(elements) AS element,
        (generate_subscripts(elements, 1) - 1)::INTEGER AS row_no
    FROM judged WHERE good
),
-- One row per element of a good line of any source; item maps its keys to their text.
all_rows AS NOT MATERIALIZED (
    SELECT *,
        item['ItemNo'] AS ItemNo, item['ItemName'] AS ItemName,
        item['ItemValue'] AS ItemValue, item['CompleteRate'] AS CompleteRate,
        list_transform([item['ItemValue'], item['CompleteRate']], lambda t:
            CASE WHEN regexp_full_match(t, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                AND isfinite(try_cast(t AS DOUBLE)) THEN try_cast(t AS DOUBLE) END) AS numbers,
        numbers[1] AS reading, numbers[2] AS rate
    FROM (
        SELECT *, map_from_entries(list_filter(
            list_zip(item_keys, json_extract_string(element, '$.*')),
            lambda entry, i: NOT list_contains(item_keys[i + 1:], entry[1]))) AS item
        FROM (SELECT *, json_keys(element) AS item_keys FROM unnested))
),
flat_rows AS NOT MATERIALIZED (SELECT * FROM all_rows WHERE source = 'cutparam'),
statuses AS NOT MATERIALIZED (
    SELECT *,
        list_reverse(json_extract_string(members['Alarm'], '$.*'))[
            list_position(list_reverse(json_keys(members['Alarm'])), 'Code')] AS alarm_code
    FROM judged
    WHERE source = 'broker' AND topic = 'machine-status' AND obj IS NOT NULL
),
timed_statuses AS NOT MATERIALIZED (
    SELECT * FROM statuses WHERE MachineID IS NOT NULL AND event_time IS NOT NULL
),
-- Every delivery with key and value decoded. The pattern splits hex bytes into whole UTF-8
-- sequences, the longest beginnings of such, and single bytes.
decoded_messages AS NOT MATERIALIZED (
    SELECT *,
        list_transform([msg_key, msg_value], lambda bytes: coalesce(try(decode(bytes)),
            array_to_string(list_transform(regexp_extract_all(hex(bytes),
                '(C[2-F]|D.)[89AB].|(E0[AB].|ED[89].|E[1-CEF][89AB].)([89AB].)?'
                || '|(F0[9AB].|F48.|F[1-3][89AB].)([89AB].){0,2}|..'),
                lambda piece: coalesce(try(decode(unhex(piece))), chr(65533))), ''))) AS decoded,
        decoded[1] AS key, decoded[2] AS value
    FROM machine_messages
),
positions AS NOT MATERIALIZED (
    SELECT consumer_group, topic, msg_partition,
        first(next_offset ORDER BY commit_time DESC, commit_id DESC) AS resume_offset
    FROM offset_commits GROUP BY ALL
),
calls AS NOT MATERIALIZED (
    SELECT record_id, cells[1] AS callId, cells[2] AS oCallId, cells[3] AS callTime,
        cells[4] AS duration, cells[5] AS calltype, cells[6] AS swId
    FROM call_records WHERE len(cells) = 6
)
