WITH spans AS (
    SELECT Program, CutID, min(event_time) AS started,
        min(event_time) FILTER (rate >= 100) AS finished,
        date_diff('second', started, finished) AS seconds_taken
    FROM flat_rows WHERE Program IS NOT NULL AND CutID IS NOT NULL GROUP BY Program, CutID
)
SELECT Program,
    row_number() OVER (PARTITION BY Program ORDER BY seconds_taken DESC, CutID)::INTEGER AS place,
    CutID, started, finished, seconds_taken
FROM spans WHERE finished IS NOT NULL
QUALIFY place <= 10
