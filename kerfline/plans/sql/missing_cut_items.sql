SELECT CutID, max(number) AS last_item, count(DISTINCT number) AS received,
    last_item - received AS missing
FROM (SELECT CutID, try_cast(ItemNo AS INTEGER) AS number
      FROM flat_rows WHERE regexp_full_match(ItemNo, '\d{1,9}'))
WHERE CutID IS NOT NULL AND number > 0 GROUP BY CutID HAVING missing > 0
