SELECT CutID,
    count(reading) FILTER (ItemName IN ('FeedRate', 'SpindleSpeed', 'SpindleLoad', 'CoolantTemp',
        'Vibration', 'WireTension', 'AirPressure', 'CutDepth')) AS readings,
    avg(reading) FILTER (ItemName = 'FeedRate') AS FeedRate,
    avg(reading) FILTER (ItemName = 'SpindleSpeed') AS SpindleSpeed,
    avg(reading) FILTER (ItemName = 'SpindleLoad') AS SpindleLoad,
    avg(reading) FILTER (ItemName = 'CoolantTemp') AS CoolantTemp,
    avg(reading) FILTER (ItemName = 'Vibration') AS Vibration,
    avg(reading) FILTER (ItemName = 'WireTension') AS WireTension,
    avg(reading) FILTER (ItemName = 'AirPressure') AS AirPressure,
    avg(reading) FILTER (ItemName = 'CutDepth') AS CutDepth
FROM flat_rows WHERE CutID IS NOT NULL GROUP BY CutID
