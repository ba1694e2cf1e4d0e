SELECT area_id, split, slot AS ts, avg(indicator) AS indicator
FROM (SELECT *, time_bucket(INTERVAL 15 MINUTE, ts) AS slot FROM ${indicator_minute_grid}) AS minutes
WHERE minutes.ts <= slot + INTERVAL 5 MINUTE
GROUP BY area_id, split, slot
