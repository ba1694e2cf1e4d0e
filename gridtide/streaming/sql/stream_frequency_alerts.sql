WITH flagged AS (
    SELECT *, ts > lag(ts) OVER (PARTITION BY area_id, split ORDER BY ts) + INTERVAL 5 MINUTE AS starts
    FROM grid_frequency
    WHERE isfinite(va) AND abs(va - 50) > 0.1
)
SELECT
    area_id, split, min(ts) AS start_ts, max(ts) AS end_ts,
    count(*) AS n_readings, count(DISTINCT meter_id) AS n_meters, min(va) AS min_va, max(va) AS max_va
FROM (SELECT *, count(*) FILTER (starts) OVER (PARTITION BY area_id, split ORDER BY ts) AS incident FROM flagged)
GROUP BY area_id, split, incident
