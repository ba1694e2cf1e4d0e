WITH flagged AS (
    SELECT *, direction != lag(direction) OVER meter OR ts > lag(ts) OVER meter + INTERVAL 5 MINUTE AS starts
    FROM (
        SELECT *, CASE WHEN va - 50 > 0.02 THEN 'high' WHEN va - 50 < -0.02 THEN 'low' ELSE 'inside' END AS direction
        FROM ${latest_readings})
    WINDOW meter AS (PARTITION BY area_id, split, meter_id ORDER BY ts)
)
SELECT
    area_id, split, meter_id, min(ts) AS start_ts, max(ts) AS end_ts, direction,
    count(*) AS n_readings, arg_max(va - 50, abs(va - 50)) AS peak_deviation
FROM (SELECT *, count(*) FILTER (starts) OVER (PARTITION BY area_id, split, meter_id ORDER BY ts) AS run FROM flagged)
WHERE direction != 'inside'
GROUP BY area_id, split, meter_id, direction, run
