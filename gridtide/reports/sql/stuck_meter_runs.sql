WITH numbered AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY area_id, split, meter_id ORDER BY ts)
            - row_number() OVER (PARTITION BY area_id, split, meter_id, va ORDER BY ts) AS run
    FROM ${latest_readings}
)
SELECT area_id, split, meter_id, min(ts) AS start_ts, max(ts) AS end_ts, va, count(*) AS n_readings
FROM numbered
GROUP BY area_id, split, meter_id, va, run
HAVING n_readings >= 10
