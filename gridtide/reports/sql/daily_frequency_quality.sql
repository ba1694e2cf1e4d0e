WITH timed AS (
    SELECT
        *,
        lead(ts, 1, ts) OVER (PARTITION BY area_id, split, meter_id ORDER BY ts) AS until,
        least((epoch_us(until) - epoch_us(ts)) / 1e6, 300) AS lasts
    FROM ${latest_readings}
)
SELECT
    area_id, split, meter_id, CAST(wall AS DATE) AS local_date,
    count(*) AS n_readings, sum(lasts) AS covered_seconds,
    sum(IF(abs(va - 50) > 0.02, lasts, 0)) AS outside_seconds,
    sum(lasts * abs(va - 50)) / nullif(sum(lasts), 0) AS mean_abs_deviation
FROM timed
GROUP BY ALL
