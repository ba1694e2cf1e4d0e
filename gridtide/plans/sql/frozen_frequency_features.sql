-- The frequency features of every split, scaled by the area's training means.
WITH scaled AS (
    SELECT
        *,
        avg(deviation) FILTER (split = 'train') OVER (PARTITION BY area_id, minute(wall)) AS mean,
        deviation / nullif(mean + 0.1, 0) AS normalized
    FROM ${frequency_readings}
)
SELECT
    area_id, split, slot AS ts,
    quantile_cont(normalized, 0.8) AS frequency_q80,
    quantile_cont(normalized, 0.2) AS frequency_q20,
    avg(normalized) AS frequency_mean,
    stddev_samp(normalized) AS frequency_std
FROM scaled
WHERE in_head
GROUP BY area_id, split, slot
