WITH heads AS (
    SELECT area_id, split, slot AS ts, count(va) AS n, avg(deviation) AS mean_deviation
    FROM ${frequency_readings}
    WHERE in_head
    GROUP BY area_id, split, slot
), signals AS (
    SELECT area_id, split, time_bucket(INTERVAL 15 MINUTE, ts) AS ts, sum(indicator) AS total
    FROM grid_indicator
    WHERE isfinite(indicator) AND (epoch_us(ts) % 900000000) / 60000000 IN (0, 1, 2, 3, 4, 5)
    GROUP BY ALL
)
SELECT area_id, split, ts, imbalance, coalesce(n, 0) AS n_frequency, mean_deviation, coalesce(total, 0) / 6 AS indicator
FROM ${distinct_main}
LEFT JOIN heads USING (area_id, split, ts)
LEFT JOIN signals USING (area_id, split, ts)
