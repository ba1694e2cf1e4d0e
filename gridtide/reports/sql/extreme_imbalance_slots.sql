WITH worst AS (
    SELECT
        area_id, split,
        CAST(row_number() OVER (PARTITION BY area_id, split ORDER BY abs(imbalance) DESC, ts) AS INTEGER) AS place,
        ts, imbalance,
        (forecast_wind_offshore + forecast_wind_onshore) - (wind_offshore + wind_onshore) AS wind_error
    FROM ${distinct_main}
    WHERE imbalance IS NOT NULL
    QUALIFY place <= 10
)
SELECT worst.*, count(va) AS n_readings, min(va) AS min_va, max(va) AS max_va
FROM worst
LEFT JOIN ${frequency_readings} AS reading
    ON reading.area_id = worst.area_id AND reading.split = worst.split
    AND reading.ts >= worst.ts AND reading.ts < worst.ts + INTERVAL 15 MINUTE
GROUP BY ALL
