SELECT
    area_id, split,
    lag(slot) OVER (PARTITION BY area_id, split ORDER BY slot) + INTERVAL 15 MINUTE AS gap_start,
    slot AS gap_end,
    (epoch_us(gap_end) - epoch_us(gap_start)) // 900000000 AS missing_slots
FROM (SELECT DISTINCT area_id, split, time_bucket(INTERVAL 15 MINUTE, ts) AS slot FROM grid_main)
QUALIFY missing_slots > 0
