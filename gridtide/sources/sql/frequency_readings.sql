-- All readings with null for a missing value, their slot and their deadbanded deviation.
SELECT
    *,
    time_bucket(INTERVAL 15 MINUTE, ts) AS slot,
    ts <= slot + INTERVAL 5 MINUTE AS in_head,
    CASE WHEN abs(va - 50) <= 0.02 THEN 0 ELSE va - 50 END AS deviation,
    timezone('Europe/Zurich', ts) AS wall
FROM (SELECT * REPLACE (CASE WHEN isfinite(va) THEN va END AS va) FROM grid_frequency)
