WITH bounds AS (
    SELECT
        area_id, split,
        date_trunc('day', timezone('Europe/Zurich', min(ts))) AS first_day,
        date_trunc('day', timezone('Europe/Zurich', max(ts) - INTERVAL 1 MICROSECOND)) + INTERVAL 1 DAY AS end_day
    FROM grid_indicator
    GROUP BY area_id, split
), minutes AS (
    SELECT
        area_id, split,
        unnest(range(timezone('Europe/Zurich', first_day), timezone('Europe/Zurich', end_day), INTERVAL 1 MINUTE)) AS ts
    FROM bounds
)
SELECT area_id, split, ts, coalesce(known.indicator, 0) AS indicator, known.indicator IS NOT NULL AS reported
FROM minutes
LEFT JOIN (FROM grid_indicator WHERE isfinite(indicator)) AS known USING (area_id, split, ts)
