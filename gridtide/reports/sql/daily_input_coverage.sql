WITH readings AS ${frequency_readings},
heads AS (SELECT DISTINCT area_id, split, slot AS ts FROM readings WHERE in_head AND va IS NOT NULL),
marks AS (
    SELECT area_id, split, ts, IF(epoch_us(ts) % 900000000 = 0, 'main', 'main off') AS mark FROM grid_main
    UNION SELECT area_id, split, ts, IF(epoch_us(ts) % 60000000 = 0, 'minute', 'minute off') FROM grid_indicator
    UNION SELECT area_id, split, ts, 'reading' FROM readings
    UNION SELECT area_id, split, ts, 'head' FROM heads
    UNION SELECT area_id, split, ts, 'matched' FROM heads SEMI JOIN grid_main USING (area_id, split, ts)
)
SELECT
    area_id, split, CAST(midnight AS DATE) AS local_date,
    CAST((epoch(timezone('Europe/Zurich', midnight + INTERVAL 1 DAY)) - epoch(timezone('Europe/Zurich', midnight)))
        / 900 AS INTEGER) AS expected_slots,
    count(*) FILTER (mark = 'main') AS main_slots,
    count(*) FILTER (mark = 'main off') AS main_off_raster,
    count(*) FILTER (mark = 'head') AS frequency_slots,
    count(*) FILTER (mark = 'matched') AS matched_slots,
    count(*) FILTER (mark = 'minute') AS indicator_minutes,
    count(*) FILTER (mark = 'minute off') AS indicator_off_raster
FROM (SELECT *, date_trunc('day', timezone('Europe/Zurich', ts)) AS midnight FROM marks)
GROUP BY ALL
