WITH signals AS (
    SELECT
        area_id, split, slot, head_minutes, deadband_mhz,
        avg(IF(abs(va - 50) <= deadband_mhz / 1000, 0, va - 50)) AS signal
    FROM (
        SELECT *, unnest([0, 10, 20, 50]) AS deadband_mhz
        FROM (SELECT *, unnest([1, 3, 5, 10]) AS head_minutes FROM ${frequency_readings}))
    WHERE va IS NOT NULL AND ts <= slot + to_minutes(head_minutes)
    GROUP BY ALL
)
SELECT
    area_id, split, head_minutes, deadband_mhz, count(*) AS n_slots,
    CASE WHEN max(signal) - min(signal) >= 1e-9 AND max(imbalance) - min(imbalance) >= 1e-9
        THEN corr(signal, imbalance) END AS correlation
FROM signals
JOIN (SELECT *, ts AS slot FROM ${distinct_main} WHERE imbalance IS NOT NULL) USING (area_id, split, slot)
GROUP BY ALL
