WITH levels AS (
    SELECT area_id, split, meter_id, slot, median(va) AS level
    FROM ${frequency_readings}
    WHERE va IS NOT NULL
    GROUP BY ALL
), gaps AS (
    SELECT
        *,
        level - avg(level) OVER (
            PARTITION BY area_id, split, slot
            ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW) AS gap
    FROM levels
)
SELECT area_id, split, meter_id, count(*) AS n_slots, avg(gap) AS mean_offset, stddev_samp(gap) AS std_offset
FROM gaps
WHERE gap IS NOT NULL
GROUP BY ALL
