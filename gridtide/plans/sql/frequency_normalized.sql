SELECT
    area_id, split, meter_id, ts, slot, in_head, deviation,
    deviation / nullif(avg(deviation) OVER (PARTITION BY area_id, split, minute(wall)) + 0.1, 0) AS normalized
FROM ${frequency_readings}
