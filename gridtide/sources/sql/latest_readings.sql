-- One usable value per meter and instant.
SELECT area_id, split, meter_id, ts, va, wall
FROM ${frequency_readings}
WHERE va IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY area_id, split, meter_id, ts ORDER BY received_at DESC, va DESC) = 1
