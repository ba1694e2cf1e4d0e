SELECT
    area_id, split, meter_id, ts, va, received_at,
    count(*) OVER instant AS n_sources, CAST(wall AS DATE) AS local_date
FROM ${frequency_readings}
WINDOW instant AS (PARTITION BY area_id, split, meter_id, ts)
QUALIFY row_number() OVER (instant ORDER BY va IS NULL, received_at DESC, va DESC) = 1
