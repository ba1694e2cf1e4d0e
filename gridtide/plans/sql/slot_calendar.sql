SELECT
    area_id, split, ts,
    time_bucket(INTERVAL 15 MINUTE, ts) AS slot,
    strftime(wall, '%Y-%m-%d %H:%M:%S') || printf('+%02d:00', hour(wall - timezone('UTC', ts))) AS local_time,
    CAST(hour(wall) AS INTEGER) AS hour,
    CAST(minute(wall) AS INTEGER) AS minute,
    CAST(isodow(wall) - 1 AS INTEGER) AS dayofweek,
    CAST(isodow(wall) >= 6
        OR CAST(wall AS DATE) IN ('2022-10-03', '2022-12-25', '2022-12-26', '2023-01-01') AS INTEGER) AS holiday
FROM ${distinct_main}
