SELECT
    area_id, split, ts,
    strftime(wall, '%Y-%m-%d %H:%M:%S.%f') || printf('+%02d:00', hour(wall - timezone('UTC', ts))) AS ts_text,
    * EXCLUDE (area_id, split, ts, received_at, wall)
FROM ${distinct_main}
