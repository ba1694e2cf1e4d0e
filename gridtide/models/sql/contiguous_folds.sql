SELECT area_id, ts, row_number() OVER by_time - 1 AS row_no, CAST(ntile(3) OVER by_time - 1 AS INTEGER) AS fold
FROM ${distinct_main}
WHERE split = 'train'
WINDOW by_time AS (ORDER BY ts, area_id)
