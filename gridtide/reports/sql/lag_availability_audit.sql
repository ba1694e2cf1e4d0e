WITH linked AS (
    SELECT *, lag(ts, lag_rows) OVER series AS source_ts, lag(received_at, lag_rows) OVER series AS arrival
    FROM (SELECT *, unnest([2, 3, 4, 5]) AS lag_rows FROM ${distinct_main})
    WINDOW series AS (PARTITION BY area_id, split, lag_rows ORDER BY ts)
)
SELECT
    area_id, split, lag_rows, count(*) AS n_rows,
    count(*) FILTER (source_ts IS NULL) AS n_no_source,
    count(*) FILTER (source_ts != ts - to_minutes(15 * lag_rows)) AS n_shifted,
    count(*) FILTER (arrival > ts + INTERVAL 5 MINUTE) AS n_not_arrived
FROM linked
GROUP BY ALL
