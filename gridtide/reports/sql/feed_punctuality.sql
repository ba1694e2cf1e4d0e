WITH arrivals AS (
    SELECT 'main' AS table_name, area_id, ts + INTERVAL 15 MINUTE AS complete, received_at FROM grid_main
    UNION ALL SELECT 'frequency', area_id, ts, received_at FROM grid_frequency
    UNION ALL SELECT 'indicator', area_id, ts, received_at FROM grid_indicator
)
SELECT
    table_name, area_id, count(*) AS n_rows, wait_seconds,
    avg(CAST(received_at <= complete + to_seconds(wait_seconds) AS INTEGER)) AS arrived_share
FROM (SELECT *, unnest([1, 5, 60, 300, 1200, 3600, 86400]) AS wait_seconds FROM arrivals)
GROUP BY ALL
