WITH labels AS (SELECT area_id, split, ts, imbalance FROM ${distinct_main} WHERE imbalance IS NOT NULL),
scored AS (
    SELECT *, unnest([0, 6, 12, 18]) AS hours_back
    FROM labels
    JOIN (SELECT area_id, split, ts + INTERVAL 30 MINUTE AS ts, imbalance AS forecast FROM labels)
        USING (area_id, split, ts)
)
SELECT
    area_id, split, time_bucket(INTERVAL 6 HOUR, ts) - to_hours(hours_back) AS window_start,
    count(*) AS n_rows, avg(imbalance * imbalance) AS zero_mse, avg(abs(imbalance)) AS zero_mae,
    avg(pow(imbalance - forecast, 2)) AS persistence_mse, avg(abs(imbalance - forecast)) AS persistence_mae
FROM scored
GROUP BY ALL
