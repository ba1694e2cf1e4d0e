WITH RECURSIVE labels AS (
    SELECT area_id, split, ts, imbalance AS y FROM ${distinct_main} WHERE imbalance IS NOT NULL
), lagged AS (
    FROM labels
    JOIN (SELECT area_id, split, ts + INTERVAL 15 MINUTE AS ts, y AS a FROM labels) USING (area_id, split, ts)
    LEFT JOIN (SELECT area_id, split, ts + INTERVAL 30 MINUTE AS ts, y AS b FROM labels) USING (area_id, split, ts)
), weights AS (
    SELECT
        area_id, sum(a * a) * sum(b * b) - pow(sum(a * b), 2) AS det,
        (sum(a * y) * sum(b * b) - sum(b * y) * sum(a * b)) / det AS weight_1,
        (sum(b * y) * sum(a * a) - sum(a * y) * sum(a * b)) / det AS weight_2
    FROM lagged
    WHERE split = 'train' AND b IS NOT NULL
    GROUP BY area_id
    HAVING det > 1e-12 * sum(a * a) * sum(b * b)
), forecasts AS (
    SELECT area_id, split, ts, 0 AS horizon, weight_1, weight_2, y AS newer, a AS older
    FROM lagged JOIN weights USING (area_id)
    WHERE split = 'test'
    UNION ALL
    SELECT
        area_id, split, ts + INTERVAL 15 MINUTE, horizon + 1, weight_1, weight_2,
        weight_1 * newer + weight_2 * older, newer
    FROM forecasts
    WHERE horizon < 8
)
SELECT
    area_id, horizon, weight_1, weight_2, count(*) AS n_forecasts, avg(pow(newer - y, 2)) AS mse, avg(y * y) AS zero_mse
FROM forecasts
JOIN labels USING (area_id, split, ts)
WHERE horizon > 0
GROUP BY ALL
