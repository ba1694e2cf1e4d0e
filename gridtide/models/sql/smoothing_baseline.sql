WITH RECURSIVE numbered AS (
    SELECT area_id, split, imbalance, row_number() OVER (PARTITION BY area_id, split ORDER BY ts) AS n
    FROM ${distinct_main}
    WHERE imbalance IS NOT NULL
), levels AS (
    SELECT *, unnest([5, 20, 50, 80]) AS alpha_pct, imbalance AS level FROM numbered WHERE n = 1
    UNION ALL
    SELECT later.*, alpha_pct, alpha_pct / 100 * later.imbalance + (1 - alpha_pct / 100) * level
    FROM levels
    JOIN numbered AS later ON later.area_id = levels.area_id AND later.split = levels.split AND later.n = levels.n + 1
)
SELECT
    area_id, split, alpha_pct,
    count(miss) AS n_forecasts, avg(miss * miss) AS mse, avg(abs(miss)) AS mae, arg_max(level, n) AS last_level
FROM (SELECT *, lag(level, 2) OVER (PARTITION BY area_id, split, alpha_pct ORDER BY n) - imbalance AS miss FROM levels)
GROUP BY ALL
