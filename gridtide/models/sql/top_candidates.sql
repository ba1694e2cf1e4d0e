WITH folded AS (
    SELECT area_id, imbalance, [*COLUMNS('imbalance_delayed')] AS lags, ntile(3) OVER (area ORDER BY ts) AS fold
    FROM ${lag_features}
    WHERE split = 'train' AND imbalance IS NOT NULL
    WINDOW area AS (PARTITION BY area_id)
    QUALIFY count(*) OVER area >= 3
), scores AS (
    SELECT
        area_id, lag_rows, weight_pct, fold,
        -sqrt(avg(pow(weight_pct / 100 * coalesce(lags[lag_rows - 1], 0) - imbalance, 2))) AS score
    FROM (
        SELECT *, unnest([0, 25, 50, 75, 100]) AS weight_pct
        FROM (SELECT *, unnest([2, 3, 4, 5]) AS lag_rows FROM folded))
    GROUP BY ALL
)
SELECT
    area_id, lag_rows, weight_pct,
    CAST(rank() OVER (PARTITION BY area_id ORDER BY round(avg(score), 6) DESC) AS INTEGER) AS score_rank,
    avg(score) AS mean_score, stddev_pop(score) AS std_score
FROM scores
GROUP BY area_id, lag_rows, weight_pct
QUALIFY score_rank <= 3
