WITH counted AS (
    SELECT
        area_id, split,
        CAST(IF(abs(indicator) < 1e-9, 0, sign(indicator)) AS INTEGER) AS indicator_sign,
        CAST(sign(imbalance) AS INTEGER) AS imbalance_sign,
        count(*) AS n_slots, avg(imbalance) AS mean_imbalance
    FROM ${distinct_main}
    JOIN ${indicator_features} USING (area_id, split, ts)
    WHERE imbalance IS NOT NULL
    GROUP BY ALL
)
SELECT *, n_slots / sum(n_slots) OVER (PARTITION BY area_id, split, indicator_sign) AS share
FROM counted
