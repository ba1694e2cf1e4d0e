SELECT
    area_id, split, holiday, hour, count(*) AS n_rows, avg(imbalance) AS mean_imbalance,
    quantile_cont(imbalance, 0.2) AS q20_imbalance, quantile_cont(imbalance, 0.8) AS q80_imbalance,
    avg(abs(imbalance)) AS zero_mae, avg(CAST(imbalance > 0 AS INTEGER)) AS short_share
FROM ${distinct_main}
JOIN ${slot_calendar} USING (area_id, split, ts)
WHERE imbalance IS NOT NULL
GROUP BY ALL
