SELECT
    area_id, split, ts, imbalance, frequency_q80, frequency_q20, frequency_mean, frequency_std, indicator,
    heads.ts IS NOT NULL AS has_frequency, signals.ts IS NOT NULL AS has_indicator
FROM ${distinct_main}
LEFT JOIN ${frequency_features} AS heads USING (area_id, split, ts)
LEFT JOIN ${indicator_features} AS signals USING (area_id, split, ts)
