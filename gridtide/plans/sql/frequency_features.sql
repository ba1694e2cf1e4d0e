SELECT
    area_id, split, slot AS ts,
    quantile_cont(normalized, 0.8) AS frequency_q80,
    quantile_cont(normalized, 0.2) AS frequency_q20,
    avg(normalized) AS frequency_mean,
    stddev_samp(normalized) AS frequency_std
FROM ${frequency_normalized}
WHERE in_head
GROUP BY area_id, split, slot
