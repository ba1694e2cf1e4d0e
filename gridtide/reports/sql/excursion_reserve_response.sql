SELECT
    severe.* EXCLUDE (direction, n_readings),
    count(slot.ts) AS n_slots, avg(imbalance) AS mean_imbalance,
    avg(prl_up - prl_down) AS net_prl, avg(afrr_up - afrr_down) AS net_afrr, avg(mfrr_up - mfrr_down) AS net_mfrr
FROM ${frequency_excursions} AS severe
LEFT JOIN ${distinct_main} AS slot
    ON slot.area_id = severe.area_id AND slot.split = severe.split
    AND slot.ts > start_ts - INTERVAL 15 MINUTE AND slot.ts <= end_ts + INTERVAL 15 MINUTE
WHERE abs(peak_deviation) > 0.1
GROUP BY ALL
