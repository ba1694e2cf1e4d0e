SELECT
    area_id, split, meter_id, CAST(wall AS DATE) AS local_date,
    count(*) AS n_rows, count(DISTINCT ts) AS n_instants, count(va) AS n_values, avg(va) AS mean_va
FROM (SELECT DISTINCT area_id, split, meter_id, ts, wall, va FROM ${frequency_readings})
GROUP BY ALL
