SELECT
    area_id, split, slot AS ts,
    count(*) FILTER (on_time) AS n_on_time, count(*) FILTER (NOT on_time) AS n_late,
    avg(deviation) FILTER (on_time) AS mean_deviation, stddev_samp(deviation) FILTER (on_time) AS std_deviation
FROM (SELECT *, received_at <= slot + INTERVAL 6 MINUTE AS on_time FROM ${frequency_readings})
WHERE in_head AND va IS NOT NULL
GROUP BY area_id, split, slot
