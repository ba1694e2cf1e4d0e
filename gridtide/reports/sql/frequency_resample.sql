SELECT
    area_id, split, raster_minutes, start AS ts,
    count(*) AS n_values, min(va) AS min_va, max(va) AS max_va, avg(va) AS mean_va, stddev_samp(va) AS std_va,
    quantile_cont(va, 0.2) AS q20_va, quantile_cont(va, 0.8) AS q80_va
FROM (
    SELECT *, time_bucket(to_minutes(raster_minutes), ts) AS start
    FROM (SELECT *, unnest([5, 15, 60]) AS raster_minutes FROM grid_frequency WHERE isfinite(va)))
GROUP BY area_id, split, raster_minutes, start
