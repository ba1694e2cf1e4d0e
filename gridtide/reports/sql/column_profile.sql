WITH cells AS (
    SELECT area_id, split, column_name, value
    FROM grid_main
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS('solar|wind|consumption|_up|_down|imbalance')))
    UNION ALL SELECT area_id, split, 'va', va FROM grid_frequency
    UNION ALL SELECT area_id, split, 'indicator', indicator FROM grid_indicator
)
SELECT
    area_id, split, column_name, count(*) AS n_rows,
    count(*) FILTER (value IS NULL) AS n_null, count(*) FILTER (NOT isfinite(value)) AS n_non_finite,
    min(usable) AS min_value, max(usable) AS max_value, avg(usable) AS mean_value, stddev_samp(usable) AS std_value
FROM (SELECT *, CASE WHEN isfinite(value) THEN value END AS usable FROM cells)
GROUP BY ALL
