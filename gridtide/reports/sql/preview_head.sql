WITH leading_values AS (
    SELECT 'main' AS table_name, area_id, split, ts, imbalance AS value FROM grid_main
    UNION ALL SELECT 'frequency', area_id, split, ts, va FROM grid_frequency
    UNION ALL SELECT 'indicator', area_id, split, ts, indicator FROM grid_indicator
)
SELECT table_name, split, CAST(row_number() OVER earliest AS INTEGER) AS row_no, area_id, ts, reading
FROM (SELECT *, CASE WHEN isfinite(value) THEN value END AS reading FROM leading_values)
WINDOW earliest AS (PARTITION BY table_name, split ORDER BY ts, area_id, reading NULLS LAST)
QUALIFY row_no <= 5
