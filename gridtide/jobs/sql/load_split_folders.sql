WITH cells AS (
    SELECT 'main' AS table_name, area_id, split, ts, [*COLUMNS('solar|wind|consumption|_up|_down|imbalance')] AS cells
    FROM grid_main
    UNION ALL SELECT 'frequency', area_id, split, ts, [va] FROM grid_frequency
    UNION ALL SELECT 'indicator', area_id, split, ts, [indicator] FROM grid_indicator
)
SELECT
    table_name, area_id, split, count(*) AS n_rows, min(ts) AS first_ts, max(ts) AS last_ts,
    CAST(sum(len(cells) - len(sizes)) AS BIGINT) AS n_missing,
    coalesce(sum(list_sum(sizes)), 0) AS abs_sum
FROM (SELECT *, [abs(cell) FOR cell IN cells IF isfinite(cell)] AS sizes FROM cells)
GROUP BY ALL
