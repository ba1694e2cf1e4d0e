WITH figures AS (
    FROM ${distinct_main}
    UNPIVOT INCLUDE NULLS (value FOR measure IN (COLUMNS('solar|wind|consumption|_up|_down|imbalance')))
), keyed AS (
    SELECT area_id, split, measure, 'time_of_day' AS unit, 60 * hour(wall) + minute(wall) AS season, value FROM figures
    UNION ALL SELECT area_id, split, measure, 'dayofweek', isodow(wall) - 1, value FROM figures
    UNION ALL SELECT area_id, split, 'deviation', 'minute', minute(wall), deviation FROM ${frequency_readings}
)
SELECT
    area_id, split, measure, unit, CAST(season AS INTEGER) AS season_key,
    count(value) AS n_values, avg(value) AS mean_value
FROM keyed
GROUP BY ALL
