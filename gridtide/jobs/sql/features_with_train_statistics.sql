-- Both splits go through the same steps, but every mean is taken over the area's training rows.
WITH by_day AS (
    SELECT
        area_id, split, ts, wall, COLUMNS('imbalance'),
        COLUMNS('solar|wind|consumption|_up|_down') / nullif(avg(COLUMNS('solar|wind|consumption|_up|_down'))
            FILTER (split = 'train') OVER (PARTITION BY area_id, hour(wall), minute(wall)) + 0.1, 0)
    FROM (SELECT *, timezone('Europe/Zurich', ts) AS wall FROM ${lag_features})
), by_week AS (
    SELECT
        area_id, split, ts,
        COLUMNS('solar|wind|consumption|_up|_down') / nullif(avg(COLUMNS('solar|wind|consumption|_up|_down'))
            FILTER (split = 'train') OVER (PARTITION BY area_id, isodow(wall)) + 0.1, 0),
        COLUMNS('imbalance')
    FROM by_day
), joined AS (
    FROM by_week
    LEFT JOIN ${frozen_frequency_features} USING (area_id, split, ts)
    LEFT JOIN ${indicator_features} USING (area_id, split, ts)
), filled AS (
    SELECT
        area_id, split, ts, imbalance,
        coalesce(COLUMNS(* EXCLUDE (area_id, split, ts, imbalance)),
            avg(COLUMNS(* EXCLUDE (area_id, split, ts, imbalance)))
                FILTER (split = 'train') OVER (PARTITION BY area_id))
    FROM joined
)
SELECT
    area_id, split, ts, imbalance, forecast_wind, COLUMNS('_0'), COLUMNS('_1'), COLUMNS('_2'), COLUMNS('_3'),
    holiday, COLUMNS('frequency'), indicator, hour, minute, dayofweek
FROM filled
JOIN ${slot_calendar} USING (area_id, split, ts)
WHERE split = 'test'
