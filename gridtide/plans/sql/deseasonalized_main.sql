-- The pattern picks the wind forecast and all lags but those of the label.
WITH by_day AS (
    SELECT
        area_id, split, ts, wall, COLUMNS('imbalance'),
        COLUMNS('solar|wind|consumption|_up|_down') / nullif(avg(COLUMNS('solar|wind|consumption|_up|_down'))
            OVER (PARTITION BY area_id, split, hour(wall), minute(wall)) + 0.1, 0)
    FROM (SELECT *, timezone('Europe/Zurich', ts) AS wall FROM ${lag_features})
), by_week AS (
    SELECT
        area_id, split, ts,
        COLUMNS('solar|wind|consumption|_up|_down') / nullif(avg(COLUMNS('solar|wind|consumption|_up|_down'))
            OVER (PARTITION BY area_id, split, isodow(wall)) + 0.1, 0),
        COLUMNS('imbalance')
    FROM by_day
)
SELECT area_id, split, ts, imbalance, forecast_wind, COLUMNS('_0'), COLUMNS('_1'), COLUMNS('_2'), COLUMNS('_3')
FROM by_week
