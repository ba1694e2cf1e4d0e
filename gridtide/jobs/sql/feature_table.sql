WITH filled AS (
    SELECT
        area_id, split, ts,
        coalesce(COLUMNS(* EXCLUDE (area_id, split, ts)),
            avg(COLUMNS(* EXCLUDE (area_id, split, ts))) OVER (PARTITION BY area_id, split))
    FROM ${unfilled_features}
)
SELECT
    area_id, split, ts, imbalance, forecast_wind, COLUMNS('delayed'), holiday, COLUMNS('frequency'), indicator,
    hour, minute, dayofweek
FROM filled
JOIN ${slot_calendar} USING (area_id, split, ts)
