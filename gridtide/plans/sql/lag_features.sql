WITH totals AS (
    SELECT
        area_id, split, ts, forecast_wind_offshore + forecast_wind_onshore AS forecast_wind,
        solar, wind_offshore + wind_onshore AS wind, consumption_actual, COLUMNS('_up|_down'), imbalance
    FROM ${distinct_main}
)
SELECT
    area_id, split, ts, imbalance, forecast_wind,
    lag(COLUMNS(* EXCLUDE (area_id, split, ts, forecast_wind)), 2) OVER series AS "\0_delayed_0",
    lag(COLUMNS(* EXCLUDE (area_id, split, ts, forecast_wind)), 3) OVER series AS "\0_delayed_1",
    lag(COLUMNS(* EXCLUDE (area_id, split, ts, forecast_wind)), 4) OVER series AS "\0_delayed_2",
    lag(COLUMNS(* EXCLUDE (area_id, split, ts, forecast_wind)), 5) OVER series AS "\0_delayed_3"
FROM totals
WINDOW series AS (PARTITION BY area_id, split ORDER BY ts)
